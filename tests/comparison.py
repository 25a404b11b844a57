"""Helpers for comparing a DataFrame with a DuckDB query result, ignoring row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run ``query`` in DuckDB, with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(query))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas and sort by non-float columns first, so that floating-point noise only breaks ties."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    pdf = table.to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}.get
    )
    # pandas does not distinguish null from NaN, so add a null indicator for each float column.
    pdf = pdf.assign(
        **{f"{name} is null": table[name].is_null().to_numpy() for name in float_cols}
    )
    exact_cols = [name for name in pdf.columns if name not in float_cols]
    rounded_cols = {f"{name} rounded": pdf[name].round(7) for name in float_cols}
    sorted_index = (
        pdf.assign(**rounded_cols)
        .sort_values([*exact_cols, *rounded_cols, *float_cols])
        .index
    )
    return pdf.loc[sorted_index].reset_index(drop=True)


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that column names, types and rows match; floating-point values may differ by ``tolerance``."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        rtol=tolerance,
        atol=tolerance,
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(
    actual: DataFrame, expected: DataFrame, tolerance: float = 1e-8
) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow(), tolerance)
