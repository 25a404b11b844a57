"""Helpers for building small test tables from plain Python values."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wavegrade import schemas
from wavegrade.sources.table import Table

T0 = datetime(2025, 3, 5, 12)
NAN, INF = math.nan, math.inf
# Durations in seconds, for use with ``time_at``.
HOUR, DAY = 3600, 86400


def time_at(seconds: float, start: datetime = T0) -> datetime:
    return start + timedelta(seconds=seconds)


def ideal_code(voltage: float, bits: int = 12, full_scale: float = 3.3) -> int:
    if not math.isfinite(voltage):
        return 2048
    return int(np.rint(np.clip(voltage, 0, full_scale) / full_scale * (2**bits - 1)))


def sample(timestamp: datetime = T0, voltage: float = 1.5, **overrides: object) -> dict:
    """Build one row of the samples table, defaulting to a healthy 12-bit channel."""
    row = {
        "event_time": timestamp,
        "device_id": "dev",
        "channel_id": "ch",
        "sample_index": 0,
        "adc_resolution": 12,
        "reference_voltage": 3.3,
        "adc_value": 2048 if voltage is None else ideal_code(voltage),
        "voltage": voltage,
        "signal_mode": "normal",
    }
    return row | overrides


def make_samples(
    voltages: Iterable[float], start: datetime = T0, **overrides: object
) -> list[dict]:
    """Build one sample row per voltage, spaced one millisecond apart."""
    return [
        sample(
            start + timedelta(milliseconds=index),
            float(voltage),
            **{"sample_index": index, **overrides},
        )
        for index, voltage in enumerate(voltages)
    ]


def sine_wave(
    count: int,
    hz: float = 50,
    amplitude: float = 1.0,
    noise: float = 0.0,
    seed: int = 0,
) -> np.ndarray:
    wave = 1.65 + amplitude * np.sin(2 * np.pi * hz * np.arange(count) / 1000)
    return wave + np.random.default_rng(seed).normal(0, noise, count)


# For each label, two sample voltages that produce a window with that label.
WINDOW_VOLTAGES = {
    "normal": (1.5, 1.75),
    "noisy": (1.0, 2.0),
    "clipping": (-0.25, 3.5),
    "signal_loss": (1.625, 1.6875),
}


def window(label: str, start: datetime = T0, **overrides: object) -> list[dict]:
    return make_samples(WINDOW_VOLTAGES[label], start, **overrides)


def make_delivery_rows(
    rows: Iterable[dict], batch_id: int = 1, delay: float = 1.0
) -> list[dict]:
    """Build one delivery batch from ``rows``, each received ``delay`` seconds after its event time."""
    return [
        {
            "batch_id": batch_id,
            "received_at": time_at(delay, row["event_time"] or T0),
            **row,
        }
        for row in rows
    ]


def make_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((field.name, to_arrow_type(field.dataType)) for field in schema),
    )


def make_df(
    spark: SparkSession,
    rows: Sequence[dict],
    schema: StructType = schemas.SAMPLES_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def list_parquet_files(location: str) -> set[Path]:
    """Return all Parquet files under a directory, including unreferenced ones."""
    return set(local_path(location).rglob("*.parquet"))


def list_table_files(table: Table) -> set[Path]:
    """Return the table's current data files. Writes always use new file names, so a file still listed is unmodified."""
    return {
        path
        for part in table.parts()
        for path in list_parquet_files(f"{table.location}/{part}")
    }


def read_keys_by_file(
    paths: Iterable[Path], key_columns: Sequence[str]
) -> dict[Path, list[tuple]]:
    return {
        path: list(
            zip(
                *pq.ParquetFile(path)
                .read(columns=list(key_columns))
                .to_pydict()
                .values()
            )
        )
        for path in paths
    }


def corrupt_files(paths: Iterable[Path]) -> None:
    """Overwrite files with invalid data, so a test can verify that they are never read."""
    for path in paths:
        path.write_bytes(b"made up for the test: no longer a Parquet file")


def make_delivery_df(
    spark: SparkSession, rows: Iterable[dict], batch_id: int = 1
) -> DataFrame:
    return make_df(spark, make_delivery_rows(rows, batch_id), schemas.DELIVERY_SCHEMA)
