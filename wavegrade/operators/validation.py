"""Conform deliveries to the sample schema and split them into valid and rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from wavegrade.errors import InvalidSamplesError, SchemaMismatchError
from wavegrade.functions.validity import failed_columns, in_range, is_valid_sample
from wavegrade.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    SAMPLES_SCHEMA,
    STRING,
    TIMESTAMP,
    TRANSMISSION_SCHEMA,
)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Check whether ``actual`` is compatible with ``expected``. Unsigned 64-bit integers are read as decimals."""
    is_integral = isinstance(actual, IntegralType) or (
        isinstance(actual, DecimalType) and actual.scale == 0
    )
    compatibility = {
        TIMESTAMP: isinstance(actual, (TimestampNTZType, TimestampType)),
        STRING: isinstance(actual, StringType),
        INT: is_integral,
        BIGINT: is_integral,
        DOUBLE: isinstance(actual, NumericType),
    }
    return isinstance(actual, NullType) or compatibility[expected]


def conform_delivery_schema(df: DataFrame) -> DataFrame:
    """Select the delivery's columns by name and cast them to their storage types.

    The nine sample columns are required; ``batch_id`` and ``received_at`` default to null if missing. An
    integer that overflows its column becomes null, which rejects the row rather than failing the job.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{field.name} is missing"
        for field in SAMPLES_SCHEMA
        if field.name not in source_types
    ]
    errors += [
        f"{field.name} is {source_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in (*TRANSMISSION_SCHEMA, *SAMPLES_SCHEMA)
        if field.name in source_types
        and not _is_compatible_type(source_types[field.name], field.dataType)
    ]
    if errors:
        raise SchemaMismatchError(
            "the rows do not fit the sample schema: " + "; ".join(errors)
        )

    def cast_column(name: str, data_type: DataType) -> Column:
        return (
            (F.col(name) if name in source_types else F.lit(None))
            .try_cast(data_type)
            .alias(name)
        )

    return df.select(
        *(
            cast_column(field.name, field.dataType)
            for field in (*TRANSMISSION_SCHEMA, *SAMPLES_SCHEMA)
        )
    )


def filter_valid_rows(delivery: DataFrame) -> DataFrame:
    """Return the rows that pass sample validation, including duplicates."""
    return conform_delivery_schema(delivery).filter(is_valid_sample())


def filter_rejected_rows(delivery: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with ``failed_columns`` listing each row's invalid columns."""
    return (
        conform_delivery_schema(delivery)
        .filter(~is_valid_sample())
        .withColumn("failed_columns", failed_columns())
    )


def build_validation_report(delivery: DataFrame) -> DataFrame:
    """Return one row per sample column with its null and out-of-range counts, computed in a single scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_if(~in_range(name)).alias("invalid_count"),
        )
        for name in SAMPLES_SCHEMA.names
    ]
    report = (
        conform_delivery_schema(delivery)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )
    return report.withColumn(
        "passed", F.col("null_count") + F.col("invalid_count") == 0
    )


def require_valid(delivery: DataFrame) -> DataFrame:
    """Return the delivery's nine sample columns, or raise ``InvalidSamplesError`` listing every invalid column."""
    failures = build_validation_report(delivery).filter(~F.col("passed")).collect()
    if failures:
        details = (
            f"{row.column_name} ({row.null_count} null, {row.invalid_count} out of range)"
            for row in failures
        )
        raise InvalidSamplesError(
            "the delivery cannot be stored: " + ", ".join(details)
        )
    return conform_delivery_schema(delivery).select(*SAMPLES_SCHEMA.names)
