"""Schemas of the stored tables and the jobs' input tables.

Timestamps are wall-clock values (TIMESTAMP_NTZ), so no result depends on the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TIMESTAMP = TimestampNTZType()
STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Channel IDs are not unique across devices, so a series needs a composite key.
SERIES_KEY = ("device_id", "channel_id")
WINDOW_KEY = ("window_start", *SERIES_KEY)
SAMPLE_KEY = ("event_time", *SERIES_KEY, "sample_index")

SAMPLES_TABLE = "raw_adc_samples"
METRICS_TABLE = "signal_window_metrics"
ANOMALIES_TABLE = "signal_anomalies"

SAMPLES_SCHEMA = columns(
    event_time=TIMESTAMP,
    device_id=STRING,
    channel_id=STRING,
    sample_index=BIGINT,
    adc_resolution=INT,
    reference_voltage=DOUBLE,
    adc_value=INT,
    voltage=DOUBLE,
    signal_mode=STRING,
)

METRICS_SCHEMA = columns(
    window_start=TIMESTAMP,
    device_id=STRING,
    channel_id=STRING,
    samples_count=BIGINT,
    mean_voltage=DOUBLE,
    rms_voltage=DOUBLE,
    min_voltage=DOUBLE,
    max_voltage=DOUBLE,
    peak_to_peak=DOUBLE,
    noise_level=DOUBLE,
    snr_db=DOUBLE,
    clipping_count=BIGINT,
    quality_label=STRING,
)

ANOMALIES_SCHEMA = columns(
    detected_at=TIMESTAMP,
    device_id=STRING,
    channel_id=STRING,
    anomaly_type=STRING,
    metric_name=STRING,
    metric_value=DOUBLE,
    description=STRING,
)

# Metadata that a gateway adds to the samples it transmits.
TRANSMISSION_SCHEMA = columns(batch_id=BIGINT, received_at=TIMESTAMP)
DELIVERY_SCHEMA = columns(TRANSMISSION_SCHEMA, SAMPLES_SCHEMA)
QUARANTINE_SCHEMA = columns(DELIVERY_SCHEMA, failed_columns=STRING)
REJECTED_LINES_SCHEMA = columns(file_name=STRING, line=STRING)

# Lineage columns that the store adds on ingestion, and its audit log of deletions.
DELIVERY_ID, ADDED_IN = "delivery_id", "added_in"
DELIVERY_LINEAGE_SCHEMA = columns(delivery_id=STRING, added_in=BIGINT)
DELETIONS_SCHEMA = columns(
    origin_id=STRING,
    device_id=STRING,
    removed_rows=BIGINT,
    reason=STRING,
    removed_by=STRING,
)

READINGS_SCHEMA = columns(
    reading_id=BIGINT,
    event_time=TIMESTAMP,
    device_id=STRING,
    channel_id=STRING,
    adc_resolution=INT,
    reference_voltage=DOUBLE,
    voltage=DOUBLE,
)

CHANNEL_REGISTRY_SCHEMA = columns(
    device_id=STRING,
    channel_id=STRING,
    site=STRING,
    sample_rate_hz=INT,
    samples_per_batch=INT,
    description=STRING,
)

QUALITY_LIMITS_SCHEMA = columns(
    limit_id=BIGINT,
    device_id=STRING,
    channel_id=STRING,
    valid_from=TIMESTAMP,
    min_snr_db=DOUBLE,
    min_peak_to_peak=DOUBLE,
)

MAINTENANCE_PERIODS_SCHEMA = columns(
    period_id=BIGINT,
    device_id=STRING,
    starts_at=TIMESTAMP,
    ends_at=TIMESTAMP,
    note=STRING,
)

ALERT_RULES_SCHEMA = columns(
    rule_id=BIGINT,
    rule_name=STRING,
    metric_name=STRING,
    comparison=STRING,
    threshold=DOUBLE,
    enabled=BooleanType(),
)
