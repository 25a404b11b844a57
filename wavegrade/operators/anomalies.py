"""Anomaly records: the windows not labelled ``normal``, each with the metric that explains the label."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.clock import timestamp_ntz_literal
from wavegrade.functions.grading import build_anomaly_evidence, is_anomalous
from wavegrade.schemas import ANOMALIES_SCHEMA, WINDOW_KEY

FINDING_COLUMNS = ("anomaly_type", "metric_name", "metric_value")


def filter_anomalous_windows(metrics: DataFrame) -> DataFrame:
    """Return the metrics rows whose label is not ``normal``."""
    return metrics.filter(is_anomalous())


def build_window_anomalies(metrics: DataFrame) -> DataFrame:
    """Return one row per anomalous window with its key, ``anomaly_type``, supporting metric and description."""
    anomalies = filter_anomalous_windows(metrics).withColumn(
        "evidence", build_anomaly_evidence()
    )
    return anomalies.select(
        *WINDOW_KEY, F.col("quality_label").alias("anomaly_type"), "evidence.*"
    )


def anomaly_records(
    metrics: DataFrame, detected_at: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Build rows for the anomaly table, all stamped with the run timestamp ``detected_at``.

    The table schema does not identify the window, so two windows can produce identical rows; these are not
    deduplicated. Pass ``keep=["window_start"]`` to distinguish them.
    """
    return (
        build_window_anomalies(metrics)
        .withColumn("detected_at", timestamp_ntz_literal(detected_at))
        .select(*ANOMALIES_SCHEMA.names, *keep)
    )


def refresh_anomaly_records(
    metrics: DataFrame, existing_records: DataFrame, detected_at: datetime
) -> DataFrame:
    """Rebuild the anomaly records for ``metrics``, preserving the original ``detected_at`` of unchanged findings.

    ``existing_records`` holds the records published so far. Both it and the result include ``window_start``.
    """
    join_key = [*WINDOW_KEY, *FINDING_COLUMNS]
    # Force a sort-merge join: the records are about 30x their Parquet size, so Spark would broadcast millions of rows.
    first_detections = existing_records.select(
        *join_key, F.col("detected_at").alias("first_detected")
    ).hint("merge")
    current_records = anomaly_records(metrics, detected_at, keep=["window_start"])
    return (
        current_records.join(first_detections, join_key, "left")
        .withColumn("detected_at", F.coalesce("first_detected", "detected_at"))
        .select(*current_records.columns)
    )
