"""Signal-quality analytics for fleets of analog-to-digital converters, on Apache Spark."""

from wavegrade.errors import DataQualityError, StoreBusyError
from wavegrade.operators.anomalies import anomaly_records
from wavegrade.operators.metrics import window_metrics
from wavegrade.settings import Grading, TimeRange
from wavegrade.sources.store import Layout, SignalStore

__all__ = [
    "DataQualityError",
    "Grading",
    "Layout",
    "SignalStore",
    "StoreBusyError",
    "TimeRange",
    "anomaly_records",
    "window_metrics",
]
