"""Shared defaults and setup helpers for the predefined queries."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wavegrade.errors import EmptyInputError
from wavegrade.operators.metrics import window_metrics
from wavegrade.plans.intake import append_samples
from wavegrade.plans.publishing import process_samples
from wavegrade.session import new_temp_path
from wavegrade.settings import ALL_TIME, TimeRange
from wavegrade.sources.dataset import Dataset
from wavegrade.sources.store import Layout, SignalStore

# A fixed timestamp instead of the current time keeps query results deterministic.
RUN_TIME = datetime(2025, 3, 11)
DASHBOARD_RANGE = TimeRange(datetime(2025, 3, 4), datetime(2025, 3, 9))
TRAINING_CUTOFF = datetime(2025, 3, 8)
SEED = 42
# Layout for queries that update a store frequently, regardless of input size.
LIVE_LAYOUT = Layout(updatable=True, hours=1, buckets=2)


def read_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Read the samples table from ``folder``."""
    return Dataset(spark, folder).samples()


def compute_window_metrics(
    spark: SparkSession, folder: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute graded one-second window metrics for the samples in ``folder``."""
    return window_metrics(read_samples(spark, folder), during=during)


def create_empty_store(
    spark: SparkSession, database: str | None = None, layout: Layout | None = None
) -> SignalStore:
    """Create an empty store in the shared temp directory."""
    return SignalStore(spark, new_temp_path(spark, "store"), database, layout).create()


def create_loaded_store(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    layout: Layout | None = None,
) -> SignalStore:
    """Create a store and load the samples from ``folder`` into it."""
    store = create_empty_store(spark, database, layout)
    append_samples(store, read_samples(spark, folder))
    return store


def create_published_store(
    spark: SparkSession, folder: str, layout: Layout = Layout(updatable=True)
) -> SignalStore:
    """Create a store from ``folder`` and publish its results, which are empty if there are no samples to grade."""
    store = create_loaded_store(spark, folder, layout=layout)
    with suppress(EmptyInputError):
        process_samples(store, detected_at=RUN_TIME)
    return store
