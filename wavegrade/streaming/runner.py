"""Helpers for reading file streams and running micro-batch jobs."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wavegrade.functions.clock import DAY
from wavegrade.sources.store import READERS_GRACE, SignalStore

# Lock timeout: how long a micro-batch waits for another writer, such as a compaction, to finish.
_PATIENCE = DAY
_BATCHES_PER_CLEAN_UP = 100


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Recursively read Parquet files under ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def build_checkpointed_writer(
    job_name: str, stream_df: DataFrame, store: SignalStore, every: timedelta | None
) -> DataStreamWriter:
    """Build a stream writer with trigger interval ``every``. If ``None``, it processes the available data and stops.

    The checkpoint is saved in the store to keep query progress alongside the tables it describes.
    """
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    return stream_df.writeStream.option(
        "checkpointLocation", f"{store.location}/checkpoints/{job_name}"
    ).trigger(**trigger)


def start_job(
    job_name: str,
    stream_df: DataFrame,
    store: SignalStore,
    batch_handler: Callable[[DataFrame, str], None],
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and a batch ID that is stable across replays.

    Each call runs in a single store transaction. The job periodically deletes files that it wrote and has since replaced.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with store.lock(_PATIENCE):
            with store.change():
                batch_handler(batch_df, f"{job_name}-{batch_number}")
            if (batch_number + 1) % _BATCHES_PER_CLEAN_UP == 0:
                store.free_storage(READERS_GRACE)

    return (
        build_checkpointed_writer(job_name, stream_df, store, every)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )
