"""Tests that the number of rows per write task stays bounded as the input grows."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import time_at, list_table_files, make_df, sample, window
from wavegrade import schemas
from wavegrade.functions.clock import timestamp_ntz_literal
from wavegrade.operators.anomalies import refresh_anomaly_records
from wavegrade.operators.metrics import window_metrics
from wavegrade.plans.intake import append_samples
from wavegrade.plans.publishing import process_samples

ROWS, FILES = 36_000, 12
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def copies(spark, tmp_path) -> Iterator[DataFrame]:
    """Yield 36 MB of samples sharing one key, with Spark set to pack files into tasks as for a very large input."""
    columns = {
        name: F.lit(value).cast(schemas.SAMPLES_SCHEMA[name].dataType)
        for name, value in sample().items()
    }
    # Pad each row with a synthetic 1 KB string that does not compress.
    padding = F.concat(
        *(F.sha2(F.concat_ws("-", "id", F.lit(i)), 512) for i in range(8))
    )
    columns |= {
        "event_time": timestamp_ntz_literal(sample()["event_time"]),
        "signal_mode": padding,
    }
    spark.range(0, ROWS, 1, FILES).withColumns(columns).drop("id").write.parquet(
        str(tmp_path / "input")
    )
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield spark.read.parquet(str(tmp_path / "input"))
    spark.conf.unset("spark.sql.files.minPartitionNum")


def _rows_per_file(table) -> list[int]:
    return [pq.ParquetFile(path).metadata.num_rows for path in list_table_files(table)]


def test_append_sorts_large_input_in_small_tasks_and_restores_session_conf(
    spark, store, copies
):
    original_conf = spark.conf.getAll
    assert append_samples(store, copies) == ROWS
    assert (
        sum(_rows_per_file(store.samples)) == ROWS
        and max(_rows_per_file(store.samples)) <= ROWS / 4
    )
    assert spark.conf.getAll == original_conf


def test_append_respects_smaller_session_max_partition_bytes(spark, store, copies):
    spark.conf.set(MAX_PARTITION_BYTES_KEY, "4m")
    try:
        append_samples(store, copies)
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY) == "4m"
            and len(list_table_files(store.samples)) == FILES
        )
    finally:
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)


def test_rewrite_reads_in_small_tasks_and_distributes_duplicates_evenly(store, copies):
    store.samples.refile(copies, [], rows_per_file=ROWS // 3)
    row_counts = _rows_per_file(store.samples)
    assert (
        sum(row_counts) == ROWS and len(row_counts) == 3 and max(row_counts) <= ROWS / 2
    )


def test_anomaly_refresh_does_not_broadcast_existing_records_even_when_small(
    spark, store, capsys
):
    published_rows = window("noisy", time_at(0)) + window("clipping", time_at(1))
    late_rows = window("noisy", time_at(2))
    process_samples(store, make_df(spark, published_rows), detected_at=time_at(100))
    anomalies_df = refresh_anomaly_records(
        window_metrics(make_df(spark, published_rows + late_rows)),
        store.anomalies.scan(),
        time_at(200),
    )
    assert sorted(
        (row.window_start, row.detected_at) for row in anomalies_df.collect()
    ) == [
        (time_at(0), time_at(100)),
        (time_at(1), time_at(100)),
        (time_at(2), time_at(200)),
    ]
    anomalies_df.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "Broadcast" not in plan
