"""Tests for store tables: creation, partition pruning, file layout and compaction."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from math import ceil

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import (
    DAY,
    HOUR,
    NAN,
    T0,
    time_at,
    corrupt_files,
    list_table_files,
    make_df,
    read_keys_by_file,
    collect_sorted,
    sample,
    window,
)
from tests.comparison import assert_same_rows
from wavegrade import schemas
from wavegrade.functions.clock import MILLISECOND, timestamp_ntz_literal
from wavegrade.plans.intake import append_samples
from wavegrade.plans.publishing import process_samples
from wavegrade.settings import TimeRange
from wavegrade.sources import files
from wavegrade.sources.dataset import Dataset
from wavegrade.sources.store import Layout, SignalStore


def _count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows the Parquet scan outputs before Spark applies any filter."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def _count_spark_jobs(spark, action) -> int:
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def _generate_uniform_samples(
    spark, num_rows: int, interval: timedelta, tasks: int
) -> DataFrame:
    columns = {
        name: F.lit(value).cast(schemas.SAMPLES_SCHEMA[name].dataType)
        for name, value in sample().items()
    }
    columns["event_time"] = timestamp_ntz_literal(T0) + F.col("id") * F.lit(interval)
    return spark.range(0, num_rows, 1, tasks).withColumns(columns).drop("id")


def test_new_tables_are_empty_with_expected_schemas(spark, store):
    for table, schema in zip(
        store.main_tables.values(),
        (schemas.SAMPLES_SCHEMA, schemas.METRICS_SCHEMA, schemas.ANOMALIES_SCHEMA),
    ):
        assert table.read().isEmpty()
        assert table.read().dtypes == make_df(spark, [], schema).dtypes


def test_catalog_reflects_writes_and_registers_existing_store(spark, tmp_path):
    store = SignalStore(spark, str(tmp_path / "it's here"), "first_name").create()
    append_samples(
        store, make_df(spark, window("noisy") + window("clipping", time_at(DAY)))
    )
    process_samples(store)
    assert spark.sql("SELECT count(*) FROM first_name.signal_anomalies").first()[0] == 2
    process_samples(store, make_df(spark, window("normal")))
    SignalStore(spark, str(tmp_path / "it's here"), "second_name").create()
    for database in ("first_name", "second_name"):
        assert [
            spark.table(f"{database}.{name}").count() for name in store.main_tables
        ] == [4, 1, 0]
        for name, table in store.main_tables.items():
            assert spark.table(f"{database}.{name}").columns == table.schema.names
    with pytest.raises(ValueError, match="shows another store"):
        SignalStore(spark, str(tmp_path / "other"), "first_name").create()


def test_store_persists_layout_and_rejects_mismatched_layout(spark, store, tmp_path):
    SignalStore(
        spark, str(tmp_path / "hourly"), layout=Layout(updatable=True, hours=1)
    ).create()
    reopened_store = SignalStore(spark, str(tmp_path / "hourly"))
    process_samples(
        reopened_store, make_df(spark, window("noisy", datetime(2025, 3, 9, 2, 30)))
    )
    assert reopened_store.anomalies.folders() == [
        "window_date=2025-03-09/window_hour=2"
    ]
    with pytest.raises(ValueError, match="another layout"):
        SignalStore(spark, store.location, layout=Layout(updatable=True, hours=1))


def test_live_layout_derives_bucket_count_from_fleet_size():
    assert Layout.live(1000) == Layout(updatable=True, hours=1, buckets=4)
    assert Layout.live(0) == Layout(updatable=True, hours=1, buckets=1)


@pytest.mark.parametrize(
    "settings", [{"hours": 5}, {"hours": 0}, {"hours": 48}, {"buckets": 0}]
)
def test_layout_rejects_invalid_partition_settings(settings):
    with pytest.raises(ValueError):
        Layout(**settings)


def test_legacy_store_is_rejected_instead_of_read_as_empty(spark, tmp_path):
    (tmp_path / "layout.json").write_text("{}")
    with pytest.raises(ValueError, match="wavegrade 0.1"):
        SignalStore(spark, str(tmp_path))


def test_append_writes_one_file_per_small_partition(spark, live_store, several_tasks):
    rows = [
        sample(time_at(HOUR * hour + second), device_id=f"dev{second}")
        for hour in range(3)
        for second in range(40)
    ]
    table = live_store.samples
    table.append(make_df(spark, rows).repartition(8), "scattered")
    assert table.read().count() == len(rows)
    assert len(list_table_files(table)) == len(table.folders()) == 12


def test_every_data_file_is_sorted_by_key(spark, store, awkward_folder, several_tasks):
    append_samples(store, Dataset(spark, awkward_folder).samples())
    process_samples(store)
    for table in store.main_tables.values():
        keys_by_file = read_keys_by_file(list_table_files(table), table.filing.order_by)
        assert len(keys_by_file) > 1
        assert all(keys == sorted(keys) for keys in keys_by_file.values())


def test_anomaly_table_is_sorted_across_files(
    spark, store, awkward_folder, several_tasks
):
    process_samples(store, Dataset(spark, awkward_folder).samples())
    keys_by_file = read_keys_by_file(
        list_table_files(store.anomalies), ("detected_at", *schemas.SERIES_KEY)
    )
    keys = [key for path in sorted(keys_by_file) for key in keys_by_file[path]]
    assert len(keys_by_file) > 1 and keys == sorted(keys)


def test_read_newest_scans_only_latest_partitions(spark, any_store):
    append_samples(
        any_store,
        make_df(
            spark, [sample(time_at(day * DAY)) for day in (0, 30, 30, 400, 400.25)]
        ),
    )
    latest_partition_size = 1 if any_store.layout.hours == 1 else 2
    assert [
        any_store.samples.read_newest(num_rows).count() for num_rows in (1, 2, 3, 9)
    ] == [latest_partition_size, 2, 4, 5]


def test_one_minute_read_prunes_to_its_hourly_partition(spark, live_store):
    times = [
        time_at(hour * HOUR + seconds)
        for hour in range(-13, 3)
        for seconds in (0, 59.999, 60, HOUR - 0.001)
    ]
    append_samples(live_store, make_df(spark, [sample(time) for time in times]))
    process_samples(live_store)
    for table, hour in (
        (live_store.samples, "event_hour=13"),
        (live_store.metrics, "window_hour=13"),
    ):
        minute_df = table.read_between(TimeRange(time_at(HOUR), time_at(HOUR + 60)))
        assert (
            all(f"=2025-03-05/{hour}/" in path for path in minute_df.inputFiles())
            and minute_df.count() == 2
        )
        assert (
            len(
                table.read_between(
                    TimeRange(time_at(HOUR), time_at(2 * HOUR))
                ).inputFiles()
            )
            == 1
        )


def test_read_between_returns_exactly_the_rows_in_range(spark, any_store):
    before_epoch = datetime(1969, 12, 31, 23, 59, 58, 500_000)
    times = [
        None,
        before_epoch,
        time_at(1, before_epoch),
        T0,
        time_at(0.5),
        time_at(HOUR),
        time_at(DAY),
        datetime(9999, 12, 31, 23),
    ]
    append_samples(any_store, make_df(spark, [sample(time) for time in times]))
    for start, end in [(1, 2), (2, 4), (4, 5), (0, 5), (5, 0), (7, 0), (4, 4), (6, 3)]:
        result_df = any_store.samples.read_between(TimeRange(times[start], times[end]))
        assert [time for (time,) in collect_sorted(result_df, "event_time")] == times[
            max(start, 1) : end or None
        ]
    assert any_store.samples.read_between(TimeRange()).count() == len(times)


def test_time_filter_pushdown_skips_parquet_pages(spark, store):
    append_samples(
        store, _generate_uniform_samples(spark, 600_000, MILLISECOND, tasks=1)
    )
    one_second_df = store.samples.read_between(TimeRange(time_at(300), time_at(301)))
    nearby_df = store.samples.scan_near(
        make_df(spark, [sample(time_at(300.5)), sample(time_at(301.5))])
    )
    assert (one_second_df.count(), nearby_df.count()) == (1000, 2000)
    assert (
        _count_scanned_rows(one_second_df) < 60_000
        and _count_scanned_rows(nearby_df) < 60_000
    )


def test_scan_near_finds_all_rows_for_batch_spanning_many_partitions(spark, live_store):
    batch = [sample(time_at(hour * HOUR + hour)) for hour in range(50)]
    append_samples(
        live_store,
        make_df(
            spark, batch + [sample(time_at(hour * HOUR + 1800)) for hour in range(50)]
        ),
    )
    nearby_rows = collect_sorted(
        live_store.samples.scan_near(make_df(spark, batch)), "event_time"
    )
    assert {(row["event_time"],) for row in batch} <= set(nearby_rows) and len(
        nearby_rows
    ) < 70
    assert live_store.samples.scan_near(make_df(spark, [])).isEmpty()


def test_partition_overwrite_clears_targets_without_new_rows_and_keeps_other_partitions(
    spark, store
):
    append_samples(
        store, make_df(spark, [sample(time_at(day * DAY)) for day in range(3)])
    )
    partitions = [
        "event_date=2025-03-05",
        "event_date=2025-03-06",
        "event_date=2031-01-01",
    ]
    assert (
        store.samples.replace_folders(
            make_df(spark, [sample(time_at(1), 2.0)]), partitions
        )
        == 1
    )
    assert collect_sorted(store.samples.read(), "event_time", "voltage") == [
        (time_at(1), 2.0),
        (time_at(2 * DAY), 1.5),
    ]


def test_range_overwrite_reads_only_boundary_partitions(spark, store):
    append_samples(
        store,
        make_df(
            spark,
            [sample(time_at(seconds)) for seconds in (0, 1, DAY, 2 * DAY, 2 * DAY + 1)],
        ),
    )
    corrupt_files(
        path for path in list_table_files(store.samples) if "2025-03-06" in str(path)
    )
    assert (
        store.samples.replace(
            make_df(spark, [sample(time_at(5))]),
            TimeRange(time_at(1), time_at(2 * DAY + 1)),
        )
        == 1
    )
    assert collect_sorted(store.samples.read(), "event_time") == [
        (T0,),
        (time_at(5),),
        (time_at(2 * DAY + 1),),
    ]


def test_update_once_is_idempotent_per_change_id(spark, store):
    append_samples(
        store, make_df(spark, [sample(adc_value=0), sample(time_at(DAY), adc_value=0)])
    )
    for change_id in ("first", "second", "first", "second"):
        store.samples.update_once(
            change_id,
            ["event_date=2025-03-05"],
            lambda stored_df: stored_df.withColumn("adc_value", F.col("adc_value") + 1),
        )
    assert collect_sorted(store.samples.read(), "event_time", "adc_value") == [
        (time_at(0), 2),
        (time_at(DAY), 0),
    ]


def test_metadata_file_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    location = str(tmp_path / "new" / "note.json")
    assert files.read_note(spark, location) is None
    files.write_note(spark, location, {"gerät": [1, None]})
    with pytest.raises(FileExistsError):
        files.write_note(spark, location, "another")
    assert files.read_note(spark, location) == {"gerät": [1, None]}
    assert files.list_paths_at_depth(spark, str(tmp_path), 2) == ["new/note.json"]


def test_compaction_writes_fewer_sorted_files_and_preserves_delivery_ids(
    spark, tmp_path
):
    store = SignalStore(spark, str(tmp_path / "store"), "compacted").create()
    append_samples(store, make_df(spark, [sample(time_at(DAY))]).coalesce(1), "alone")
    other_day_files = list_table_files(store.samples)
    for i in range(4):
        append_samples(
            store,
            make_df(spark, [sample(time_at(9 - i), NAN), sample(time_at(1))] * 2),
            f"part-{i}",
        )
    before_df = store.samples.scan()
    assert store.samples.compact(rows_per_file=10) == ["event_date=2025-03-05"]
    keys_by_file = read_keys_by_file(
        list_table_files(store.samples), schemas.SAMPLE_KEY
    )
    assert len(keys_by_file) == 3 and other_day_files < set(keys_by_file)
    assert all(keys == sorted(keys) for keys in keys_by_file.values())
    append_samples(
        store,
        make_df(spark, [sample(time_at(9), NAN), sample(time_at(1))] * 2),
        "part-0",
    )
    assert store.samples.compact(rows_per_file=10) == []
    assert list_table_files(store.samples) == set(keys_by_file)
    assert_same_rows(store.samples.scan(), before_df)
    assert_same_rows(
        spark.table("compacted.raw_adc_samples"),
        before_df.select(schemas.SAMPLES_SCHEMA.names),
    )


def test_compaction_splits_each_partition_into_balanced_files_with_disjoint_key_ranges(
    spark, store
):
    # Three daily partitions (half a day, a full day and a few rows), each spread across many files.
    append_samples(
        store,
        _generate_uniform_samples(
            spark, 13_000, timedelta(seconds=10), tasks=2
        ).repartition(12),
    )
    partition_sizes = {
        row.folder: row.rows for row in store.samples.folder_sizes().collect()
    }
    store.samples.compact(rows_per_file=1000)
    keys_by_file = read_keys_by_file(
        list_table_files(store.samples), schemas.SAMPLE_KEY
    )
    assert Counter(path.parent.name for path in keys_by_file) == {
        day: ceil(num_rows / 1000) for day, num_rows in partition_sizes.items()
    }
    assert (
        sum(map(len, keys_by_file.values())) == 13_000
        and max(map(len, keys_by_file.values())) < 1400
    )
    key_ranges = sorted((keys[0], keys[-1]) for keys in keys_by_file.values())
    assert all(earlier[1] < later[0] for earlier, later in pairwise(key_ranges))


def test_compaction_distributes_duplicate_rows_across_files(spark, store):
    append_samples(
        store, _generate_uniform_samples(spark, 4000, timedelta(0), tasks=16)
    )
    store.samples.compact(rows_per_file=1000)
    row_counts = [
        len(keys)
        for keys in read_keys_by_file(
            list_table_files(store.samples), schemas.SAMPLE_KEY
        ).values()
    ]
    assert sum(row_counts) == 4000 and len(row_counts) == 4 and max(row_counts) <= 1500


def test_compaction_job_count_is_independent_of_partition_count(spark, tmp_path):
    job_counts = []
    for hours in (17, 70):
        store = SignalStore(spark, str(tmp_path / str(hours)), layout=Layout(hours=1))
        for _ in range(3):
            append_samples(
                store,
                make_df(
                    spark,
                    [
                        sample(time_at(hour * HOUR + n))
                        for hour in range(hours)
                        for n in (0, 1)
                    ],
                ),
            )
        job_counts.append(
            _count_spark_jobs(spark, lambda: store.samples.compact(rows_per_file=3))
        )
        assert len(list_table_files(store.samples)) == 2 * hours
    assert job_counts[0] == job_counts[1]
