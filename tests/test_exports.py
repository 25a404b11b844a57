"""Tests for plain Parquet exports for external readers, partitioned by day or by series."""

from datetime import datetime
from itertools import pairwise

import pytest

from tests.builders import (
    DAY,
    time_at,
    list_parquet_files,
    corrupt_files,
    make_df,
    read_keys_by_file,
    collect_sorted,
    sample,
)
from tests.comparison import assert_same_rows
from wavegrade import schemas
from wavegrade.settings import TimeRange
from wavegrade.sources import exports
from wavegrade.sources.dataset import Dataset


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "export")


def test_export_by_day_writes_sorted_files_with_non_overlapping_key_ranges(
    spark, awkward_folder, folder
):
    samples = Dataset(spark, awkward_folder).samples()
    assert_same_rows(
        exports.export_by_day(samples, folder, rows_per_file=1000).drop("event_date"),
        samples,
    )
    keys_by_file = read_keys_by_file(list_parquet_files(folder), schemas.SAMPLE_KEY)
    for path, keys in keys_by_file.items():
        assert keys == sorted(keys)
        assert {f"event_date={key[0].date()}" for key in keys} == {path.parent.name}
    key_ranges = sorted((keys[0], keys[-1]) for keys in keys_by_file.values())
    assert all(
        prev[1] < curr[0] or prev[1][1] == curr[0][1] == "copies"
        for prev, curr in pairwise(key_ranges)
    )
    assert (
        sum(any(key[1] == "copies" for key in keys) for keys in keys_by_file.values())
        > 1
    )


def test_export_by_day_colocates_duplicates_but_splits_skewed_key(spark, folder):
    duplicate_rows = [sample(time_at(millis / 1000)) for millis in range(3000)] * 2
    samples = make_df(
        spark, duplicate_rows + [sample(time_at(1.5005), device_id="huge")] * 3000
    ).repartition(8)
    exports.export_by_day(samples, folder, rows_per_file=45)
    key_ranges = sorted(
        (keys[0], keys[-1])
        for keys in read_keys_by_file(
            list_parquet_files(folder), schemas.SAMPLE_KEY
        ).values()
    )
    overlapping_devices = {
        prev[1][1] for prev, curr in pairwise(key_ranges) if not prev[1] < curr[0]
    }
    assert len(key_ranges) > 100 and overlapping_devices == {"huge"}


def test_time_range_scan_prunes_date_partitions(spark, folder):
    exports.export_by_day(
        make_df(spark, [sample(time_at(day * DAY)) for day in range(4)]), folder
    )
    corrupt_files(
        path
        for path in list_parquet_files(folder)
        if path.parent.name != "event_date=2025-03-06"
    )
    single_day_df = exports.read_daily_export(
        spark, folder, TimeRange(datetime(2025, 3, 6), datetime(2025, 3, 7))
    )
    assert collect_sorted(single_day_df, "event_time") == [(time_at(DAY),)]


def test_audit_counts_out_of_order_rows(spark, folder):
    assert exports.audit_daily_export(
        exports.export_by_day(make_df(spark, []), folder)
    ).isEmpty()
    unsorted_df = make_df(
        spark, [sample(time_at(seconds)) for seconds in (1, 3, 2, 4, 0)]
    ).coalesce(1)
    unsorted_df.write.parquet(f"{folder}/event_date=2025-03-05")
    assert collect_sorted(
        exports.audit_daily_export(exports.read_daily_export(spark, folder)),
        "row_count",
        "out_of_order_rows",
    ) == [(5, 2)]


def test_export_by_series_keeps_each_series_in_one_file(
    spark, awkward_folder, folder, several_tasks
):
    samples = Dataset(spark, awkward_folder).samples()
    assert_same_rows(exports.export_by_series(samples, folder), samples)
    series_by_file = [
        set(keys)
        for keys in read_keys_by_file(
            list_parquet_files(folder), schemas.SERIES_KEY
        ).values()
    ]
    assert len(series_by_file) > 1
    assert sum(map(len, series_by_file)) == len(set().union(*series_by_file))


def test_export_raises_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        exports.export_by_day(make_df(spark, [sample()]), str(tmp_path))
