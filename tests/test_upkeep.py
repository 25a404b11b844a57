"""Expiring old samples, and moving a store to another layout."""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    DAY,
    HOUR,
    NAN,
    T0,
    time_at,
    list_parquet_files,
    make_delivery_df,
    list_table_files,
    make_df,
    read_keys_by_file,
    collect_sorted,
    sample,
    window,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from wavegrade.plans.audits import audit, reconcile
from wavegrade.plans.intake import append_samples, take_in
from wavegrade.plans.publishing import process_samples
from wavegrade.plans.relayout import change_layout
from wavegrade.plans.retention import expire_samples, build_retention_report
from wavegrade.plans.runs import Run
from wavegrade.plans.updates import (
    apply_corrections,
    backfill,
    merge_late_samples,
    process_range,
)
from wavegrade.queries import jobs
from wavegrade.queries.jobs_sql import SERIES_HOURS
from wavegrade.settings import Grading, TimeRange
from wavegrade.sources import files
from wavegrade.sources.dataset import Dataset
from wavegrade.sources.store import Layout, SignalStore

FIRST_RUN = time_at(10 * DAY)
LATER = time_at(11 * DAY)
CUTOFF = time_at(1)


def _publish_four_windows(spark, store) -> None:
    """Append and publish four noisy windows. Two of them, plus one ungradable sample, precede the cutoff."""
    rows = [
        row
        for seconds in (-DAY, 0, 1, DAY)
        for row in window("noisy", time_at(seconds))
    ]
    append_samples(store, make_df(spark, [*rows, sample(time_at(0.999), NAN)]), "first")
    process_samples(store, detected_at=FIRST_RUN)


def _results_before_cutoff(store) -> list[list[tuple]]:
    return [
        collect_sorted(table.read_between(TimeRange(end=CUTOFF)))
        for table in (store.metrics, store.anomalies)
    ]


def test_expiry_deletes_samples_and_later_jobs_preserve_their_results(spark, any_store):
    store = any_store
    delivery_df = make_delivery_df(spark, [sample(voltage=3.4), sample(time_at(2))])
    _publish_four_windows(spark, store)
    final_results = _results_before_cutoff(store)
    latest_day_files = {
        path for path in list_table_files(store.samples) if "03-06" in str(path)
    }
    assert expire_samples(store, CUTOFF) == (5, [])
    keys_by_file = read_keys_by_file(
        list_parquet_files(store.samples.location), ["event_time"]
    )
    assert min(map(min, keys_by_file.values())) == (CUTOFF,) and latest_day_files < set(
        keys_by_file
    )

    assert Run.new(store).of_delivery(delivery_df, LATER) == (1, 0, 3, 3)
    merge_late_samples(store, delivery_df)
    apply_corrections(store, delivery_df)
    assert reconcile(store).isEmpty()
    backfill(store, date(2025, 3, 1), date(2025, 3, 9), Grading(min_snr_db=5))
    process_range(store, TimeRange(end=time_at(2)), grading=Grading(min_snr_db=5))
    process_samples(
        store, make_df(spark, window("clipping") + window("clipping", time_at(5)))
    )
    assert (
        _results_before_cutoff(store) == final_results
        and len(final_results[0]) == len(final_results[1]) == 2
    )
    assert collect_sorted(build_retention_report(store)) == [("dev", 5, 3, 5, 3, 6, 3)]


def test_repeated_expiry_and_replayed_expired_delivery_are_noops(spark, store):
    _publish_four_windows(spark, store)
    expire_samples(store, CUTOFF)
    reopened_store = SignalStore(spark, store.location)
    version = store.versions.current()
    assert [
        expire_samples(reopened_store, cutoff).expired_rows for cutoff in (CUTOFF, T0)
    ] == [0, 0]
    assert append_samples(reopened_store, make_df(spark, [sample()]), "first") == 9
    assert (
        reopened_store.versions.current() == version
        and reopened_store.retained == TimeRange(CUTOFF)
    )


def test_expiry_first_grades_only_windows_with_missing_or_stale_results(
    spark, any_store
):
    store = any_store
    _publish_four_windows(spark, store)
    backfill(store, date(2025, 3, 4), date(2025, 3, 5), Grading(min_snr_db=5))
    append_samples(
        store,
        make_df(
            spark,
            [
                sample(time_at(0.5), 3.4),
                *window("signal_loss", time_at(-HOUR)),
                sample(time_at(7)),
            ],
        ),
    )
    assert expire_samples(store, CUTOFF, detected_at=LATER).expired_rows == 8
    assert collect_sorted(
        store.metrics.read(), "window_start", "samples_count", "quality_label"
    ) == [
        (time_at(-DAY), 2, "normal"),
        (time_at(-HOUR), 2, "signal_loss"),
        (T0, 3, "clipping"),
        (time_at(1), 2, "noisy"),
        (time_at(DAY), 2, "noisy"),
    ]
    assert [row[::3][:2] for row in _results_before_cutoff(store)[1]] == [
        (LATER, "clipping"),
        (LATER, "signal_loss"),
    ]


def test_expiry_returns_directories_written_by_earlier_process_for_cleanup(
    spark, store, monkeypatch
):
    _publish_four_windows(spark, store)
    files_before = list_table_files(store.samples)
    monkeypatch.setattr(files, "_made_by_this_process", set())
    expired_rows, dirs_to_remove = expire_samples(store, datetime(2025, 3, 5))
    files_to_remove = {
        path for directory in dirs_to_remove for path in list_parquet_files(directory)
    }
    assert (
        expired_rows == 2
        and files_to_remove
        and files_to_remove == files_before - list_table_files(store.samples)
    )


@pytest.mark.parametrize(("cutoff", "seconds"), [(time_at(0.5), 0.5), (time_at(1), 2)])
def test_expiry_rejects_cutoff_not_aligned_to_second_and_window(store, cutoff, seconds):
    with pytest.raises(ValueError, match="whole second"):
        expire_samples(
            store, cutoff, grading=Grading(window=timedelta(seconds=seconds))
        )


def test_layout_change_preserves_rows_results_and_deliveries(
    spark, tmp_path, awkward_folder
):
    store = SignalStore(spark, str(tmp_path / "store"), "grown").create()
    dataset = Dataset(spark, awkward_folder)
    append_samples(store, dataset.samples(), "history")
    take_in(store, dataset.delivery(), "late")
    process_samples(store)
    original_snapshot = store.snapshot()
    stale_table = store.samples
    for layout in (
        Layout(updatable=True, hours=6, buckets=2),
        Layout(updatable=True, hours=6, buckets=3),
        Layout(),
    ):
        assert set(change_layout(store, layout, rows_per_file=5000)) == set(
            store.main_tables
        )
        reopened_store = SignalStore(spark, store.location)
        version = store.versions.current()
        take_in(reopened_store, dataset.delivery(), "late")
        assert change_layout(reopened_store, layout) == {}
        assert (
            reopened_store.layout == layout
            and reopened_store.versions.current() == version
        )
        for name, original_table in original_snapshot.main_tables.items():
            columns = [*original_table.schema.names, *original_table.bookkeeping.names]
            assert_same_rows(
                reopened_store.main_tables[name].scan().select(columns),
                original_table.scan().select(columns),
                tolerance=0,
            )
            assert spark.table(f"grown.{name}").count() == original_table.read().count()
        if layout.buckets:
            with pytest.raises(RuntimeError, match="layout .* has changed"):
                stale_table.append(dataset.samples(), "misfiled")


def test_jobs_on_previously_opened_store_use_new_layout(spark, store):
    _publish_four_windows(spark, store)
    change_layout(SignalStore(spark, store.location), Layout.live(1000))
    merge_late_samples(
        store,
        make_delivery_df(spark, [sample(time_at(0.5), 3.4), sample(time_at(HOUR))]),
    )
    apply_corrections(store, make_delivery_df(spark, window("normal", time_at(1))))
    assert audit(store).isEmpty() and store.anomalies.read().count() == 4
    one_hour_df = store.samples.read_between(
        TimeRange(time_at(HOUR), time_at(2 * HOUR))
    )
    assert len(one_hour_df.inputFiles()) == one_hour_df.count() == 1


def test_layout_query_assigns_one_bucket_per_series_and_uses_all_buckets(
    spark, fleet_folder
):
    series_hours_df = jobs.change_store_layout(spark, fleet_folder).cache()
    assert_matches_sql(series_hours_df.drop("series_group"), SERIES_HOURS, fleet_folder)
    assignments = collect_sorted(
        series_hours_df.select("device_id", "channel_id", "series_group").distinct()
    )
    assert len(assignments) == len({row[:2] for row in assignments}) and {
        row[2] for row in assignments
    } == {0, 1, 2, 3}
