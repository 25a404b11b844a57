"""Tests for atomic commits and locking: readers see a complete version after any failure, and writers are exclusive."""

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import count

import pytest

from tests.builders import (
    DAY,
    T0,
    time_at,
    list_parquet_files,
    make_delivery_df,
    list_table_files,
    make_df,
    local_path,
    collect_sorted,
    sample,
    window,
)
from wavegrade.errors import StoreBusyError
from wavegrade.operators.monitoring import evaluate_low_snr_alert
from wavegrade.plans.intake import append_samples, take_in
from wavegrade.plans.publishing import process_samples
from wavegrade.plans.relayout import change_layout
from wavegrade.plans.retention import expire_samples
from wavegrade.plans.runs import Run
from wavegrade.plans.updates import (
    apply_corrections,
    backfill,
    process_incremental,
    merge_late_samples,
    process_range,
)
from wavegrade.settings import Grading, TimeRange
from wavegrade.sources import files
from wavegrade.sources.filing import PartitionSpec
from wavegrade.sources.lock import LEASE_DURATION, WriterLock
from wavegrade.sources.store import Layout, SignalStore

NO_DELAY = timedelta(0)
CHANGES = [*window("clipping"), sample(time_at(2)), sample(adc_value=-1)]
JOBS = {
    "take_in": lambda store: take_in(
        store, make_delivery_df(store.spark, CHANGES), "late"
    ),
    "process": lambda store: process_samples(store, grading=Grading(max_code=2000)),
    "merge": lambda store: merge_late_samples(
        store, make_delivery_df(store.spark, CHANGES), "late"
    ),
    "correct": lambda store: apply_corrections(
        store, make_delivery_df(store.spark, CHANGES), "late"
    ),
    "backfill": lambda store: backfill(
        store, date(2025, 3, 5), date(2025, 3, 6), Grading(max_code=2000)
    ),
    "compact": lambda store: store.samples.compact(),
    "expire": lambda store: expire_samples(store, time_at(1)),
    "relayout": lambda store: change_layout(store, Layout.live(1000)),
}


@pytest.fixture
def published(spark, store) -> SignalStore:
    for start in (T0, time_at(1), time_at(DAY)):
        append_samples(store, make_df(spark, window("noisy", start)))
    process_samples(store, detected_at=T0)
    return store


def _fail_after(step: str):
    def fail_on_step(completed_step: str) -> None:
        if completed_step == step:
            raise InterruptedError(step)

    return fail_on_step


def _backdate_files(directory: str, age: timedelta) -> None:
    mtime = time.time() - age.total_seconds()
    for path in local_path(directory).iterdir():
        os.utime(path, (mtime, mtime))


def _inject_catalog_failure(spark, monkeypatch) -> None:
    """Fail the next ALTER VIEW statement that would point a view at a different version."""
    original_sql = spark.sql

    def fail_once(statement):
        if statement.startswith("ALTER VIEW"):
            view = statement.split()[2]
            version_ref = statement.rpartition("/")[2]
            if version_ref not in original_sql(f"SHOW CREATE TABLE {view}").first()[0]:
                monkeypatch.setattr(spark, "sql", original_sql)
                raise InterruptedError(statement)
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_once)


@pytest.mark.parametrize("job", JOBS)
def test_failure_in_any_write_leaves_store_unchanged(
    spark, published, monkeypatch, job
):
    original_write, original_write_note, initial_version = (
        PartitionSpec.write,
        files.write_note,
        published.versions.current(),
    )
    file_contents = {
        path: path.read_bytes()
        for table in published.main_tables.values()
        for path in list_table_files(table)
    }
    remaining_writes = 0

    def write_or_fail_partway(self, df, location):
        nonlocal remaining_writes
        remaining_writes -= 1
        if remaining_writes >= 0:
            return original_write(self, df, location)
        original_write(self, df.limit(1), location)
        raise InterruptedError(location)

    def fail_on_commit(session, location, content):
        if "/versions/" in location and remaining_writes == 0:
            raise InterruptedError(location)
        original_write_note(session, location, content)

    monkeypatch.setattr(PartitionSpec, "write", write_or_fail_partway)
    monkeypatch.setattr(files, "write_note", fail_on_commit)
    for failure_count in count():
        remaining_writes = failure_count
        try:
            JOBS[job](published)
            break
        except InterruptedError:
            assert (
                SignalStore(spark, published.location).versions.current()
                == published.versions.current()
                == initial_version
            )
            assert all(
                path.read_bytes() == content for path, content in file_contents.items()
            )
    assert (
        failure_count >= 2
        and SignalStore(spark, published.location).versions.current().number
        == initial_version.number + 1
    )


def test_readers_and_alert_see_previous_results_until_both_tables_are_published(
    spark, published
):
    SignalStore(spark, published.location, "watched").create()
    store = published
    dashboard_session = spark.newSession()
    state_by_step = {}

    def record_reader_state(step: str) -> None:
        reader = SignalStore(spark, store.location)
        result_tables = reader.metrics, reader.anomalies
        counts = [table.read().count() for table in result_tables]
        assert counts == [
            dashboard_session.table(f"watched.{table.name}").count()
            for table in result_tables
        ]
        state_by_step[step] = (
            *counts,
            evaluate_low_snr_alert(reader.metrics.read()).is_firing,
        )

    Run(store, "healthy", latest=2, after_step=record_reader_state).of_delivery(
        make_delivery_df(spark, window("normal", time_at(2 * DAY)))
    )
    assert state_by_step["write_metrics"] == state_by_step["write_anomalies"] == (
        3,
        3,
        True,
    ) and state_by_step["publish"] == (1, 0, False)


def test_sql_readers_see_both_previous_tables_when_catalog_update_fails(
    spark, published, monkeypatch
):
    store = SignalStore(spark, published.location, "cut_off").create()
    original_sql = spark.sql

    def fail_on_alter_view(statement):
        if "ALTER VIEW" in statement:
            raise InterruptedError(statement)
        return original_sql(statement)

    def get_row_counts() -> list[int]:
        return [
            spark.table(f"cut_off.{table.name}").count()
            for table in (store.metrics, store.anomalies)
        ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", fail_on_alter_view)
        process_samples(
            store, make_df(spark, window("clipping") + window("normal", time_at(1)))
        )
    assert get_row_counts() == [3, 3]
    store.create()
    assert get_row_counts() == [2, 1]


def test_retried_publish_updates_sql_views(spark, published, monkeypatch):
    store = SignalStore(spark, published.location, "retried").create()
    _inject_catalog_failure(spark, monkeypatch)
    assert Run(store, "newest", latest=2, retry_delay=NO_DELAY).of_stored_samples() == (
        0,
        0,
        1,
        1,
    )
    assert [
        spark.table(f"retried.{table.name}").count()
        for table in (store.metrics, store.anomalies)
    ] == [1, 1]


def test_resent_delivery_updates_stale_sql_views(spark, store, monkeypatch):
    registered_store = SignalStore(spark, store.location, "resent").create()
    batch_df = make_df(spark, [sample()])
    _inject_catalog_failure(spark, monkeypatch)
    with pytest.raises(InterruptedError):
        append_samples(registered_store, batch_df, "once")
    assert append_samples(SignalStore(spark, store.location), batch_df, "once") == 1
    assert spark.table(f"resent.{store.samples.name}").count() == 1


def test_results_are_written_once_and_earlier_snapshot_is_immutable(spark, published):
    snapshot = published.snapshot()
    files_before = list_parquet_files(published.location)
    process_samples(published, make_df(spark, window("clipping")))
    assert list_parquet_files(published.location) - files_before == list_table_files(
        published.metrics
    ) | list_table_files(published.anomalies)
    assert (snapshot.metrics.read().count(), snapshot.anomalies.read().count()) == (
        3,
        3,
    )
    with pytest.raises(RuntimeError, match="snapshot"):
        process_samples(snapshot)


def test_failed_nested_transaction_rolls_back_only_its_own_writes(spark, store):
    with store.change():
        append_samples(store, make_df(spark, [sample()]), "kept")
        with pytest.raises(InterruptedError), store.change():
            append_samples(store, make_df(spark, [sample()]), "abandoned")
            raise InterruptedError
        assert SignalStore(spark, store.location).samples.read().isEmpty()
    assert collect_sorted(store.samples.scan(), "delivery_id") == [
        ("kept",)
    ] and not store.samples.has_completed("abandoned")


def test_resumed_run_publishes_previously_staged_files(published):
    files_before = list_parquet_files(published.metrics.location)
    with pytest.raises(InterruptedError):
        Run(
            published, "nightly", after_step=_fail_after("write_metrics")
        ).of_stored_samples()
    staged_files = list_parquet_files(published.metrics.location) - files_before
    published.free_storage(NO_DELAY)
    Run(published, "nightly").of_stored_samples()
    assert staged_files and list_table_files(published.metrics) == staged_files


def test_resumed_run_recomputes_results_if_store_changed(spark, published):
    with pytest.raises(InterruptedError):
        Run(
            published, "slow", after_step=_fail_after("write_anomalies")
        ).of_stored_samples()
    Run(published, "fast").of_delivery(
        make_delivery_df(spark, window("noisy", time_at(9)))
    )
    assert Run(published, "slow").of_stored_samples() == (0, 0, 4, 4)
    assert published.metrics.read().count() == 4


def test_run_resumed_after_commit_does_not_overwrite_later_run(published, monkeypatch):
    original_write_note = Run.write_note

    def fail_before_checkpoint(run, step, checkpoint):
        _fail_after("publish")(step)
        original_write_note(run, step, checkpoint)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Run, "write_note", fail_before_checkpoint)
        Run(published, "older", latest=2, retries=0).of_stored_samples()
    process_samples(published)
    version = published.versions.current()
    assert Run(published, "older", latest=2).of_stored_samples() == (0, 0, 1, 1)
    assert published.versions.current() == version


def test_incremental_run_restores_windows_omitted_by_latest_only_range_run(published):
    expected_metrics = collect_sorted(published.metrics.read())
    assert process_range(published, TimeRange(T0, time_at(2)), latest=2) == (1, 1)
    process_incremental(published)
    assert collect_sorted(published.metrics.read()) == expected_metrics


@pytest.mark.parametrize("job", JOBS)
def test_second_writer_is_rejected_before_any_write(spark, store, job):
    with store.lock():
        paths_before = set(local_path(store.location).rglob("*"))
        with pytest.raises(StoreBusyError, match=spark.sparkContext.applicationId):
            JOBS[job](SignalStore(spark, store.location))
        assert set(local_path(store.location).rglob("*")) == paths_before


def test_run_holds_lock_between_steps_and_releases_it_on_failure(spark, published):
    def attempt_concurrent_run(step: str) -> None:
        with pytest.raises(StoreBusyError):
            Run(SignalStore(spark, published.location), "second").of_stored_samples()
        _fail_after("write_anomalies")(step)

    with pytest.raises(InterruptedError):
        Run(published, "first", after_step=attempt_concurrent_run).of_stored_samples()
    assert not local_path(f"{published.location}/runs/second").exists()
    assert Run(
        SignalStore(spark, published.location), "second"
    ).of_stored_samples() == (0, 0, 3, 3)


def test_stale_lock_blocks_writers_only_until_lease_expires(spark, store):
    files.touch(spark, f"{store.location}/writers/killed")
    with pytest.raises(StoreBusyError, match="killed"):
        append_samples(store, make_df(spark, [sample()]))
    _backdate_files(f"{store.location}/writers", LEASE_DURATION + timedelta(seconds=1))
    assert append_samples(store, make_df(spark, [sample()])) == 1


def test_active_writer_renews_lease(spark, tmp_path):
    first_lock, second_lock = (
        WriterLock(spark, str(tmp_path), lease=timedelta(seconds=2)) for _ in range(2)
    )
    with first_lock.held():
        time.sleep(3)
        with pytest.raises(StoreBusyError), second_lock.held():
            pass


def test_writer_with_expired_lease_cannot_overwrite_newer_commit(spark, store):
    with pytest.raises(StoreBusyError, match="lease ran out"), store.change():
        append_samples(store, make_df(spark, [sample()]), "asleep")
        _backdate_files(f"{store.location}/writers", 2 * LEASE_DURATION)
        append_samples(
            SignalStore(spark, store.location), make_df(spark, [sample()]), "successor"
        )
    assert collect_sorted(store.samples.scan(), "delivery_id") == [("successor",)]
    assert not store.samples.has_completed("asleep")


def test_run_with_expired_lease_does_not_append_to_newer_results(spark, published):
    def expire_lease_and_publish(step: str) -> None:
        if step == "write_anomalies":
            _backdate_files(f"{published.location}/writers", 2 * LEASE_DURATION)
            process_samples(
                SignalStore(spark, published.location), detected_at=time_at(5)
            )

    with pytest.raises(StoreBusyError, match="lease ran out"):
        Run(
            published, "asleep", retries=0, after_step=expire_lease_and_publish
        ).of_stored_samples(time_at(4))
    assert (
        collect_sorted(published.anomalies.read(), "detected_at") == [(time_at(5),)] * 3
    )
    assert Run(published, "asleep").of_stored_samples() == (0, 0, 3, 3)
    assert (
        collect_sorted(published.anomalies.read(), "detected_at") == [(time_at(4),)] * 3
    )


def test_concurrent_writers_are_serialized_without_lost_updates(spark, store):
    barrier = threading.Barrier(4)

    def increment_three_times(writer_store: SignalStore) -> None:
        barrier.wait()
        for _ in range(3):
            with writer_store.lock(timedelta(minutes=1)):
                writer_store.versions.amend(
                    settings={
                        "count": writer_store.versions.current().settings.get(
                            "count", 0
                        )
                        + 1
                    }
                )

    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                increment_three_times,
                [store, store, *(SignalStore(spark, store.location) for _ in range(2))],
            )
        )
    assert store.versions.current().settings["count"] == 12


def test_vacuum_deletes_obsolete_files_only_after_grace_period(spark, published):
    apply_corrections(published, make_delivery_df(spark, [sample(voltage=3.0)]))
    files_before = list_parquet_files(published.location)
    expected_rows = collect_sorted(published.rows_per_device())
    assert (
        published.free_storage() == []
        and list_parquet_files(published.location) == files_before
    )
    assert (
        published.free_storage(NO_DELAY) == []
        and published.versions.unused(NO_DELAY) == []
    )
    assert all(
        list_parquet_files(table.location) == list_table_files(table)
        for table in published.main_tables.values()
    )
    assert list_parquet_files(published.location) < files_before
    assert (
        collect_sorted(SignalStore(spark, published.location).rows_per_device())
        == expected_rows
    )


def test_vacuum_lists_but_never_deletes_files_written_by_another_process(
    spark, published, monkeypatch
):
    obsolete_files = list_table_files(published.metrics) | list_table_files(
        published.anomalies
    )
    monkeypatch.setattr(files, "_made_by_this_process", set())
    process_samples(published, make_df(spark, window("clipping")))
    paths_before = set(local_path(published.location).rglob("*"))
    skipped_locations = published.free_storage(NO_DELAY)
    assert set(local_path(published.location).rglob("*")) == paths_before
    assert {
        path for location in skipped_locations for path in list_parquet_files(location)
    } == obsolete_files
    assert not files.remove_if_owned(spark, published.location)


def test_catalog_drops_obsolete_partitions_only_on_vacuum(spark, published):
    store = SignalStore(spark, published.location, "tidied").create()
    process_samples(store, make_df(spark, window("clipping")))
    show_partitions_sql = f"SHOW PARTITIONS tidied_files.{store.metrics.name}"
    assert spark.sql(show_partitions_sql).count() == 3
    store.free_storage(NO_DELAY)
    assert (
        spark.sql(show_partitions_sql).count()
        == spark.table(f"tidied.{store.metrics.name}").count()
        == 1
    )
