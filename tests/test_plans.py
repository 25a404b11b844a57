"""Tests for pipeline runs, reruns and incremental updates of a store."""

from datetime import date, timedelta

import pytest
from pyspark import TaskContext

from tests.builders import (
    DAY,
    NAN,
    T0,
    time_at,
    make_samples,
    make_delivery_rows,
    make_delivery_df,
    corrupt_files,
    list_table_files,
    make_df,
    collect_sorted,
    sample,
    window,
)
from tests.comparison import assert_same_rows, assert_same_table
from wavegrade import schemas
from wavegrade.errors import EmptyInputError, TooFewRowsError
from wavegrade.operators.anomalies import anomaly_records
from wavegrade.operators.metrics import window_metrics
from wavegrade.plans import runs
from wavegrade.plans.audits import audit, reconcile
from wavegrade.plans.intake import append_samples
from wavegrade.plans.publishing import process_samples
from wavegrade.plans.runs import Run
from wavegrade.plans.updates import (
    apply_corrections,
    backfill,
    process_incremental,
    merge_late_samples,
    process_range,
)
from wavegrade.settings import Grading, TimeRange
from wavegrade.sources.dataset import Dataset

STEPS = [
    "start",
    "append",
    "check_samples",
    "write_metrics",
    "write_anomalies",
    "publish",
    "check_metrics",
]
FIRST_RUN = time_at(10 * DAY)
SECOND_RUN = time_at(11 * DAY)


def _published(spark, store, rows):
    append_samples(store, make_df(spark, rows))
    process_samples(store, store.samples.read(), detected_at=FIRST_RUN)


def _assert_matches_full_regrade(store) -> None:
    metrics_df = window_metrics(store.samples.read())
    assert_same_rows(store.metrics.read(), metrics_df)
    assert_same_rows(
        store.anomalies.read().drop("detected_at"),
        anomaly_records(metrics_df, T0).drop("detected_at"),
    )


def test_rerun_overwrites_results_unless_input_is_empty(spark, store):
    faulty_df = make_df(
        spark,
        window("noisy")
        + window("clipping", time_at(DAY))
        + window("normal", time_at(1)),
    )
    assert (
        process_samples(store, faulty_df) == process_samples(store, faulty_df) == (3, 2)
    )
    with pytest.raises(EmptyInputError):
        process_samples(store, make_df(spark, [sample(voltage=NAN)]))
    assert (store.metrics.read().count(), store.anomalies.read().count()) == (3, 2)
    assert process_samples(store, make_df(spark, window("normal"))) == (1, 0)
    assert (store.metrics.read().count(), store.anomalies.read().count()) == (1, 0)


def test_latest_rows_are_graded_even_if_limit_splits_window(spark, store):
    rows = make_samples([1.0, 2.0, 1.5, 1.75], device_id="a") + make_samples(
        [1.0, 2.0, 1.5, NAN], device_id="b"
    )
    process_samples(store, make_df(spark, rows), latest=3)
    assert collect_sorted(
        store.metrics.read(), "device_id", "samples_count", "quality_label"
    ) == [("a", 2, "normal")]


def test_run_resumed_after_each_step_matches_uninterrupted_run(spark, store):
    delivery_df = make_delivery_df(
        spark,
        window("noisy") * 2 + window("normal", time_at(DAY)) + [sample(adc_value=-1)],
    )
    completed_steps = []

    def interrupt(step):
        completed_steps.append(step)
        raise InterruptedError(step)

    for attempt in range(len(STEPS)):
        with pytest.raises(InterruptedError):
            Run(store, "nightly", after_step=interrupt).of_delivery(
                delivery_df, time_at(attempt)
            )
    assert Run(store, "nightly", after_step=interrupt).of_delivery(delivery_df) == (
        6,
        1,
        2,
        1,
    )
    assert completed_steps == STEPS
    assert collect_sorted(store.rows_per_device()) == [("dev", 6, 2, 1)]
    assert collect_sorted(store.anomalies.read(), "detected_at") == [(time_at(0),)]


def test_step_retry_after_write_does_not_duplicate_rows(spark, store, monkeypatch):
    attempts, original_take_in = [], runs.take_in

    def fail_after_write(*args):
        attempts.append(original_take_in(*args))
        if len(attempts) < 3:
            raise OSError("connection lost")
        return attempts[-1]

    monkeypatch.setattr(runs, "take_in", fail_after_write)
    Run.new(store, retries=2, retry_delay=timedelta(0)).of_delivery(
        make_delivery_df(spark, window("noisy"))
    )
    assert len(attempts) == 3
    assert store.samples.read().count() == 2


def test_task_retries_write_each_row_exactly_once(spark, store, awkward_folder):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test: the executor is gone")

    samples_df = Dataset(spark, awkward_folder).samples()
    flaky_df = samples_df.mapInArrow(fail_on_first_attempt, samples_df.schema)
    assert append_samples(store, flaky_df) == samples_df.count()
    assert (
        process_samples(store, flaky_df).metrics_rows
        == window_metrics(samples_df).count()
    )
    assert_same_rows(store.samples.read(), samples_df)
    _assert_matches_full_regrade(store)


def test_failed_row_count_check_stops_run_without_retry(spark, store):
    completed_steps = []
    run = Run.new(
        store,
        retries=5,
        retry_delay=timedelta(hours=1),
        after_step=completed_steps.append,
    )
    with pytest.raises(TooFewRowsError, match=schemas.SAMPLES_TABLE):
        run.of_delivery(make_delivery_df(spark, [sample(device_id=None)]))
    assert completed_steps == STEPS[:2]


def test_late_delivery_changes_anomalies_only_for_affected_windows(spark, any_store):
    store = any_store
    stored_rows = [sample(), sample(time_at(DAY)), *window("normal", time_at(1))]
    stored_rows += window("clipping", time_at(2)) + window("clipping", time_at(3))
    _published(spark, store, stored_rows)
    late_rows = [
        sample(time_at(0.5), 1.75),
        sample(time_at(1.5), 3.5),
        sample(time_at(3.5), 3.5),
        sample(time_at(4)),
        sample(time_at(DAY), 1.75),
    ]
    affected_df = merge_late_samples(
        store, make_delivery_df(spark, late_rows), detected_at=SECOND_RUN
    )
    assert collect_sorted(
        affected_df, "window_start", "previous_label", "quality_label"
    ) == [
        (time_at(0), "noisy", "normal"),
        (time_at(1), "normal", "clipping"),
        (time_at(3), "clipping", "clipping"),
        (time_at(4), None, "noisy"),
        (time_at(DAY), "noisy", "normal"),
    ]
    assert collect_sorted(
        store.anomalies.read(), "detected_at", "metric_name", "metric_value"
    ) == [
        (FIRST_RUN, "clipping_count", 2.0),
        (SECOND_RUN, "clipping_count", 1.0),
        (SECOND_RUN, "clipping_count", 3.0),
        (SECOND_RUN, "snr_db", 0.0),
    ]


def test_late_merge_is_idempotent_and_matches_full_regrade(
    spark, store, awkward_folder
):
    dataset = Dataset(spark, awkward_folder)
    append_samples(store, dataset.samples())
    process_samples(store, store.samples.read())
    unaffected_metrics = store.metrics.read().filter("device_id = 'veteran'").toArrow()
    for _ in range(2):
        merge_late_samples(store, dataset.delivery(), "late")
        _assert_matches_full_regrade(store)
    assert_same_table(
        store.metrics.read().filter("device_id = 'veteran'").toArrow(),
        unaffected_metrics,
        tolerance=0,
    )


def test_backfill_is_idempotent_and_overwrites_only_its_date_range(spark, any_store):
    store = any_store
    _published(
        spark,
        store,
        [row for day in range(3) for row in window("noisy", time_at(day * DAY))],
    )
    for _ in range(2):
        assert backfill(
            store, date(2025, 3, 6), date(2025, 3, 7), Grading(min_snr_db=5), SECOND_RUN
        ) == (1, 0)
        labels = [
            label
            for _, label in collect_sorted(
                store.metrics.read(), "window_start", "quality_label"
            )
        ]
        assert labels == ["noisy", "normal", "noisy"]
        assert (
            collect_sorted(store.anomalies.read(), "detected_at") == [(FIRST_RUN,)] * 2
        )


def test_correction_regrades_window_spanning_multiple_hours(spark, live_store):
    grading = Grading(window=timedelta(minutes=150))
    append_samples(
        live_store,
        make_df(
            spark, [sample(time_at(600 * step), 1 + step / 100) for step in range(40)]
        ),
    )
    process_samples(live_store, grading=grading)
    apply_corrections(
        live_store,
        make_delivery_df(spark, [sample(time_at(600 * 20), 3.0)]),
        grading=grading,
    )
    assert_same_rows(
        live_store.metrics.read(), window_metrics(live_store.samples.read(), grading)
    )


def test_corrections_upsert_by_key_and_leave_other_rows_unchanged(spark, store):
    append_samples(
        store,
        make_df(
            spark,
            [sample(voltage=1.0), sample(time_at(1), NAN), sample(time_at(1), NAN)],
        ),
        "first",
    )
    append_samples(store, make_df(spark, [sample(voltage=1.1)]), "emptied")
    affected_files = list_table_files(store.samples)
    append_samples(store, make_df(spark, [sample(time_at(2))]), "untouched")
    unaffected_files = list_table_files(store.samples) - affected_files
    rows = make_delivery_rows([sample(voltage=2.9)], delay=1) + make_delivery_rows(
        [sample(voltage=2.0), sample(time_at(DAY))], delay=9
    )
    corrections_df = make_df(
        spark,
        rows + make_delivery_rows([sample(time_at(2), NAN)]),
        schemas.DELIVERY_SCHEMA,
    )
    expected_df = make_df(
        spark,
        [
            sample(voltage=2.0),
            *[sample(time_at(1), NAN)] * 2,
            sample(time_at(2)),
            sample(time_at(DAY)),
        ],
    )

    report_df = apply_corrections(store, corrections_df)
    assert collect_sorted(report_df, "event_time", "replaced_rows", "action") == [
        (T0, 2, "update"),
        (time_at(DAY), 0, "insert"),
    ]
    assert_same_rows(store.samples.read(), expected_df)
    apply_corrections(store, corrections_df)
    assert_same_rows(store.samples.read(), expected_df)
    assert unaffected_files and unaffected_files < list_table_files(store.samples)


def test_correction_then_late_merge_matches_full_regrade(spark, any_store):
    store = any_store
    _published(
        spark,
        store,
        window("clipping")
        + window("noisy", time_at(1))
        + window("noisy", time_at(DAY)),
    )
    apply_corrections(
        store,
        make_delivery_df(spark, [*window("normal"), sample(time_at(7200))]),
        detected_at=SECOND_RUN,
    )
    merge_late_samples(
        store,
        make_delivery_df(
            spark, [sample(time_at(0.5), 1.6), sample(time_at(7200.5), 1.75)]
        ),
    )
    _assert_matches_full_regrade(store)
    assert collect_sorted(store.anomalies.read(), "detected_at") == [(FIRST_RUN,)] * 2


def test_single_row_correction_rewrites_one_partition_per_table(spark, live_store):
    store = live_store
    _published(
        spark,
        store,
        [
            sample(time_at(hour * 3600), device_id=f"dev-{n}")
            for hour in range(3)
            for n in range(16)
        ],
    )
    files_before = {
        name: list_table_files(table) for name, table in store.main_tables.items()
    }
    apply_corrections(
        store, make_delivery_df(spark, [sample(voltage=3.4, device_id="dev-0")])
    )
    for name, table in store.main_tables.items():
        assert (
            len(files_before[name]) >= 9
            and len(files_before[name] - list_table_files(table)) == 1
        )
    _assert_matches_full_regrade(store)


def test_process_range_preserves_results_outside_range(spark, any_store):
    store = any_store
    _published(
        spark,
        store,
        [
            row
            for seconds in (0, 1, 2, DAY)
            for row in window("noisy", time_at(seconds))
        ],
    )
    assert process_range(
        store, TimeRange(time_at(0.5), time_at(2)), grading=Grading(min_snr_db=5)
    ) == (1, 0)
    labels = [
        label
        for _, label in collect_sorted(
            store.metrics.read(), "window_start", "quality_label"
        )
    ]
    assert labels == ["noisy", "normal", "noisy", "noisy"]
    assert collect_sorted(store.anomalies.read(), "detected_at") == [(FIRST_RUN,)] * 3


def test_reconcile_repairs_stale_missing_and_orphaned_results(spark, any_store):
    store = any_store
    _published(
        spark,
        store,
        [
            row
            for seconds in (0, 1, 2, DAY)
            for row in window("noisy", time_at(seconds))
        ],
    )
    store.samples.update_once(
        "deleted", None, lambda df: df.filter("event_date = '2025-03-05'")
    )
    corrections = (
        window("normal", time_at(1))
        + window("noisy", time_at(2))
        + window("clipping", time_at(3))
    )
    apply_corrections(store, make_delivery_df(spark, corrections), grading=None)
    findings_df = reconcile(store, detected_at=SECOND_RUN)
    assert collect_sorted(findings_df, "window_start", "finding") == [
        (time_at(1), "stale"),
        (time_at(3), "missing"),
        (time_at(DAY), "orphaned"),
    ]
    assert audit(store).isEmpty()
    assert collect_sorted(store.anomalies.read(), "detected_at") == [
        (FIRST_RUN,),
        (FIRST_RUN,),
        (SECOND_RUN,),
    ]
    store.anomalies.replace(store.anomalies.scan().limit(1))
    assert reconcile(store).isEmpty()
    _assert_matches_full_regrade(store)


def test_incremental_run_reads_only_changed_partitions_and_matches_full_regrade(
    spark, any_store
):
    store = any_store
    previous_day_rows = window("noisy", time_at(-DAY))
    append_samples(
        store,
        make_df(
            spark, previous_day_rows + window("noisy") + window("noisy", time_at(1))
        ),
    )
    assert process_incremental(store, detected_at=FIRST_RUN) == (3, 3)
    corrupt_files(
        path for path in list_table_files(store.samples) if "2025-03-04" in str(path)
    )
    append_samples(
        store, make_df(spark, [sample(time_at(0.5), 3.4), sample(time_at(DAY))])
    )
    apply_corrections(
        store, make_delivery_df(spark, window("normal", time_at(1))), grading=None
    )
    assert [process_incremental(store, detected_at=SECOND_RUN) for _ in range(2)] == [
        (3, 2),
        (0, 0),
    ]
    samples_df = store.samples.read_between(TimeRange(T0)).union(
        make_df(spark, previous_day_rows)
    )
    assert_same_rows(store.metrics.read(), window_metrics(samples_df))
    assert collect_sorted(store.anomalies.read(), "detected_at") == [
        (FIRST_RUN,),
        (SECOND_RUN,),
        (SECOND_RUN,),
    ]


def test_incremental_run_does_full_refresh_only_after_partial_run_or_threshold_change(
    spark, store
):
    append_samples(store, make_df(spark, window("noisy") + window("noisy", time_at(1))))
    assert Run.new(store).of_stored_samples()[2:] == (2, 2) and process_incremental(
        store
    ) == (0, 0)
    append_samples(store, make_df(spark, window("noisy")))
    assert store.samples.compact() and process_incremental(store) == (1, 1)
    assert process_samples(store, latest=2) == (1, 1) and process_incremental(
        store
    ) == (2, 2)
    assert process_incremental(store, Grading(min_snr_db=5)) == (2, 0)
