"""Tests for delivery tracking and idempotency across corrections, compactions and restarts."""

import pytest

from tests.builders import (
    DAY,
    T0,
    time_at,
    make_samples,
    make_delivery_df,
    list_table_files,
    make_df,
    collect_sorted,
    sample,
    window,
)
from wavegrade import schemas
from wavegrade.plans.intake import append_samples, take_in
from wavegrade.plans.ledger import build_delivery_report
from wavegrade.plans.publishing import process_samples
from wavegrade.plans.retention import expire_samples
from wavegrade.plans.updates import apply_corrections, merge_late_samples
from wavegrade.sources.store import SignalStore

TEN_ROWS = make_samples([1.0] * 10, adc_value=1)


def test_append_is_idempotent_per_delivery_id(spark, store):
    batch = make_df(spark, window("normal") + window("noisy", time_at(DAY)))
    assert append_samples(store, batch, "007") == 4
    files_before = list_table_files(store.samples)
    assert (
        append_samples(store, batch, "again")
        == append_samples(store, batch, "again")
        == 4
    )
    assert collect_sorted(store.samples.scan().groupBy("delivery_id").count()) == [
        ("007", 4),
        ("again", 4),
    ]
    assert files_before < list_table_files(store.samples)


@pytest.mark.parametrize("name", ["", "../elsewhere", "a b", "_hidden"])
def test_rejects_invalid_delivery_id(spark, store, name):
    with pytest.raises(ValueError, match="must start with"):
        store.samples.append(make_df(spark, [sample()]), name)


def test_replayed_delivery_does_not_overwrite_correction(spark, any_store):
    delivery = make_delivery_df(spark, [*TEN_ROWS, sample(adc_value=-1)], batch_id=7)
    assert take_in(any_store, delivery, "first") == (10, 1)
    apply_corrections(
        any_store, make_delivery_df(spark, [sample(voltage=2.0)], batch_id=8), "fix"
    )
    reopened_store = SignalStore(spark, any_store.location)
    version = any_store.versions.current()
    assert take_in(reopened_store, delivery, "first") == (10, 1)
    assert reopened_store.versions.current() == version
    assert collect_sorted(
        reopened_store.samples.scan(),
        "event_time",
        "voltage",
        "delivery_id",
        "batch_id",
        "received_at",
    ) == [
        (T0, 2.0, "fix", 8, time_at(1)),
        *(
            (row["event_time"], 1.0, "first", 7, time_at(1, row["event_time"]))
            for row in TEN_ROWS[1:]
        ),
    ]
    assert reopened_store.samples.read().columns == schemas.SAMPLES_SCHEMA.names


def test_replayed_correction_does_not_overwrite_newer_correction(spark, store):
    append_samples(store, make_df(spark, [sample(voltage=1.0)]), "first")
    for delivery_id, voltage, expected_count in (
        ("older", 2.0, 1),
        ("newer", 3.0, 1),
        ("older", 2.0, 0),
    ):
        assert (
            apply_corrections(
                store, make_delivery_df(spark, [sample(voltage=voltage)]), delivery_id
            ).count()
            == expected_count
        )
    append_samples(store, make_df(spark, [sample(voltage=1.0)]), "first")
    assert (
        collect_sorted(store.samples.read(), "voltage")
        == collect_sorted(store.metrics.read(), "max_voltage")
        == [(3.0,)]
    )


def test_replayed_delivery_is_skipped_across_jobs(spark, store):
    delivery = make_delivery_df(spark, window("noisy"))
    take_in(store, delivery, "once")
    process_samples(store)
    version = store.versions.current()
    merge_late_samples(store, delivery, "once")
    apply_corrections(store, delivery, "once")
    assert store.versions.current() == version


def test_empty_delivery_is_recorded_as_completed(spark, store):
    assert append_samples(store, make_df(spark, []), "empty") == 0
    append_samples(store, make_df(spark, [sample()]))
    assert (
        append_samples(store, make_df(spark, [sample()]), "empty") == 0
        and store.samples.read().count() == 1
    )


def test_delivery_report_reconciles_with_written_row_counts(spark, any_store):
    store = any_store
    other_device_row = sample(time_at(DAY), device_id="DEV", adc_value=5)
    written_counts = [
        append_samples(
            store,
            make_df(
                spark, [sample(time_at(-DAY)), sample(), sample(), other_device_row]
            ),
            "a",
        )
    ]
    written_counts += [
        take_in(
            store,
            make_delivery_df(spark, TEN_ROWS[:4]).union(
                make_delivery_df(spark, TEN_ROWS[4:], 2)
            ),
            "b",
        )[0]
    ]
    store.samples.compact()
    apply_corrections(store, make_delivery_df(spark, [sample(adc_value=100)], 3), "c")
    expire_samples(store, T0)
    report = build_delivery_report(store)
    assert collect_sorted(report) == [
        ("a", "DEV", 1, 1, 0, 0, 5, 0, None),
        ("a", "dev", 3, 0, 2, 1, 0, 0, None),
        ("b", "dev", 10, 9, 1, 0, 9, 2, time_at(1.009)),
        ("c", "dev", 1, 1, 0, 0, 100, 1, time_at(1)),
    ]
    assert collect_sorted(report.groupBy("delivery_id").sum("written_rows")) == list(
        zip("abc", [*written_counts, 1])
    )
