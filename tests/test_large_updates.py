"""Tests for updates whose key sets are too large to broadcast."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    time_at,
    make_samples,
    make_delivery_df,
    list_table_files,
    make_df,
    collect_sorted,
    sample,
    window,
)
from wavegrade.operators import joins
from wavegrade.operators.metrics import window_metrics
from wavegrade.plans import updates
from wavegrade.plans.intake import append_samples
from wavegrade.plans.ledger import build_delivery_report
from wavegrade.plans.publishing import process_samples


@pytest.fixture
def nothing_fits(spark, monkeypatch, several_tasks) -> Iterator[None]:
    for module in (joins, updates):
        monkeypatch.setattr(module, "fits_broadcast", lambda *_: False, raising=False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_correction_copies_unaffected_samples_without_shuffle(
    spark, store, nothing_fits
):
    unaffected_rows = [sample(time_at(second)) for second in range(1, 400)]
    stored_rows = [
        *make_samples([1.0] * 3),
        sample(voltage=1.25),
        sample(device_id=None),
        *unaffected_rows,
    ]
    append_samples(store, make_df(spark, stored_rows).coalesce(1), "first")
    corrections = [sample(voltage=2.0), sample(time_at(0.5), 3.0)]
    report_df = updates.apply_corrections(
        store, make_delivery_df(spark, corrections), "fix", grading=None
    )
    assert collect_sorted(report_df, "voltage", "replaced_rows", "action") == [
        (2.0, 2, "update"),
        (3.0, 0, "insert"),
    ]
    assert collect_sorted(store.samples.read()) == collect_sorted(
        make_df(spark, [*stored_rows[1:3], *stored_rows[4:], *corrections])
    )
    assert ("first", "dev", 403, 2) in collect_sorted(
        build_delivery_report(store),
        "delivery_id",
        "device_id",
        "written_rows",
        "corrected_rows",
    )
    assert max(
        pq.ParquetFile(path).metadata.num_rows
        for path in list_table_files(store.samples)
    ) >= len(unaffected_rows)


@pytest.mark.parametrize(("words", "most_passing"), [(1, 20_000), (500, 2200)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_passing
):
    candidates_df, unmatched_df = joins.build_bloom_splitter(
        spark.range(0, 20_000, 10), ["id"], words
    )(spark.range(20_000))
    assert sorted(collect_sorted(candidates_df) + collect_sorted(unmatched_df)) == [
        (number,) for number in range(20_000)
    ]
    assert (
        unmatched_df.filter("id % 10 = 0").isEmpty()
        and candidates_df.count() <= most_passing
    )


def test_metrics_merge_writes_unchanged_windows_to_one_file_per_partition(
    spark, store, nothing_fits
):
    existing_rows = [
        row for second in range(60) for row in window("normal", time_at(second))
    ]
    late_rows = window("noisy")
    process_samples(store, make_df(spark, existing_rows))
    updates.merge_into_metrics(
        store.metrics, window_metrics(make_df(spark, late_rows)), "late"
    )
    columns = ("window_start", "samples_count", "max_voltage", "quality_label")
    assert collect_sorted(store.metrics.read(), *columns) == collect_sorted(
        window_metrics(make_df(spark, existing_rows + late_rows)), *columns
    )
    assert len(list_table_files(store.metrics)) <= 2
