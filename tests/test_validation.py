"""Tests for conforming deliveries to the sample schema and for the data quality gates."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, T0, make_df, collect_sorted, sample
from tests.comparison import assert_same_rows
from wavegrade import schemas
from wavegrade.errors import (
    EmptyInputError,
    InvalidSamplesError,
    SchemaMismatchError,
    TooFewRowsError,
)
from wavegrade.operators.gates import (
    require_gradable_samples,
    require_min_rows,
    build_row_count_report,
)
from wavegrade.operators.validation import (
    conform_delivery_schema,
    filter_rejected_rows,
    filter_valid_rows,
    build_validation_report,
)
from wavegrade.plans.intake import take_in
from wavegrade.sources.dataset import Dataset


def test_columns_are_resolved_by_name_and_cast_to_schema(spark):
    samples_df = make_df(spark, [sample(sample_index=7)])
    nonconforming_df = samples_df.select(
        *reversed(samples_df.columns), F.lit("ignored").alias("firmware")
    ).withColumns(
        {
            "event_time": F.col("event_time").cast("timestamp"),
            "sample_index": F.col("sample_index").cast("decimal(20,0)"),
            "adc_resolution": F.col("adc_resolution").cast("short"),
            "voltage": F.col("voltage").cast("float"),
        }
    )
    assert_same_rows(
        filter_valid_rows(nonconforming_df).select(*schemas.SAMPLES_SCHEMA.names),
        samples_df,
    )


def test_integer_overflow_rejects_only_affected_row(spark):
    overflow_df = make_df(spark, [sample()]).withColumn(
        "sample_index", F.lit(Decimal(2**64 - 1))
    )
    assert collect_sorted(
        filter_rejected_rows(overflow_df), "event_time", "failed_columns"
    ) == [(T0, "sample_index")]


def test_schema_error_lists_all_missing_and_incompatible_columns(spark):
    invalid_df = (
        make_df(spark, [sample()])
        .drop("voltage")
        .withColumn("adc_value", F.lit(2047.5))
    )
    with pytest.raises(
        SchemaMismatchError, match="voltage is missing; adc_value is double, not int"
    ):
        conform_delivery_schema(invalid_df)


def test_union_of_valid_and_rejected_rows_equals_delivery(spark, awkward_folder):
    delivery_df = Dataset(spark, awkward_folder).delivery()
    assert_same_rows(
        filter_valid_rows(delivery_df).union(
            filter_rejected_rows(delivery_df).drop("failed_columns")
        ),
        delivery_df,
    )


def test_empty_delivery_passes_validation_for_all_columns(spark):
    report = collect_sorted(build_validation_report(make_df(spark, [])))
    assert report == [
        (name, 0, 0, 0, True) for name in sorted(schemas.SAMPLES_SCHEMA.names)
    ]


def test_strict_ingestion_fails_before_writing(spark, store):
    with pytest.raises(
        InvalidSamplesError,
        match=r"device_id \(1 null, 0 out of range\), voltage \(0 null, 1 out",
    ):
        take_in(
            store,
            make_df(spark, [sample(), sample(device_id=None), sample(voltage=NAN)]),
            strict=True,
        )
    assert store.samples.read().isEmpty() and store.quarantine.read().isEmpty()
    assert take_in(store, make_df(spark, [sample()]), strict=True) == (1, 0)


def test_row_count_check_passes_at_minimum_and_reports_counts_on_failure(spark):
    assert require_min_rows("readings", spark.range(5), 5) == 5
    with pytest.raises(
        TooFewRowsError, match="readings has 5 rows but needs at least 6"
    ):
        require_min_rows("readings", spark.range(5), 6)
    report = collect_sorted(build_row_count_report({"empty": spark.range(0)}, (0, 1)))
    assert report == [("empty", 0, 0, True), ("empty", 1, 0, False)]


@pytest.mark.parametrize(
    "rows",
    [[], [sample(voltage=NAN)], [sample(None)]],
    ids=["none", "not finite", "no time"],
)
def test_input_without_gradable_samples_raises(spark, rows):
    with pytest.raises(EmptyInputError):
        require_gradable_samples(make_df(spark, rows))
