"""Tests for the physical plan properties that let queries scale to a large fleet."""

import re

import pytest

from wavegrade.queries import dashboards, grades, samples, signals, steps
from wavegrade.session import (
    SHARED_DIR_CONF_KEY,
    materialize,
    new_temp_path,
    get_shared_dir,
)


def _get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_scanned_columns(df) -> set[str]:
    (scan,) = (
        df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .mkString("\n")
        .strip()
        .splitlines()
    )
    return set(re.findall(r"(\w+)#\d+", scan.partition("]")[0]))


def test_grading_reads_five_columns_and_shuffles_only_partial_aggregates(
    spark, fleet_folder
):
    metrics_df = steps.window_metrics(spark, fleet_folder)
    pre_shuffle_plans = _get_physical_plan(metrics_df).split("Exchange")[1:]
    assert len(pre_shuffle_plans) == 1 and "partial_stddev_samp" in pre_shuffle_plans[0]
    assert _get_scanned_columns(metrics_df) == {
        "event_time",
        "device_id",
        "channel_id",
        "adc_value",
        "voltage",
    }


def test_single_metric_query_prunes_unused_columns(spark, fleet_folder):
    assert "adc_value" not in _get_scanned_columns(steps.snr_db(spark, fleet_folder))


def test_dashboard_query_pushes_down_time_range_filter(spark, fleet_folder):
    assert "GreaterThanOrEqual(event_time,2025-03-04" in _get_physical_plan(
        dashboards.snr_series(spark, fleet_folder)
    )


def test_latest_samples_per_channel_applies_limit_before_shuffle(spark, fleet_folder):
    assert (
        "Partial"
        in _get_physical_plan(
            samples.latest_samples_per_channel(spark, fleet_folder)
        ).split("Exchange")[1]
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboards.alert_rule_breaches,
        dashboards.approx_active_series,
        grades.anomaly_episodes,
        grades.label_transitions,
        grades.latest_channel_status,
        grades.learned_snr_thresholds,
        grades.mode_label_confusion,
        grades.sliding_window_metrics,
        grades.threshold_sweep,
        samples.capture_completeness,
        samples.sample_gaps,
        signals.clipping_episodes,
        signals.code_histogram,
        signals.converter_calibration,
        signals.moving_voltage_filter,
        signals.stuck_code_runs,
        signals.true_snr,
        signals.voltage_spikes,
    ],
    ids=lambda query: query.__name__,
)
def test_report_scans_samples_once_and_stays_in_jvm(spark, fleet_folder, query):
    plan = _get_physical_plan(query(spark, fleet_folder))
    assert plan.count("raw_adc_samples") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert not re.search(
        r"windowspecdefinition\(device_id#\d+, channel_id#\d+, (tick|window_start)",
        plan,
    )


def test_intermediate_results_use_configured_shared_dir(spark):
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY)
    assert get_shared_dir(spark) == shared_dir and new_temp_path(
        spark, "any"
    ).startswith(shared_dir)
    assert (
        shared_dir
        in materialize(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
