"""Tests for the models, evaluated on held-out windows."""

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    T0,
    time_at,
    make_samples,
    make_df,
    collect_sorted,
    sine_wave,
    window,
)
from tests.comparison import assert_same_rows
from wavegrade import schemas
from wavegrade.functions.clock import timestamp_ntz_literal
from wavegrade.functions.waveform import WAVEFORMS
from wavegrade.models import clusters, early_warning, mode_classifier, novelty, outliers
from wavegrade.operators.metrics import window_metrics
from wavegrade.queries import learning
from wavegrade.queries.common import (
    TRAINING_CUTOFF,
    compute_window_metrics,
    read_samples,
)

KEY = list(schemas.WINDOW_KEY)


def _load_window_groups(spark, data_dir):
    """Load samples with a finite voltage into pandas and group them by window."""
    samples_pdf = read_samples(spark, data_dir).toArrow().to_pandas()
    samples_pdf = samples_pdf[np.isfinite(samples_pdf.voltage)]
    return samples_pdf.assign(
        window_start=samples_pdf.event_time.dt.floor("s")
    ).groupby(KEY)


def test_classifier_predicts_holdout_windows_without_label_leakage(
    spark, fleet_folder, tmp_path
):
    predictions_df = learning.signal_mode_classifier(spark, fleet_folder)
    ground_truth = (
        _load_window_groups(spark, fleet_folder)
        .signal_mode.agg(["size", "nunique", "first"])
        .reset_index()
    )
    holdout = ground_truth[
        (ground_truth["size"] >= 20) & (ground_truth.window_start >= TRAINING_CUTOFF)
    ]
    joined = holdout.merge(predictions_df.toArrow().to_pandas(), on=KEY)
    assert len(joined) == len(holdout) == predictions_df.count()
    assert joined.confidence.between(0, 1).all()
    labeled = joined[(joined["nunique"] == 1) & joined["first"].isin(WAVEFORMS)]
    is_correct = labeled["first"] == labeled.predicted_mode
    assert (
        is_correct.mean() > 0.92
        and is_correct.groupby(labeled["first"]).mean().min() > 0.8
    )

    masked_label = F.when(
        F.col("event_time") < timestamp_ntz_literal(TRAINING_CUTOFF),
        F.col("signal_mode"),
    ).otherwise("noisy")
    relabeled_df = (
        read_samples(spark, fleet_folder)
        .withColumn("signal_mode", masked_label)
        .repartition(5)
    )
    assert_same_rows(
        mode_classifier.train_and_score(
            relabeled_df, TRAINING_CUTOFF, str(tmp_path), seed=42
        ),
        predictions_df,
    )

    unseen_rows = [
        row
        for mode, (amplitude, hz, sigma) in WAVEFORMS.items()
        for row in make_samples(
            sine_wave(100, hz, amplitude, sigma), device_id=mode, signal_mode=""
        )
    ]
    loaded_model = mode_classifier.load(str(tmp_path))
    scored_df = mode_classifier.predict(
        loaded_model, mode_classifier.window_features(make_df(spark, unseen_rows))
    )
    assert collect_sorted(scored_df, "device_id", "predicted_mode") == [
        (mode, mode) for mode in sorted(WAVEFORMS)
    ]
    expected_accuracy = pytest.approx((joined.predicted_mode == "noisy").mean())
    report = json.loads((tmp_path / "accuracy.json").read_text())
    assert report == {
        "noisy": {"window_count": len(holdout), "accuracy": expected_accuracy}
    }


def test_early_warning_beats_base_rate_without_lookahead(spark, fleet_folder, tmp_path):
    metrics_df = compute_window_metrics(spark, fleet_folder)
    windows = metrics_df.toArrow().to_pandas()
    next_outcomes = windows[KEY].assign(
        window_start=windows.window_start - np.timedelta64(1, "s"),
        outcome=(windows.quality_label != "normal") * 1.0,
    )
    windows = windows.merge(next_outcomes, on=KEY, how="left")
    is_holdout = windows.window_start >= TRAINING_CUTOFF
    predictions_df = learning.fault_early_warning(spark, fleet_folder)
    holdout = windows[is_holdout].merge(predictions_df.toArrow().to_pandas(), on=KEY)
    assert len(holdout) == is_holdout.sum() == predictions_df.count()
    baseline_mse = ((holdout.outcome - windows[~is_holdout].outcome.mean()) ** 2).mean()
    assert ((holdout.outcome - holdout.probability) ** 2).mean() < 0.6 * baseline_mse

    up_to_midpoint = F.col("window_start") <= timestamp_ntz_literal(
        holdout.window_start.sort_values().iloc[len(holdout) // 2].to_pydatetime()
    )
    truncated_predictions_df = early_warning.train_and_score(
        metrics_df.where(up_to_midpoint), TRAINING_CUTOFF, str(tmp_path)
    )
    assert_same_rows(
        truncated_predictions_df, predictions_df.where(up_to_midpoint), tolerance=1e-6
    )
    errors = json.loads((tmp_path / "errors.json").read_text())
    assert errors["model"] < errors["baseline"]
    unseen_df = make_df(spark, window("normal") + window("clipping", device_id="z"))
    features_df = early_warning.build_window_features(window_metrics(unseen_df))
    loaded_model = early_warning.WarningModel.load(spark, str(tmp_path))
    healthy, faulty = collect_sorted(
        features_df.select("device_id", loaded_model.probability().alias("probability"))
    )
    assert healthy[1] < 0.5 < faulty[1]


def _assert_clusters_converged(metrics_df, clustered_df, num_clusters: int) -> float:
    """Assert convergence and return the ratio of within-cluster to total sum of squares."""
    windows = (
        metrics_df.toArrow()
        .to_pandas()
        .merge(clustered_df.toArrow().to_pandas(), on=KEY, validate="one_to_one")
    )
    assert len(windows) == metrics_df.count() and set(windows.cluster_id) == set(
        range(num_clusters)
    )
    features = windows[list(clusters.FEATURES)]
    points = (
        ((features - features.mean()) / features.std(ddof=0))
        .mul(features.nunique() > 1)
        .fillna(0)
    )
    centroids = points.groupby(windows.cluster_id).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(windows)), windows.cluster_id]
    assert assigned_distances == pytest.approx(windows.distance.to_numpy(), abs=1e-9)
    assert np.mean(windows.distance <= distances.min(axis=1) + 1e-9) >= 0.995
    return (windows.distance**2).sum() / max((points**2).sum().sum(), 1)


def test_clustering_converges_and_is_deterministic_for_fixed_seed(
    spark, fleet_folder, tmp_path
):
    metrics_df = compute_window_metrics(spark, fleet_folder)
    clustered_df = learning.window_clusters(spark, fleet_folder)
    assert _assert_clusters_converged(metrics_df, clustered_df, 5) < 0.35
    assert_same_rows(
        clusters.cluster_windows(metrics_df.repartition(3), str(tmp_path), seed=42),
        clustered_df,
    )
    sizes = {
        cluster["cluster_id"]: cluster["size"]
        for cluster in json.loads((tmp_path / "clusters.json").read_text())
    }
    assert sizes == Counter(
        row[0] for row in collect_sorted(clustered_df, "cluster_id")
    )


@pytest.mark.parametrize(
    ("levels", "count"),
    [
        ([0.1] * 9, 1),
        ([0.1, 0.7, 0.3] * 5, 3),
        ([0.1] * 900 + [0.2, 0.2 + 1e-7, 0.2 + 2e-7, 5], 5),
    ],
)
def test_no_empty_clusters_unless_too_few_distinct_points(
    spark, tmp_path, levels, count
):
    rows = [
        {"window_start": time_at(step), "device_id": "dev", "channel_id": "ch"}
        | {"rms_voltage": level, "noise_level": 0.1, "snr_db": 0.0}
        for step, level in enumerate(levels)
    ]
    metrics_df = make_df(spark, rows, schemas.METRICS_SCHEMA)
    _assert_clusters_converged(
        metrics_df, clusters.cluster_windows(metrics_df, str(tmp_path)), count
    )


def test_outlier_scores_are_mahalanobis_distances(spark, fleet_folder):
    windows = _load_window_groups(spark, fleet_folder).agg(
        size=("voltage", "size"),
        mean=("voltage", "mean"),
        deviation=("voltage", "std"),
        swing=("voltage", lambda voltages: voltages.max() - voltages.min()),
        healthy=("signal_mode", lambda modes: (modes == "normal").all()),
    )
    windows = windows[windows["size"] >= 20]
    is_holdout = windows.index.get_level_values(0) >= TRAINING_CUTOFF
    features = windows[["mean", "deviation", "swing"]]
    training = features[~is_holdout & windows.healthy]
    centered = (features[is_holdout] - training.mean()).to_numpy()
    expected = np.sqrt(
        np.einsum("ij,jk,ik->i", centered, np.linalg.inv(training.cov()), centered)
    )
    scores = collect_sorted(learning.window_outlier_scores(spark, fleet_folder))
    assert [row[:3] for row in scores] == list(features[is_holdout].index)
    assert [row[3] for row in scores] == pytest.approx(list(expected))
    assert [row[4] for row in scores] == list(expected > 4)


@pytest.mark.parametrize("case", ["too few", "constant", "dependent"])
def test_outlier_scores_are_null_without_usable_profile(spark, tmp_path, case):
    def make_voltages(second):
        if case == "too few":
            return sine_wave(20, noise=0.1, seed=second)
        return (
            sine_wave(20)
            if case == "constant"
            else sine_wave(20, amplitude=0.1 * (second + 1)) + 0.01 * second**2
        )

    train_count = 9 if case == "too few" else 12
    samples_df = make_df(
        spark,
        [
            row
            for second in range(train_count + 1)
            for row in make_samples(make_voltages(second), time_at(second))
        ],
    )
    scores_df = outliers.train_and_score(
        samples_df, time_at(train_count), str(tmp_path)
    )
    assert collect_sorted(scores_df) == [
        (time_at(train_count), "dev", "ch", None, None)
    ]
    assert (
        outliers.HealthyProfile.load(spark, str(tmp_path)).window_count == train_count
    )


def test_novelty_detection_groups_unknown_faults_and_ignores_known_modes(spark):
    def make_capture(mode, second, **overrides):
        amplitude, hz, sigma = WAVEFORMS[mode]
        return make_samples(
            sine_wave(100, hz, amplitude, sigma, seed=second),
            time_at(second),
            **{"signal_mode": mode, **overrides}
        )

    fault_injectors = {
        "high spikiness": lambda row: (
            row | {"voltage": 3.3, "adc_value": 4095}
            if row["sample_index"] == 15
            else row
        ),
        "high stuck_bits": lambda row: row | {"adc_value": row["adc_value"] & ~2},
        "high code_offset": lambda row: row | {"adc_value": row["adc_value"] + 30},
        "high code_scatter": lambda row: (
            row | {"adc_value": 2048} if 40 <= row["sample_index"] < 60 else row
        ),
    }
    rows = [
        row
        for mode in WAVEFORMS
        for second in range(40)
        for row in make_capture(mode, second, device_id=mode)
    ]
    rows += make_capture("noisy", 50, device_id="wrongly tagged", signal_mode="normal")
    rows += make_capture("clipping", 50, device_id="untagged", signal_mode="")
    rows += [
        inject_fault(row) | {"device_id": name}
        for name, inject_fault in fault_injectors.items()
        for second in range(3)
        for row in make_capture("normal", second)
    ]
    novel_df = novelty.detect_novel_captures(make_df(spark, rows))
    assert set(collect_sorted(novel_df, "nearest_mode")) == {("normal",)}
    assert collect_sorted(
        novel_df, "device_id", "departure", "group_captures", "capture_start"
    ) == [
        (name, name, 3, time_at(second, T0))
        for name in sorted(fault_injectors)
        for second in range(3)
    ]


def test_novel_captures_are_small_fraction_of_fleet_data(spark, fleet_folder):
    novel_df = learning.novel_waveform_discovery(spark, fleet_folder)
    assert (
        0
        < novel_df.count()
        < 0.15 * compute_window_metrics(spark, fleet_folder).count()
    )
    assert novel_df.select("departure").distinct().count() >= 4
