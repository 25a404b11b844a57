"""Queries that train models on a dataset's samples. Fitted models are saved in the shared directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wavegrade.models import clusters, early_warning, mode_classifier, novelty, outliers
from wavegrade.queries.common import (
    SEED,
    TRAINING_CUTOFF,
    compute_window_metrics,
    read_samples,
)
from wavegrade.session import new_temp_path


def signal_mode_classifier(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = TRAINING_CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Train a classifier on labelled windows before ``cutoff`` and predict the signal mode of each later window."""
    return mode_classifier.train_and_score(
        read_samples(spark, folder), cutoff, new_temp_path(spark, "modes"), seed
    )


def fault_early_warning(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """For each window after the training period, predict the probability of an anomaly in its channel's next second."""
    return early_warning.train_and_score(
        compute_window_metrics(spark, folder),
        cutoff,
        new_temp_path(spark, "early-warning"),
    )


def window_clusters(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Assign each window to one of five operating states using unsupervised clustering."""
    return clusters.cluster_windows(
        compute_window_metrics(spark, folder),
        new_temp_path(spark, "clusters"),
        seed=seed,
    )


def window_outlier_scores(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score each window after the training period by its distance from the healthy training windows."""
    return outliers.train_and_score(
        read_samples(spark, folder), cutoff, new_temp_path(spark, "outliers")
    )


def novel_waveform_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Detect captures that match no known signal mode and group them by how they deviate."""
    return novelty.detect_novel_captures(read_samples(spark, folder))
