"""Outlier detection that scores windows by their Mahalanobis distance from healthy ones."""

from dataclasses import asdict, dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavegrade.functions.clock import timestamp_ntz_literal
from wavegrade.operators.metrics import (
    grade_summaries,
    assign_windows,
    summarise_samples,
)
from wavegrade.operators.thresholds import has_only_tag
from wavegrade.schemas import WINDOW_KEY
from wavegrade.session import materialize
from wavegrade.sources import files

FEATURES = ("mean_voltage", "noise_level", "peak_to_peak")
MIN_SAMPLES = 20
MIN_TRAINING_WINDOWS = 10

# A correlation matrix whose smallest eigenvalue is below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def build_window_features(samples: DataFrame) -> DataFrame:
    """Return the features of each window with enough samples, and whether all its samples are tagged ``normal``."""
    windows = grade_summaries(
        summarise_samples(
            assign_windows(samples),
            WINDOW_KEY,
            has_only_tag("normal").alias("is_healthy"),
        )
    )
    return windows.filter(F.col("samples_count") >= MIN_SAMPLES).select(
        *WINDOW_KEY, *FEATURES, "is_healthy"
    )


@dataclass(frozen=True)
class HealthyProfile:
    """The mean and sample covariance of the features of healthy windows."""

    window_count: int
    mean: list[float | None]
    covariance: list[list[float | None]]

    @classmethod
    def learn(cls, features: DataFrame) -> "HealthyProfile":
        """Fit the profile in a single aggregation over the healthy rows from ``build_window_features``."""

        def covariance(a: str, b: str) -> Column:
            return F.when(
                (F.min(a) < F.max(a)) & (F.min(b) < F.max(b)), F.covar_samp(a, b)
            ).otherwise(0.0)

        covariance_matrix = F.array(
            *(F.array(*(covariance(a, b) for b in FEATURES)) for a in FEATURES)
        )
        return cls(
            *features.filter("is_healthy")
            .agg(F.count("*"), F.array(*map(F.avg, FEATURES)), covariance_matrix)
            .first()
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "HealthyProfile":
        return cls(**files.read_note(spark, f"{location}/profile.json"))

    def save(self, spark: SparkSession, location: str) -> None:
        files.write_note(spark, f"{location}/profile.json", asdict(self))

    def distance(self) -> Column:
        """Return a row's Mahalanobis distance, or null with too few training windows or a singular covariance."""
        covariance = np.array(self.covariance, dtype=float)
        stddevs = np.sqrt(np.diag(covariance))
        if self.window_count < MIN_TRAINING_WINDOWS or not (
            np.isfinite(covariance).all() and stddevs.all()
        ):
            return F.lit(None).cast("double")
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        if eigenvalues[0] < _SINGULARITY_TOLERANCE:
            return F.lit(None).cast("double")
        whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
        deltas = [F.col(name) - mean for name, mean in zip(FEATURES, self.mean)]
        components = [
            sum(delta * weight for delta, weight in zip(deltas, row))
            for row in whitening.tolist()
        ]
        return F.sqrt(sum(component * component for component in components))


def score(
    profile: HealthyProfile, features: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return each window's distance as ``score``, flagging those above ``threshold`` as outliers."""
    scored = features.select(*WINDOW_KEY, profile.distance().alias("score"))
    return scored.withColumn("is_outlier", F.col("score") > threshold)


def train_and_score(samples: DataFrame, cutoff: datetime, location: str) -> DataFrame:
    """Fit the profile on the windows before ``cutoff``, save it under ``location``, and score the remaining windows."""
    features = materialize(build_window_features(samples))
    is_training = F.col("window_start") < timestamp_ntz_literal(cutoff)
    profile = HealthyProfile.learn(features.filter(is_training))
    profile.save(samples.sparkSession, location)
    return score(profile, features.filter(~is_training))
