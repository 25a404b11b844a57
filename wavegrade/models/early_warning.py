"""Early-warning model that predicts whether a channel's next second will be anomalous.

A logistic regression uses the window's quality label, its SNR margin to the threshold, and the channel's
recent anomaly rates. The features use neither future samples nor operator tags.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wavegrade.functions.clock import timestamp_ntz_literal
from wavegrade.functions.grading import EVIDENCE_BY_LABEL, is_anomalous
from wavegrade.functions.numeric import finite_or_default
from wavegrade.models.training import build_assembler
from wavegrade.operators.history import with_trailing_window_columns, with_next_label
from wavegrade.schemas import WINDOW_KEY
from wavegrade.session import materialize
from wavegrade.settings import DEFAULT_GRADING, Grading
from wavegrade.sources import files

log = logging.getLogger(__name__)

FEATURES = (
    *(f"is_{label}" for label in EVIDENCE_BY_LABEL),
    "snr_margin",
    "last_few_anomalous",
    "lately_anomalous",
)

_SHORT_LOOKBACK_WINDOWS = 2
_LONG_LOOKBACK_WINDOWS = 30
_MARGIN_SCALE_DB = 2.0


class EvaluationErrors(NamedTuple):
    """Mean squared errors over ``outcomes`` windows, for the model and a baseline predicting the training base rate."""

    outcomes: int
    model: float | None
    baseline: float | None


def build_window_features(
    metrics: DataFrame, grading: Grading = DEFAULT_GRADING
) -> DataFrame:
    """Return each window's features and ``outcome``: 1 if the next is anomalous, 0 if not, null if a gap follows."""
    anomaly_flag = is_anomalous().cast("double")

    def rolling_anomaly_rates(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "last_few_anomalous": F.avg(anomaly_flag).over(
                window_spec.rowsBetween(-_SHORT_LOOKBACK_WINDOWS, 0)
            ),
            "lately_anomalous": F.avg(anomaly_flag).over(
                window_spec.rowsBetween(-_LONG_LOOKBACK_WINDOWS, 0)
            ),
        }

    windows = with_next_label(
        metrics.select(*WINDOW_KEY, "snr_db", "quality_label"), grading.window
    )
    return with_trailing_window_columns(
        windows,
        _LONG_LOOKBACK_WINDOWS,
        rolling_anomaly_rates,
        block_size=1000 * _LONG_LOOKBACK_WINDOWS,
    ).select(
        *WINDOW_KEY,
        *(
            (F.col("quality_label") == label).cast("double").alias(f"is_{label}")
            for label in EVIDENCE_BY_LABEL
        ),
        finite_or_default(
            F.tanh((F.col("snr_db") - grading.min_snr_db) / _MARGIN_SCALE_DB), 0.0
        ).alias("snr_margin"),
        "last_few_anomalous",
        "lately_anomalous",
        is_anomalous("next_label").cast("double").alias("outcome"),
    )


@dataclass(frozen=True)
class WarningModel:
    """Logistic regression weights. Scoring is a column expression that Spark compiles with the rest of the plan."""

    intercept: float
    weights: dict[str, float]
    training_rate: float | None

    @classmethod
    def learn(cls, examples: DataFrame) -> "WarningModel":
        """Fit to rows from ``build_window_features``. One all-zero example per class keeps single-class data solvable."""
        dummy_examples = examples.sparkSession.range(2).select(
            *(F.lit(0.0).alias(name) for name in FEATURES),
            F.col("id").cast("double").alias("outcome"),
        )
        labelled = examples.filter(F.col("outcome").isNotNull()).select(
            *dummy_examples.columns
        )
        regression = LogisticRegression(
            labelCol="outcome", regParam=1e-3, maxIter=50, tol=1e-5
        )
        fitted = regression.fit(
            build_assembler(FEATURES).transform(labelled.unionByName(dummy_examples))
        )
        weights = dict(zip(FEATURES, fitted.coefficients.toArray().tolist()))
        return cls(fitted.intercept, weights, labelled.agg(F.avg("outcome")).first()[0])

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "WarningModel":
        return cls(**files.read_note(spark, f"{location}/model.json"))

    def save(self, spark: SparkSession, location: str) -> None:
        files.write_note(spark, f"{location}/model.json", asdict(self))

    def probability(self) -> Column:
        """Return the probability that the next window is anomalous, for a row from ``build_window_features``."""
        log_odds = self.intercept + sum(
            F.col(name) * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-log_odds))

    def errors(self, features: DataFrame) -> EvaluationErrors:
        """Compute the mean squared error of the model and the baseline on windows with a known outcome."""
        predictions = (self.probability(), F.lit(self.training_rate).cast("double"))
        mse_aggs = (
            F.avg(F.pow(prediction - F.col("outcome"), 2)) for prediction in predictions
        )
        return EvaluationErrors(*features.agg(F.count("outcome"), *mse_aggs).first())


def train_and_score(
    metrics: DataFrame,
    cutoff: datetime,
    location: str,
    grading: Grading = DEFAULT_GRADING,
) -> DataFrame:
    """Train on the outcomes that were complete by ``cutoff``, and score every window from then on.

    The model and the holdout errors of both the model and the baseline are saved under ``location``.
    """
    spark = metrics.sparkSession
    features = materialize(build_window_features(metrics, grading))
    model = WarningModel.learn(
        features.filter(
            F.col("window_start") <= timestamp_ntz_literal(cutoff - 2 * grading.window)
        )
    )
    model.save(spark, location)
    holdout = features.filter(F.col("window_start") >= timestamp_ntz_literal(cutoff))
    errors = model.errors(holdout)
    files.write_note(spark, f"{location}/errors.json", errors._asdict())
    log.info(
        "on %d later outcomes the squared error is %s, against %s for the baseline",
        *errors,
    )
    return holdout.select(*WINDOW_KEY, model.probability().alias("probability"))
