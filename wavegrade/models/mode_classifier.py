"""Signal mode classification from the waveform, including the frequency change that no grading rule detects.

A random forest is trained on the operator tags. Its features come from fitting the standard tones to each
window, and are normalised by the converter's full scale so that one model serves the whole fleet.
"""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavegrade.functions.clock import timestamp_ntz_literal
from wavegrade.functions.converter import DEFAULT_FULL_SCALE
from wavegrade.functions.numeric import finite_or_default, is_finite
from wavegrade.functions.waveform import MODES, WAVEFORMS
from wavegrade.models.training import (
    build_assembler,
    repartition_deterministically,
    round_features,
)
from wavegrade.operators.packed import with_offsets
from wavegrade.operators.spectral import fit_best_tone, with_tone_basis
from wavegrade.schemas import WINDOW_KEY
from wavegrade.session import cached, materialize
from wavegrade.sources import files

log = logging.getLogger(__name__)

FEATURES = ("amplitude", "residual", "tone_share", "tone_hz", "swing")
MIN_SAMPLES = 20


def _encode_mode(tag_col: str) -> Column:
    """Return the tag's index in ``MODES``, or -1. Integers allow hash aggregation; strings force a sort aggregate."""
    return F.coalesce(
        *(F.when(F.col(tag_col) == mode, index) for index, mode in enumerate(MODES)),
        F.lit(-1),
    )


def _decode_mode(index: Column) -> Column:
    return F.get(F.lit(list(MODES)), index)


def window_features(samples: DataFrame) -> DataFrame:
    """Return the features of each window with enough samples, and its ``tag`` if they all share one known mode."""
    full_scale = F.col("reference_voltage")
    effective_scale = F.when(
        is_finite(full_scale) & (full_scale > 0), full_scale
    ).otherwise(DEFAULT_FULL_SCALE)
    normalised_voltage = F.col("voltage") / effective_scale
    windows = (
        with_tone_basis(with_offsets(samples, "reference_voltage", "signal_mode"))
        .withColumns(
            {"relative": normalised_voltage, "mode": _encode_mode("signal_mode")}
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("samples_count"),
            fit_best_tone("relative").alias("fit"),
            F.var_pop("relative").alias("variance"),
            (F.max("relative") - F.min("relative")).alias("swing"),
            F.when(F.min("mode") == F.max("mode"), _decode_mode(F.min("mode"))).alias(
                "tag"
            ),
        )
    )
    feature_exprs = {
        "amplitude": F.col("fit.amplitude"),
        "residual": F.sqrt("fit.error"),
        "tone_share": F.when(
            F.col("swing") > 0, 1 - F.try_divide("fit.error", "variance")
        ),
        "tone_hz": F.col("fit.tone_hz").cast("double"),
        "swing": F.col("swing"),
    }
    return windows.filter(F.col("samples_count") >= MIN_SAMPLES).select(
        *WINDOW_KEY,
        *(finite_or_default(feature_exprs[name], 0.0).alias(name) for name in FEATURES),
        "tag",
    )


def _build_nominal_examples(spark: SparkSession) -> DataFrame:
    """Build one synthetic example per mode from its nominal waveform, so that untagged modes are still represented."""

    def build_example(mode: str) -> Column:
        volts, tone_hz, noise_volts = WAVEFORMS[mode]
        amplitude = volts / DEFAULT_FULL_SCALE
        noise = noise_volts / DEFAULT_FULL_SCALE
        values = (
            amplitude,
            noise,
            amplitude**2 / (amplitude**2 + 2 * noise**2),
            tone_hz,
            2 * amplitude + 4 * noise,
        )
        return F.struct(
            *(F.lit(value).alias(name) for name, value in zip(FEATURES, values)),
            F.lit(mode).alias("tag"),
        )

    return spark.range(1).select(F.inline(F.array(*map(build_example, MODES))))


def train(features: DataFrame, seed: int = 0) -> PipelineModel:
    """Fit the random forest to the tagged rows from ``window_features``."""
    tagged = features.filter(F.col("tag").isNotNull())
    examples = tagged.unionByName(
        _build_nominal_examples(features.sparkSession), allowMissingColumns=True
    )
    labelled = examples.withColumn("label", _encode_mode("tag").cast("double"))
    forest = RandomForestClassifier(numTrees=15, maxDepth=6, maxBins=64, seed=seed)
    with cached(repartition_deterministically(labelled, FEATURES)) as training_data:
        return Pipeline(stages=[build_assembler(FEATURES), forest]).fit(training_data)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add each window's ``predicted_mode``, and the predicted class probability as ``confidence``."""
    return model.transform(round_features(features, FEATURES)).select(
        *features.columns,
        _decode_mode(F.col("prediction").cast("int")).alias("predicted_mode"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def compute_accuracy_by_mode(predictions: DataFrame) -> dict[str, dict[str, float]]:
    """Return the ``window_count`` and ``accuracy`` for each of the five tags that occurs in ``predictions``."""
    is_correct = (F.col("predicted_mode") == F.col("tag")).cast("double")
    per_tag = (
        predictions.filter(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.count("*"), F.avg(is_correct))
    )
    return {
        tag: {"window_count": count, "accuracy": accuracy}
        for tag, count, accuracy in sorted(per_tag.collect())
    }


def load(location: str) -> PipelineModel:
    """Load the model that ``train_and_score`` saved under ``location``."""
    return PipelineModel.load(f"{location}/model")


def train_and_score(
    samples: DataFrame, cutoff: datetime, location: str, seed: int = 0
) -> DataFrame:
    """Train on the windows before ``cutoff`` and predict the mode of those from then on.

    The model and its holdout accuracy are saved under ``location``, which must be a new path.
    """
    features = materialize(window_features(samples))
    is_training = F.col("window_start") < timestamp_ntz_literal(cutoff)
    model = train(features.filter(is_training), seed)
    model.save(f"{location}/model")
    predictions = predict(model, features.filter(~is_training))
    accuracy = compute_accuracy_by_mode(predictions)
    files.write_note(samples.sparkSession, f"{location}/accuracy.json", accuracy)
    log.info("accuracy per mode on the later windows: %s", accuracy)
    return predictions.select(*WINDOW_KEY, "predicted_mode", "confidence")
