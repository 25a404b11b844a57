"""Shared helpers for model training."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavegrade.schemas import WINDOW_KEY

_EXAMPLES_PER_PARTITION = 500_000
_MIN_PARTITIONS = 4
_FEATURE_DECIMALS = 9


def build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    """Build the pipeline stage that assembles ``feature_cols`` into one vector column."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def round_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Round ``feature_cols`` to remove floating-point noise that depends on summation order."""
    return df.withColumns(
        {name: F.round(name, _FEATURE_DECIMALS) for name in feature_cols}
    )


def repartition_deterministically(
    examples: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Round, repartition and sort ``examples`` so that partitioning and row order depend only on the data.

    Spark's estimators draw random numbers per partition and row, so a seed alone does not make training reproducible.
    """
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(examples.count() / _EXAMPLES_PER_PARTITION)
    )
    return (
        round_features(examples, feature_cols)
        .repartition(num_partitions, *WINDOW_KEY)
        .sortWithinPartitions(*WINDOW_KEY, *feature_cols)
    )
