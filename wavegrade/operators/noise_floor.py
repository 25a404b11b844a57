"""Estimate the noise floor of each ADC by iterative sigma clipping.

Clipped and stuck ADC codes produce large conversion errors that would dominate a plain standard deviation.
Outliers are therefore dropped and the mean and standard deviation recomputed until no outliers remain.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.converter import MAX_BITS, max_adc_code
from wavegrade.functions.grading import stddev_or_zero
from wavegrade.functions.numeric import is_finite
from wavegrade.operators.arrays import map_arrays
from wavegrade.operators.joins import (
    broadcast_if_small,
    aggregate_after_skew_join,
    split_by_group_size,
)
from wavegrade.operators.metrics import filter_finite_samples
from wavegrade.schemas import BIGINT, DOUBLE, INT, SERIES_KEY, columns
from wavegrade.session import materialize

NOISE_FLOOR_SCHEMA = columns(
    kept_count=BIGINT,
    dropped_count=BIGINT,
    rounds=INT,
    mean_error=DOUBLE,
    noise_floor=DOUBLE,
)


def estimate_noise_floor(
    samples: DataFrame,
    sigmas: float = 3.0,
    min_samples: int = 20,
    max_rows_in_task: int = 1_000_000,
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each series' conversion errors, in volts.

    A series of up to ``max_rows_in_task`` rows is clipped to convergence in one task, after a single shuffle.
    Larger series stay distributed and need one aggregation per iteration. Both paths give the same result.
    """
    error = F.col("adc_value") * F.col("reference_voltage") / max_adc_code(
        "adc_resolution"
    ) - F.col("voltage")
    valid_samples = filter_finite_samples(samples).filter(
        is_finite("reference_voltage") & F.col("adc_resolution").between(1, MAX_BITS)
    )
    errors = valid_samples.select(*SERIES_KEY, error.alias("error"))
    small_series_errors, large_series_errors = split_by_group_size(
        errors, SERIES_KEY, max_rows_in_task
    )
    noise_floors = _sigma_clip_in_tasks(small_series_errors, sigmas)
    if large_series_errors is not None:
        noise_floors = noise_floors.unionByName(
            _sigma_clip_distributed(materialize(large_series_errors), sigmas)
        )
    return noise_floors.filter(
        F.col("kept_count") + F.col("dropped_count") >= min_samples
    )


def _sigma_clip_in_tasks(errors: DataFrame, sigmas: float) -> DataFrame:
    per_series = errors.groupBy(*SERIES_KEY).agg(
        F.collect_list("error").alias("errors")
    )
    return map_arrays(
        per_series,
        partial(_sigma_clip_batch, sigmas=sigmas),
        ["errors"],
        NOISE_FLOOR_SCHEMA,
    )


def _sigma_clip_batch(error_lists: pa.ListArray, sigmas: float) -> list[tuple]:
    return list(
        zip(*(_sigma_clip(errors.values.to_numpy(), sigmas) for errors in error_lists))
    )


def _sigma_clip(
    errors: np.ndarray, sigmas: float
) -> tuple[int, int, int, float, float]:
    inliers, iterations = np.sort(errors), 0
    while inliers[0] < inliers[-1]:
        is_outlier = np.abs(inliers - inliers.mean()) > sigmas * inliers.std(ddof=1)
        if not is_outlier.any():
            break
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        len(inliers),
        len(errors) - len(inliers),
        iterations,
        inliers.mean(),
        inliers.std(ddof=1) if inliers[0] < inliers[-1] else 0.0,
    )


def _sigma_clip_distributed(errors: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip large series by repeated aggregation.

    Inliers always form a contiguous value range, so the state is one row per series and the errors need no shuffle.
    """
    error = F.col("error")
    stats_aggs = [
        F.count("*").alias("kept_count"),
        F.min(error).alias("lowest"),
        F.max(error).alias("highest"),
        F.avg(error).alias("mean_error"),
        stddev_or_zero(F.stddev_samp(error), F.min(error), F.max(error)).alias(
            "noise_floor"
        ),
    ]

    def is_outlier(col_name: str) -> Column:
        return F.abs(F.col(col_name) - F.col("mean_error")) > sigmas * F.col(
            "noise_floor"
        )

    has_converged = (F.col("lowest") == F.col("highest")) | ~(
        is_outlier("lowest") | is_outlier("highest")
    )
    state = errors.groupBy(*SERIES_KEY).agg(F.count("*").alias("total"), *stats_aggs)
    converged_dfs = []
    while True:
        state = materialize(state)
        converged_dfs.append(
            state.filter(has_converged).withColumn("rounds", F.lit(len(converged_dfs)))
        )
        unconverged = state.filter(~has_converged)
        if unconverged.isEmpty():
            break
        inliers = errors.join(broadcast_if_small(unconverged), list(SERIES_KEY)).filter(
            error.between(F.col("lowest"), F.col("highest")) & ~is_outlier("error")
        )
        state = aggregate_after_skew_join(inliers, [*SERIES_KEY, "total"], *stats_aggs)
    noise_floors = reduce(DataFrame.unionByName, converged_dfs)
    return noise_floors.withColumn(
        "dropped_count", F.col("total") - F.col("kept_count")
    ).select(*SERIES_KEY, *NOISE_FLOOR_SCHEMA.names)
