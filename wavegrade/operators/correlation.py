"""Crosstalk and shared interference between the channels of a device."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wavegrade.operators.arrays import flatten, map_arrays
from wavegrade.operators.joins import broadcast_if_small
from wavegrade.operators.packed import (
    DENSE_ROW_THRESHOLD,
    merge_dense_waveforms,
    with_offsets,
)
from wavegrade.schemas import BIGINT, DOUBLE, INT, WINDOW_KEY, columns
from wavegrade.session import materialize, get_shuffle_partitions

_DEVICE_SECOND_KEY = ["window_start", "device_id"]
_PAIRS_SCHEMA = columns(
    pairs=ArrayType(columns(a=INT, b=INT, pair_count=BIGINT, correlation=DOUBLE))
)
# To avoid cancellation error, recompute a pair directly if a centred sum of squares is at most this fraction of the raw sum.
_CANCELLATION_THRESHOLD = 1e-5


def compute_channel_correlation(
    samples: DataFrame, min_pairs: int = 20, tile_size: int = 32
) -> DataFrame:
    """Compute the Pearson correlation of voltages at matching timestamps, per device, second and channel pair.

    Duplicate timestamps use the maximum voltage. The correlation is null if either channel is constant.

    To avoid a self-join on samples, each second of a channel is packed into one row and a device's channels
    are correlated together by matrix multiplication. Devices with more than ``tile_size`` channels are hashed into
    tiles, and each tile pair forms its own group, so a waveform is sent to Python once per tile pair.
    """
    offset_samples = with_offsets(samples)
    window_sizes = materialize(
        offset_samples.groupBy(*WINDOW_KEY)
        .count()
        .where(F.col("count") >= min(min_pairs, DENSE_ROW_THRESHOLD))
    )
    waveforms = (
        merge_dense_waveforms(
            offset_samples, WINDOW_KEY, window_sizes, voltage=F.max("voltage")
        )
        .groupBy(*WINDOW_KEY)
        .agg(F.collect_list(F.struct("offset", "voltage")).alias("points"))
        .where(F.size("points") >= min_pairs)
    )
    tile_count = F.coalesce("tiles", F.lit(1))
    tile_pairs = (
        waveforms.join(
            broadcast_if_small(_compute_tile_counts(window_sizes, tile_size)),
            _DEVICE_SECOND_KEY,
            "left",
        )
        .withColumn("tile", F.pmod(F.xxhash64("channel_id"), tile_count))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), tile_count - 1)))
        .withColumn(
            "tile_pair",
            F.least("tile", "partner") * tile_count + F.greatest("tile", "partner"),
        )
        .repartition(
            get_shuffle_partitions(samples.sparkSession),
            *_DEVICE_SECOND_KEY,
            "tile_pair",
        )
        .groupBy(*_DEVICE_SECOND_KEY, "tile_pair")
        .agg(
            F.collect_list(F.struct("channel_id", "tile", "partner", "points")).alias(
                "channels"
            )
        )
    )
    channel_groups = tile_pairs.where(F.size("channels") > 1).withColumn(
        "names", F.col("channels.channel_id")
    )
    correlated = map_arrays(
        channel_groups, _correlate_groups, ["channels"], _PAIRS_SCHEMA
    )
    pairs = correlated.select(*_DEVICE_SECOND_KEY, "names", F.inline("pairs"))
    a, b = F.get("names", "a"), F.get("names", "b")
    return pairs.where(F.col("pair_count") >= min_pairs).select(
        *_DEVICE_SECOND_KEY,
        F.least(a, b).alias("channel_a"),
        F.greatest(a, b).alias("channel_b"),
        "pair_count",
        "correlation",
    )


def _compute_tile_counts(window_sizes: DataFrame, tile_size: int) -> DataFrame:
    """Return the number of ``tiles`` for each device and second that needs more than one."""
    tile_counts = window_sizes.groupBy(*_DEVICE_SECOND_KEY).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    return materialize(tile_counts.where(F.col("tiles") > 1))


def _pearson(x: np.ndarray, y: np.ndarray) -> float:
    # Subtract the first value so that a constant input becomes exactly zero.
    x, y = (shifted - shifted.mean() for shifted in (x - x[0], y - y[0]))
    scale = np.sqrt(x @ x) * np.sqrt(y @ y)
    return x @ y / scale if scale > 0 else np.nan


def _correlate(voltages: np.ndarray, pair_mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return row indices, overlap counts and correlations for overlapping pairs in ``pair_mask``. Missing values are -inf."""
    present = np.isfinite(voltages)
    mask = present.astype(float)
    values = np.where(present, voltages, 0.0)
    values = (
        values - values.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
    ) * mask
    counts = mask @ mask.T
    sums = values @ mask.T
    squares = (values * values) @ mask.T
    products = values @ values.T
    a, b = np.nonzero(pair_mask & (counts > 0))
    count = counts[a, b]
    centred_ss_a = squares[a, b] - sums[a, b] ** 2 / count
    centred_ss_b = squares[b, a] - sums[b, a] ** 2 / count
    is_stable = (centred_ss_a > _CANCELLATION_THRESHOLD * squares[a, b]) & (
        centred_ss_b > _CANCELLATION_THRESHOLD * squares[b, a]
    )
    scale = np.sqrt(np.where(is_stable, centred_ss_a, 1)) * np.sqrt(
        np.where(is_stable, centred_ss_b, 1)
    )
    correlation = (products[a, b] - sums[a, b] * sums[b, a] / count) / scale
    for pair in np.flatnonzero(~is_stable):
        overlap = present[a[pair]] & present[b[pair]]
        correlation[pair] = _pearson(
            voltages[a[pair], overlap], voltages[b[pair], overlap]
        )
    return a, b, count.astype(np.int64), np.clip(correlation, -1, 1)


def _correlate_groups(groups: pa.ListArray) -> list[pa.Array]:
    channel_counts, tile, partner = flatten(groups, "tile", "partner")
    sizes, offset, voltage = flatten(
        groups.flatten().field("points"), "offset", "voltage"
    )
    point_bounds = np.concatenate(([0], np.cumsum(sizes)))
    results = []
    for start, end in pairwise(np.concatenate(([0], np.cumsum(channel_counts)))):
        points = slice(point_bounds[start], point_bounds[end])
        channels = np.arange(end - start)
        unique_offsets, column_indices = np.unique(offset[points], return_inverse=True)
        voltages = np.full((len(channels), len(unique_offsets)), -np.inf)
        np.maximum.at(
            voltages,
            (np.repeat(channels, sizes[start:end]), column_indices),
            voltage[points],
        )
        pair_mask = (channels[:, None] < channels) & (
            partner[start:end, None] == tile[start:end]
        )
        results.append(_correlate(voltages, pair_mask))
    fields = [
        pa.array(np.concatenate(parts), from_pandas=True) for parts in zip(*results)
    ]
    list_offsets = np.concatenate(
        ([0], np.cumsum([len(pairs[0]) for pairs in results]))
    )
    all_pairs = pa.StructArray.from_arrays(
        fields, ["a", "b", "pair_count", "correlation"]
    )
    return [pa.ListArray.from_arrays(list_offsets, all_pairs)]
