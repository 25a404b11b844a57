"""Pack waveforms of up to one second into one row each for the NumPy kernels.

Packing uses map-side partial aggregation, so one compact row per waveform is shuffled instead of one per sample.
Any number of samples can share a timestamp, however, so dense waveforms are first aggregated to one point per
timestamp. In both cases the row size is bounded and the kernels give the same result.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.clock import SECOND, duration_micros, micros_between
from wavegrade.operators.arrays import flatten
from wavegrade.operators.joins import aggregate_after_skew_join, split_by_group_size
from wavegrade.operators.metrics import assign_windows
from wavegrade.operators.points import STEP_MICROS
from wavegrade.schemas import WINDOW_KEY

MICROS_PER_SECOND = duration_micros(SECOND)
STEPS_PER_SECOND = MICROS_PER_SECOND // STEP_MICROS
DENSE_ROW_THRESHOLD = 4 * STEPS_PER_SECOND


def with_offsets(samples: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each finite sample's window key, in-window ``offset`` in microseconds, voltage and ``extra_cols``."""
    offset = micros_between("window_start", "event_time").cast("int").alias("offset")
    return assign_windows(samples).select(*WINDOW_KEY, offset, "voltage", *extra_cols)


def merge_dense_waveforms(
    rows: DataFrame,
    waveform_key: Sequence[str],
    group_sizes: DataFrame | None = None,
    **aggs: Column
) -> DataFrame:
    """Merge the rows of dense waveforms per ``offset``, using one of ``aggs`` per column. Other rows are unchanged."""
    regular_rows, dense_rows = split_by_group_size(
        rows, waveform_key, DENSE_ROW_THRESHOLD, group_sizes
    )
    if dense_rows is None:
        return regular_rows
    merged_rows = aggregate_after_skew_join(
        dense_rows,
        [*waveform_key, "offset"],
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return regular_rows.unionByName(merged_rows)


def to_weighted_points(
    rows: DataFrame, waveform_key: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Convert rows to weighted points for least squares, using ``merge_dense_waveforms``.

    Each point holds the mean ``voltage`` of ``weight`` samples. ``scatter`` is their sum of squared deviations
    from that mean, which no fitted curve can explain.
    """
    return merge_dense_waveforms(
        rows.withColumns({"weight": F.lit(1).cast("long"), "scatter": F.lit(0.0)}),
        waveform_key,
        weight=F.count("*"),
        voltage=F.avg("voltage"),
        scatter=F.var_pop("voltage") * F.count("*"),
        **extra_aggs,
    )


def packed_point_aggs() -> list[Column]:
    """Return aggregates that collect a waveform's ``points`` for ``Waveforms.of`` and sum their ``scatter``."""
    return [
        F.collect_list(F.struct("offset", "weight", "voltage")).alias("points"),
        F.sum("scatter").alias("scatter"),
    ]


def count_distinct_instants() -> Column:
    """Count the distinct time offsets in a row's ``points``."""
    return F.size(F.array_distinct("points.offset"))


def safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, epsilon: np.ndarray | float = 0.0
) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is at most ``epsilon``."""
    return np.divide(
        numerator,
        denominator,
        out=np.zeros_like(numerator),
        where=denominator > epsilon,
    )


class Waveforms(NamedTuple):
    """A batch of windows stored as flat point arrays, where ``sizes`` holds the number of points per window."""

    sizes: np.ndarray
    offset: np.ndarray
    weight: np.ndarray
    voltage: np.ndarray

    @classmethod
    def of(cls, point_lists: pa.ListArray) -> "Waveforms":
        return cls(*flatten(point_lists, "offset", "weight", "voltage"))

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @property
    def seconds(self) -> np.ndarray:
        return self.offset / MICROS_PER_SECOND

    def total(self, values: np.ndarray | int) -> np.ndarray:
        """Return the weighted sum of per-point ``values`` for each window."""
        return np.add.reduceat(self.weight * values, self.starts)

    def per_point(self, values: np.ndarray) -> np.ndarray:
        """Repeat per-window ``values`` for each point in the window."""
        return np.repeat(values, self.sizes)

    def centred(self, values: np.ndarray) -> np.ndarray:
        """Subtract each window's weighted mean from per-point ``values``."""
        return values - self.per_point(self.total(values) / self.total(1))

    def median(self, values: np.ndarray) -> np.ndarray:
        """Return the unweighted median of per-point ``values`` for each window, using the upper median for even sizes."""
        window_idx = self.per_point(np.arange(len(self.sizes)))
        return values[np.lexsort((values, window_idx))][self.starts + self.sizes // 2]

    def take(self, window_idx: np.ndarray) -> "Waveforms":
        """Select windows by index, in the given order. Indices may repeat."""
        sizes = self.sizes[window_idx]
        point_idx = np.arange(sizes.sum()) + np.repeat(
            self.starts[window_idx] - (np.cumsum(sizes) - sizes), sizes
        )
        return Waveforms(
            sizes,
            self.offset[point_idx],
            self.weight[point_idx],
            self.voltage[point_idx],
        )

    def by_instant(self) -> "Waveforms":
        """Sort each window's points by time and merge points that share an offset into their weighted mean."""
        window_idx = self.per_point(np.arange(len(self.sizes)))
        unique_keys, group_idx = np.unique(
            window_idx * MICROS_PER_SECOND + self.offset, return_inverse=True
        )
        weight = np.bincount(group_idx, self.weight)
        voltage = np.bincount(group_idx, self.weight * self.voltage) / weight
        return Waveforms(
            np.bincount(unique_keys // MICROS_PER_SECOND),
            unique_keys % MICROS_PER_SECOND,
            weight,
            voltage,
        )

    def fourier_sums(
        self, values: np.ndarray | int, max_hz: int, steps_per_hz: int = 1
    ) -> np.ndarray:
        """Return each window's weighted sum of ``values * exp(-2 pi i f t)`` for ``f`` from 0 to ``max_hz``.

        Points on the millisecond grid use an FFT, while off-grid points are summed directly.
        """
        num_bins = max_hz * steps_per_hz + 1
        window_idx = self.per_point(np.arange(len(self.sizes)))
        weighted_values = self.weight * values
        is_on_grid = self.offset % STEP_MICROS == 0
        grid_idx = (
            window_idx[is_on_grid] * STEPS_PER_SECOND
            + self.offset[is_on_grid] // STEP_MICROS
        )
        gridded_values = np.bincount(
            grid_idx, weighted_values[is_on_grid], len(self.sizes) * STEPS_PER_SECOND
        ).reshape(-1, STEPS_PER_SECOND)
        sums = np.fft.rfft(gridded_values, STEPS_PER_SECOND * steps_per_hz)[
            :, :num_bins
        ]
        exponent_per_micro = (
            -2j * np.pi * np.arange(num_bins) / steps_per_hz / MICROS_PER_SECOND
        )
        off_grid_idx = np.flatnonzero(~is_on_grid)
        for chunk in np.array_split(off_grid_idx, len(off_grid_idx) // 1000 + 1):
            np.add.at(
                sums,
                window_idx[chunk],
                weighted_values[chunk, None]
                * np.exp(np.outer(self.offset[chunk], exponent_per_micro)),
            )
        return sums

    def fit_sine(
        self, signal: np.ndarray, frequency: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fit a sinusoid to a mean-centred ``signal`` by least squares, at one ``frequency`` per window.

        Returns the sine and cosine coefficients and the explained sum of squares. The two basis vectors are
        orthogonalised first, which keeps the fit accurate when the sample times make them nearly collinear.
        """
        angle = 2 * np.pi * self.per_point(frequency) * self.seconds
        sine = self.centred(np.sin(angle))
        cosine = self.centred(np.cos(angle))
        epsilon = 1e-16 * self.total(1)
        sine_norm_sq = self.total(sine * sine)
        projection_coef = safe_divide(self.total(sine * cosine), sine_norm_sq, epsilon)
        cosine -= self.per_point(projection_coef) * sine
        sine_dot = self.total(signal * sine)
        cosine_dot = self.total(signal * cosine)
        a = safe_divide(sine_dot, sine_norm_sq, epsilon)
        b = safe_divide(cosine_dot, self.total(cosine * cosine), epsilon)
        return a - projection_coef * b, b, a * sine_dot + b * cosine_dot

    def without_sine(
        self, frequency: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Subtract ``a * sin(2 pi f t) + b * cos(2 pi f t)`` from the voltages, at each window's ``frequency``."""
        angle = 2 * np.pi * self.per_point(frequency) * self.seconds
        return (
            self.voltage
            - self.per_point(a) * np.sin(angle)
            - self.per_point(b) * np.cos(angle)
        )
