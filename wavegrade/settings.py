"""Parameters shared across jobs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavegrade.functions.clock import next_boundary, timestamp_ntz_literal


@dataclass(frozen=True)
class Grading:
    """Window duration and quality thresholds used for grading.

    ``max_code`` is the ADC code at the upper rail. ``None`` derives it from each sample's resolution,
    which is the right choice for a fleet that is not all 12-bit.
    """

    window: timedelta = timedelta(seconds=1)
    min_snr_db: float = 15.0
    min_peak_to_peak: float = 0.1
    max_code: int | None = 4095

    def __post_init__(self) -> None:
        if self.window <= timedelta(0):
            raise ValueError(f"the window must be longer than zero, not {self.window}")


@dataclass(frozen=True)
class TimeRange:
    """Half-open time interval ``[start, end)``. A bound of ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def contains(self, time_col: str) -> Column:
        """Build a range filter on ``time_col``, using plain comparisons to allow predicate pushdown."""
        predicate = F.lit(True)
        if self.start is not None:
            predicate &= F.col(time_col) >= timestamp_ntz_literal(self.start)
        if self.end is not None:
            predicate &= F.col(time_col) < timestamp_ntz_literal(self.end)
        return predicate

    def __and__(self, other: "TimeRange") -> "TimeRange":
        """Return the intersection of the two ranges."""
        starts = filter(None, (self.start, other.start))
        ends = filter(None, (self.end, other.end))
        return TimeRange(max(starts, default=None), min(ends, default=None))

    @property
    def is_empty(self) -> bool:
        return None not in (self.start, self.end) and self.start >= self.end

    def meets(self, other: "TimeRange") -> bool:
        return not (self & other).is_empty

    def covers(self, other: "TimeRange") -> bool:
        return self & other == other

    def of_whole_windows(self, window_duration: timedelta) -> "TimeRange":
        """Align the bounds to cover exactly the windows that start in this range."""
        return TimeRange(
            *(
                bound and next_boundary(bound, window_duration)
                for bound in (self.start, self.end)
            )
        )


DEFAULT_GRADING = Grading()
ALL_TIME = TimeRange()
