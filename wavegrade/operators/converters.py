"""ADC health diagnostics based on output codes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavegrade.functions.clock import to_calendar_date, from_micros
from wavegrade.functions.converter import (
    MAX_BITS,
    is_clipped,
    is_valid_converter,
    quantize,
    max_adc_code,
)
from wavegrade.functions.grading import is_clipped_sample
from wavegrade.functions.numeric import has_distinct_values
from wavegrade.operators.metrics import filter_finite_samples
from wavegrade.operators.points import (
    POINT_BLOCK_MICROS,
    STEP_MICROS,
    grid_phase,
    aggregate_points,
)
from wavegrade.operators.timelines import merge_spans_by_block
from wavegrade.schemas import SERIES_KEY
from wavegrade.settings import DEFAULT_GRADING, Grading

CONVERTER_KEY = (*SERIES_KEY, "adc_resolution")
# Distinct codes are approximated by their residues modulo this value, which fit in a 64-bit mask.
_CODE_RESIDUES = 61


def _is_clipped_at_resolution() -> Column:
    return is_clipped("adc_value", max_adc_code("adc_resolution"))


def _filter_valid_converter_samples(samples: DataFrame) -> DataFrame:
    return filter_finite_samples(samples).filter(
        is_valid_converter("adc_resolution", "reference_voltage")
    )


def count_clipping_by_resolution(samples: DataFrame) -> DataFrame:
    """Count clipped samples per converter, both at its actual resolution and under the default 12-bit grading rule."""
    at_low_rail = F.col("adc_value") <= 0
    counts = samples.groupBy(*CONVERTER_KEY).agg(
        F.count("*").alias("samples_count"),
        F.count_if(at_low_rail).alias("low_count"),
        F.count_if(_is_clipped_at_resolution() & ~at_low_rail).alias("high_count"),
        F.count_if(is_clipped_sample()).alias("fixed_rule_count"),
    )
    return counts.withColumn(
        "clipped_share",
        (F.col("low_count") + F.col("high_count")) / F.col("samples_count"),
    )


def compute_code_mismatches(samples: DataFrame) -> DataFrame:
    """Summarise the error between stored codes and ideally quantised voltages, per series and day."""
    error = F.col("adc_value").cast("long") - quantize(
        "voltage", "adc_resolution", "reference_voltage"
    )
    errors = _filter_valid_converter_samples(samples).select(
        *SERIES_KEY,
        to_calendar_date("event_time").alias("event_date"),
        error.alias("error"),
    )
    return errors.groupBy(*SERIES_KEY, "event_date").agg(
        F.count("*").alias("samples_count"),
        F.count_if(F.col("error") != 0).alias("mismatch_count"),
        F.sum("error").alias("error_sum"),
        F.max(F.abs("error")).try_cast("int").alias("max_abs_error"),
    )


def build_code_histogram(samples: DataFrame) -> DataFrame:
    """Return the hit count, device count and cumulative share of every code per resolution; unused codes count 0.

    Each observed code is exploded to fill the gap after it, and the lowest also fills the gap before it.
    A resolution has at most 65,536 codes, which bounds the size of the window partition.
    """
    code = F.col("adc_value")
    max_code = max_adc_code("adc_resolution").cast("int")
    is_valid_code = F.when(
        F.col("adc_resolution").between(1, MAX_BITS), code.between(0, max_code)
    )
    code_counts = (
        samples.filter(is_valid_code)
        .groupBy("adc_resolution", "adc_value")
        .agg(F.count("*").alias("hits"), F.count_distinct("device_id").alias("devices"))
    )
    resolution_spec = Window.partitionBy("adc_resolution")
    ordered_spec = resolution_spec.orderBy("adc_value")
    code_ranges = code_counts.select(
        "*",
        F.when(F.lag(code).over(ordered_spec).isNull(), 0)
        .otherwise(code)
        .alias("first"),
        F.coalesce(F.lead(code).over(ordered_spec) - 1, max_code).alias("last"),
        (F.sum("hits").over(ordered_spec) / F.sum("hits").over(resolution_spec)).alias(
            "share"
        ),
    )
    bin_code = F.col("listed")
    return code_ranges.withColumn(
        "listed", F.explode(F.sequence("first", "last"))
    ).select(
        "adc_resolution",
        bin_code.alias("adc_value"),
        F.when(bin_code == code, F.col("hits")).otherwise(0).alias("hit_count"),
        F.when(bin_code == code, F.col("devices")).otherwise(0).alias("device_count"),
        F.when(bin_code >= code, F.col("share"))
        .otherwise(0.0)
        .alias("cumulative_share"),
    )


def fit_calibration(samples: DataFrame, min_samples: int = 20) -> DataFrame:
    """Fit a least-squares line of stored code against ideal code per converter, excluding clipped samples.

    A fit requires three distinct codes and three distinct voltages. The residual is about a third of a code while
    the total variance is in the millions. To limit cancellation error, it is computed from either the stored code
    or its error from the ideal code, whichever has the lower variance. Both give the same residual.
    """
    ideal, code = F.col("ideal"), F.col("adc_value")

    def residual_variance(value: Column) -> Column:
        return F.var_pop(value) - F.try_divide(
            F.pow(F.covar_pop(value, ideal), 2), F.var_pop(ideal)
        )

    error = code - ideal
    slope = F.try_divide(F.covar_pop(error, ideal), F.var_pop(ideal))
    mse = F.when(
        F.var_pop(error) < F.var_pop(code), residual_variance(error)
    ).otherwise(residual_variance(code))
    return (
        _filter_valid_converter_samples(samples)
        .filter(~_is_clipped_at_resolution())
        .withColumn(
            "ideal",
            F.col("voltage")
            / F.col("reference_voltage")
            * max_adc_code("adc_resolution"),
        )
        .groupBy(*CONVERTER_KEY)
        .agg(
            F.count("*").alias("samples_count"),
            (1 + slope).alias("gain"),
            (F.avg(error) - slope * F.avg(ideal)).alias("offset_codes"),
            F.sqrt(F.greatest(mse, F.lit(0.0))).alias("rms_error"),
            (
                has_distinct_values("adc_value", 3) & has_distinct_values("voltage", 3)
            ).alias("varies"),
        )
        .filter((F.col("samples_count") >= min_samples) & F.col("varies"))
        .drop("varies")
    )


def detect_stuck_bits(
    samples: DataFrame, min_evidence: int = 20, min_codes: int = 8
) -> DataFrame:
    """Return each converter's stuck bits and their ``stuck_at`` values, excluding clipped samples.

    Healthy bits can also stay constant on a quiet input, and an offset makes them differ from the ideal code. Only
    a stuck bit makes the error jump by the bit's weight. Detection therefore requires ``min_evidence`` samples that
    should have had the opposite value, an error range of about that weight, and a jump that gain and offset cannot
    explain: either the codes carry into a higher bit, or a linear fit leaves a large residual. Frozen converters,
    with fewer than about ``min_codes`` distinct codes, are excluded.
    """
    ideal, code = F.col("ideal"), F.col("adc_value")
    error = code - ideal
    ideal_bit_counts = F.array(
        *(F.sum(F.bit_get(ideal, F.lit(bit))) for bit in range(MAX_BITS))
    )
    explained_variance = F.zeroifnull(
        F.try_divide(F.covar_pop(error, ideal) ** 2, F.var_pop(ideal))
    )
    residue_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), code % _CODE_RESIDUES)
    )
    stuck_at = F.bit_get("always_set", "bit").cast("int")
    expected_ones = F.col("ones")
    bit_weight = F.pow(2, "bit")
    higher_bit_changes = F.col("changing") > bit_weight
    has_large_residual = F.col("unexplained") >= (bit_weight / 8) ** 2
    return (
        _filter_valid_converter_samples(samples)
        .filter(~_is_clipped_at_resolution())
        .withColumn("ideal", quantize("voltage", "adc_resolution", "reference_voltage"))
        .groupBy(*CONVERTER_KEY)
        .agg(
            F.count("*").alias("samples_count"),
            F.bit_and(code).alias("always_set"),
            F.bit_or(code).bitwiseXOR(F.bit_and(code)).alias("changing"),
            F.bit_count(residue_mask).alias("codes"),
            (F.max(error) - F.min(error)).alias("error_range"),
            (F.var_pop(error) - explained_variance).alias("unexplained"),
            ideal_bit_counts.alias("ideal_ones"),
        )
        .filter(F.col("codes") >= min_codes)
        .select("*", F.posexplode("ideal_ones").alias("bit", "ones"))
        .filter(F.bit_get("changing", "bit") == 0)
        .filter(
            (F.col("error_range") >= 0.9 * bit_weight)
            & (higher_bit_changes | has_large_residual)
        )
        .select(
            *CONVERTER_KEY,
            "bit",
            stuck_at.alias("stuck_at"),
            "samples_count",
            F.when(stuck_at == 1, F.col("samples_count") - expected_ones)
            .otherwise(expected_ones)
            .alias("wrong_count"),
        )
        .filter(F.col("wrong_count") >= min_evidence)
    )


def _find_constant_runs(
    series_points: DataFrame, value_col: str, min_points: int
) -> DataFrame:
    """Find runs of at least ``min_points`` points, one sampling step apart, with the same value in ``value_col``."""
    spans = series_points.select(
        *SERIES_KEY,
        value_col,
        grid_phase().alias("phase"),
        F.col("tick").alias("first"),
        F.col("tick").alias("last"),
        F.lit(1).alias("point_count"),
    )
    has_min_points = F.col("point_count") >= min_points
    runs = merge_spans_by_block(
        spans,
        [*SERIES_KEY, value_col, "phase"],
        STEP_MICROS,
        {"point_count": F.sum},
        block_size=POINT_BLOCK_MICROS,
        keep=has_min_points,
    )
    return runs.select(
        *SERIES_KEY,
        from_micros("first").alias("first_time"),
        from_micros("last").alias("last_time"),
        value_col,
        "point_count",
    )


def find_clipping_episodes(
    samples: DataFrame, grading: Grading = DEFAULT_GRADING
) -> DataFrame:
    """Find each series' contiguous runs at the ``high`` or ``low`` rail. Only clipped rows are shuffled."""
    rail = F.when(F.max("adc_value") > 0, "high").otherwise("low")
    return _find_constant_runs(
        aggregate_points(samples.filter(is_clipped_sample(grading)), rail=rail),
        "rail",
        1,
    )


def find_stuck_code_runs(samples: DataFrame, min_points: int = 8) -> DataFrame:
    """Find runs of a repeated, unclipped code, which indicate a frozen converter."""
    return _find_constant_runs(
        aggregate_points(
            samples.filter(~_is_clipped_at_resolution()), adc_value=F.max("adc_value")
        ),
        "adc_value",
        min_points,
    )
