"""Rules that derive a quality label from window metrics, and anomaly evidence from that label."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavegrade.functions.converter import is_clipped, max_adc_code
from wavegrade.functions.numeric import as_column
from wavegrade.settings import DEFAULT_GRADING, Grading

NORMAL = "normal"
NOISY = "noisy"
CLIPPING = "clipping"
SIGNAL_LOSS = "signal_loss"
LABELS = (NORMAL, NOISY, CLIPPING, SIGNAL_LOSS)


class AnomalyEvidence(NamedTuple):
    """The metric column that explains a label, and its human-readable description."""

    metric_name: str
    description: str


# These descriptions are shown in dashboards and alerts for each anomaly type.
EVIDENCE_BY_LABEL = {
    CLIPPING: AnomalyEvidence(
        "clipping_count", "ADC clipping was detected in the signal window"
    ),
    SIGNAL_LOSS: AnomalyEvidence(
        "peak_to_peak", "Signal amplitude is too low, possible signal loss"
    ),
    NOISY: AnomalyEvidence("snr_db", "Signal-to-noise ratio is below the threshold"),
}


def is_clipped_sample(grading: Grading = DEFAULT_GRADING) -> Column:
    """Return whether a row of the sample table is clipped."""
    max_code = (
        max_adc_code("adc_resolution") if grading.max_code is None else grading.max_code
    )
    return is_clipped("adc_value", max_code)


def stddev_or_zero(stddev: Column, min_value: Column, max_value: Column) -> Column:
    """Return ``stddev``, or exactly 0 for a single value or a constant signal.

    Merging partial aggregates can leave a constant signal with a standard deviation near 1e-16. That would
    produce an SNR of 300 dB and make the label depend on how the rows were partitioned.
    """
    return F.when(min_value < max_value, stddev).otherwise(0.0)


def snr_db(rms: Column | str, noise: Column | str) -> Column:
    """Return the ratio of ``rms`` to ``noise`` in decibels, or 0 if there is no noise."""
    return F.coalesce(20 * F.log10(F.try_divide(rms, noise)), F.lit(0.0))


def quality_label(
    min_snr_db: Column | float = DEFAULT_GRADING.min_snr_db,
    min_peak_to_peak: Column | float = DEFAULT_GRADING.min_peak_to_peak,
) -> Column:
    """Label a metrics row with its most severe fault, or ``normal``. A value equal to its threshold passes."""
    faults_by_severity = {
        CLIPPING: F.col("clipping_count") > 0,
        NOISY: F.col("snr_db") < min_snr_db,
        SIGNAL_LOSS: F.col("peak_to_peak") < min_peak_to_peak,
    }
    return F.coalesce(
        *(F.when(condition, label) for label, condition in faults_by_severity.items()),
        F.lit(NORMAL),
    )


def is_anomalous(label: Column | str = "quality_label") -> Column:
    """Return whether a quality label requires an anomaly record."""
    return as_column(label) != NORMAL


def build_anomaly_evidence(label: Column | str = "quality_label") -> Column:
    """Build a struct of ``metric_name``, ``metric_value`` and ``description`` for an anomalous metrics row."""

    def to_struct(evidence: AnomalyEvidence) -> Column:
        return F.struct(
            F.lit(evidence.metric_name).alias("metric_name"),
            F.col(evidence.metric_name).cast("double").alias("metric_value"),
            F.lit(evidence.description).alias("description"),
        )

    cases = [
        F.when(as_column(label) == name, to_struct(evidence))
        for name, evidence in EVIDENCE_BY_LABEL.items()
    ]
    return F.coalesce(*cases, to_struct(EVIDENCE_BY_LABEL[NOISY]))


def label_counts(
    label: Column | str = "quality_label", weight: Column | str | int = 1
) -> list[Column]:
    """Return one ``<label>_windows`` count aggregate per label."""
    return [
        F.sum(F.when(as_column(label) == name, as_column(weight)).otherwise(0)).alias(
            f"{name}_windows"
        )
        for name in LABELS
    ]
