"""Tests for ADC quantization, synthetic signal generation and noise injection."""

import math

import numpy as np
import pytest

from tests.builders import time_at, ideal_code
from wavegrade import schemas
from wavegrade.functions.converter import quantize
from wavegrade.operators.metrics import window_metrics
from wavegrade.queries import jobs, samples, steps
from wavegrade.queries.common import RUN_TIME

# Signal mode -> (amplitude, frequency in Hz, noise sigma, expected SNR in dB, allowed quality labels).
EXPECTED = {
    "normal": (1, 50, 0.03, 8.08, {"noisy"}),
    "noisy": (1, 50, 0.25, 7.66, {"noisy", "clipping"}),
    "clipping": (2, 50, 0.03, 3.73, {"clipping"}),
    "signal_loss": (0, 50, 0.01, 44.35, {"signal_loss"}),
    "frequency_change": (1, 120, 0.03, 8.08, {"noisy"}),
}


def test_quantize_clamps_and_rounds_half_to_even(spark):
    cases = [
        (12, 3.3, -1.0, 0),
        (12, 3.3, 0.0004, 0),
        (12, 3.3, 0.00041, 1),
        (12, 3.3, 1.65, 2048),
        (12, 3.3, 3.2995, 4094),
        (12, 3.3, 3.2996, 4095),
        (12, 3.3, 5.0, 4095),
        (1, 2.0, 1.0, 0),
        (2, 6.0, 5.0, 2),
        (12, 3.3, math.nan, None),
        (12, 3.3, None, None),
        (12, 0.0, 1.0, None),
        (0, 3.3, 1.0, None),
    ]
    readings_df = spark.createDataFrame(
        cases, "bits int, full_scale double, voltage double, expected int"
    )
    for code, expected in readings_df.select(
        quantize("voltage", "bits", "full_scale"), "expected"
    ).collect():
        assert code == expected


def test_each_generated_series_matches_its_signal_mode(spark, fleet_folder):
    batch_pdf = samples.generate_sample_batch(spark, fleet_folder).toArrow().to_pandas()
    channels_df = spark.read.parquet(f"{fleet_folder}/adc_channels.parquet")
    assert (
        len(batch_pdf)
        == 1000 * channels_df.select(*schemas.SERIES_KEY).distinct().count()
    )
    assert set(batch_pdf.signal_mode) == set(EXPECTED)
    assert (batch_pdf.adc_value == batch_pdf.voltage.map(ideal_code)).all()
    assert (
        ((batch_pdf.event_time - RUN_TIME).dt.total_seconds() * 1000)
        .round()
        .eq(batch_pdf.sample_index)
        .all()
    )
    for _, series in batch_pdf.groupby(list(schemas.SERIES_KEY)):
        (mode,) = set(series.signal_mode)
        amplitude, frequency_hz, sigma, *_ = EXPECTED[mode]
        noise = (
            series.voltage
            - 1.65
            - amplitude * np.sin(2 * np.pi * frequency_hz * series.sample_index / 1000)
        )
        assert sorted(series.sample_index) == list(range(1000))
        assert abs(noise.mean()) < 0.2 * sigma
        assert noise.std() == pytest.approx(sigma, rel=0.15)


def test_generated_batch_has_expected_snr_and_label_per_mode(spark, fleet_folder):
    for row in jobs.generated_batch_run(spark, fleet_folder).collect():
        *_, snr_db, allowed_labels = EXPECTED[row.signal_mode]
        assert row.samples_count == 1000
        assert row.snr_db == pytest.approx(snr_db, abs=1)
        assert row.quality_label in allowed_labels


def test_duplicate_samples_get_identical_noise(spark, awkward_folder):
    duplicates_df = steps.gaussian_noise(spark, awkward_folder).where(
        "device_id = 'copies'"
    )
    assert (
        duplicates_df.count() == 2500
        and duplicates_df.select("noise").distinct().count() == 1
    )
