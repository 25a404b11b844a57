"""A small synthetic fleet dataset covering every edge case the schemas allow."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.builders import (
    INF,
    NAN,
    T0,
    make_arrow_table,
    time_at,
    make_samples,
    make_delivery_rows,
    sample,
    sine_wave,
    window,
)
from wavegrade import schemas

MIDNIGHT = datetime(2025, 3, 5)
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)
LONG_ID = "gerät-" + "ß" * 300
LABEL_CYCLE = (
    "normal",
    "noisy",
    "noisy",
    "clipping",
    "clipping",
    "signal_loss",
    "normal",
    "normal",
)


def _waveform_samples() -> list[dict]:
    """Build sine wave captures that cross second, day and epoch boundaries or fall in a DST gap."""
    starts = [
        T0,
        time_at(1),
        time_at(2.97),
        time_at(-0.03, MIDNIGHT),
        DST_GAP_TIME,
        time_at(-0.06, datetime(1970, 1, 1)),
    ]
    rows = []
    for i, start in enumerate(starts):
        for channel, hz in (("a", 50), ("b", 120 if i % 2 else 50), ("B", 83.4)):
            voltages = sine_wave(130, hz, 0.3 + 0.3 * i, 0.02, seed=len(rows))
            rows += make_samples(voltages, start, device_id="tones", channel_id=channel)
    rows += make_samples([1.25] * 60, T0, device_id="tones", channel_id="flat")
    lossy = make_samples(sine_wave(200, noise=0.05, seed=1), device_id="lossy")
    rows += [
        row
        for row in lossy
        if row["sample_index"]
        not in {0, 1, 7, 20, 21, 22, 23, 24, 40, *range(58, 131), 191}
    ]
    recaptured = make_samples(
        sine_wave(50, noise=0.05, seed=2), device_id="lossy", signal_mode="noisy"
    )
    spiky = sine_wave(60, amplitude=0.2, noise=0.01, seed=3) + 1.2 * np.isin(
        np.arange(60), [0, 2, 29, 30, 45]
    )
    off_grid = make_samples(sine_wave(70, 120, noise=0.02, seed=4), time_at(0.0004))
    rows += make_samples(spiky, time_at(-0.03, MIDNIGHT), device_id="spiky")
    return rows + recaptured + off_grid + make_samples(sine_wave(30, seed=5))


def _adc_samples() -> list[dict]:
    """Build saturated and stuck-code runs, some crossing block boundaries, plus unusual or invalid ADC settings."""
    rows = make_samples(
        [3.4] * 12 + [-0.1] * 3 + [1.0] * 9 + [3.4],
        time_at(-0.006, MIDNIGHT),
        device_id="rails",
    )
    rows += make_samples(
        [1.0] * 7 + [1.1] * 8 + [1.0] * 20, time_at(-0.02, MIDNIGHT), device_id="frozen"
    )
    rows += [
        sample(time_at(0.003, MIDNIGHT), 0.0, device_id="rails"),
        sample(time_at(0.002, MIDNIGHT), 0.9, device_id="frozen"),
    ]
    adc_configs = [
        (0, 3.3),
        (1, 2.0),
        (10, 3.3),
        (16, 2.5),
        (64, 3.3),
        (255, 3.3),
        (12, 0.0),
        (12, NAN),
        (12, -1.0),
    ]
    for bits, full_scale in adc_configs:
        overrides = {
            "device_id": f"odd-{bits}-{full_scale}",
            "adc_resolution": bits,
            "reference_voltage": full_scale,
        }
        rows += make_samples(
            sine_wave(25, amplitude=1.3, noise=0.1, seed=bits), **overrides
        )
    rows += make_samples([1.0, 2.0] * 15, device_id="two-valued")
    for day in range(4):
        degraded = make_samples(
            sine_wave(60, noise=0.01 * 1.5**day, seed=day),
            time_at(86400 * day),
            device_id="worn",
        )
        rows += [row | {"adc_value": row["adc_value"] & ~4 | 32} for row in degraded]
    two_voltages = make_samples([1.0, 2.0] * 15, device_id="two-volts")
    rows += [
        row | {"adc_value": row["adc_value"] + row["sample_index"]}
        for row in two_voltages
    ]
    return rows


def _window_sequence_samples() -> list[dict]:
    """Build long window sequences and sequences with gaps, crossing midnight, for near-identical device ids."""
    rows, rng = [], np.random.default_rng(6)
    for offset, device in enumerate(
        ("dev", "DEV", "dev ", LONG_ID, "", "\U0001f4e1", "Ａ")
    ):
        for step in range(40):
            if (step + offset) % 11:
                start = time_at(step - 20 + 6 * (step > 30), MIDNIGHT)
                rows += window(
                    LABEL_CYCLE[(step + offset) % 8], start, device_id=device
                )
        rows += window(
            "noisy", datetime(2025, 3, 3 + offset, 23, 59, 59), device_id=device
        )
    for step in range(260):
        noise = 0.3 if step % 37 == 9 else 0.05
        mode = "noisy" if step % 3 == 0 else "normal"
        voltages = 1.65 + rng.normal(
            0, noise * (1 + 3 * (mode == "noisy") * (step < 60)), 20 if step < 60 else 3
        )
        rows += make_samples(
            voltages,
            time_at(step * 1999, datetime(2025, 3, 3, 20)),
            device_id="veteran",
            signal_mode=mode,
        )
    return rows


def _skewed_samples() -> list[dict]:
    """Build a skewed key: one channel captured 100 times in the same second, and another captured once."""
    captures = [
        make_samples(sine_wave(45, 120, noise=0.1, seed=seed), device_id="crowd")
        for seed in range(100)
    ]
    single_capture = make_samples(
        sine_wave(45, 120, noise=0.1), device_id="crowd", channel_id="calm"
    )
    return [row for capture in captures for row in capture] + single_capture


def edge_case_samples() -> list[dict]:
    rows = _waveform_samples() + _adc_samples() + _window_sequence_samples()
    for device in ("lossy", "void"):
        rows += [
            sample(time_at(0.01), voltage, device_id=device, sample_index=10)
            for voltage in (NAN, INF, -INF)
        ]
    rows += [
        sample(time_at(5), 1.5, signal_mode=mode, device_id="tags")
        for mode in ("", "NORMAL", "normal", "", "NORMAL")
    ]
    rows += [
        sample(time_at(7), 1.5, sample_index=index, device_id="indexes")
        for index in (-70, -1, 63, 64, 10**7)
    ]
    return (
        rows
        + rows[::9]
        + [sample(time_at(0.02), 1.7, sample_index=20, device_id="copies")] * 2500
        + _skewed_samples()
    )


def edge_case_delivery() -> list[dict]:
    stored = make_samples(sine_wave(200, noise=0.05, seed=1), device_id="lossy")
    rows = make_delivery_rows(stored[:30], 1, delay=5 * 86400) + make_delivery_rows(
        stored[:30], 2, delay=5 * 86400
    )
    rows += make_delivery_rows(
        [row | {"voltage": 1.111} for row in stored[25:45]], 3, delay=4 * 86400
    )
    rows += make_delivery_rows(
        [sample(time_at(0.02), 0.2, sample_index=20, device_id="copies")], 4
    )
    rows += make_delivery_rows(
        make_samples([1.0] * 40, time_at(-20, MIDNIGHT), device_id="DEV"), 5, delay=60
    )
    rows += make_delivery_rows(
        window("clipping", time_at(-14, MIDNIGHT)), 6, delay=60.001
    )
    early = make_samples(
        sine_wave(45, seed=7),
        datetime(2025, 3, 10, 8),
        device_id=LONG_ID,
        signal_mode="",
    )
    rows += make_delivery_rows(early, 7, delay=-0.0005)
    rows += make_delivery_rows(
        [sample() | {name: None} for name in schemas.SAMPLES_SCHEMA.names], 8
    )
    invalid = [{"sample_index": -1}, {"adc_resolution": 256}, {"adc_value": -1}]
    invalid += [{"adc_value": 65536, "reference_voltage": NAN}]
    rows += make_delivery_rows(
        [sample(**overrides) for overrides in invalid] + [sample(voltage=INF)] * 2,
        9,
        delay=3,
    )
    return rows + make_delivery_rows(
        [
            sample(adc_resolution=255, adc_value=65535),
            sample(adc_resolution=0, adc_value=0),
        ]
        * 2,
        8,
    )


def _series_registry_rows() -> list[dict]:
    settings = {
        ("dev", "ch"): ("north", 1000, 2),
        ("DEV", "ch"): ("north", 3, 7),
        ("dev ", "ch"): ("north", None, None),
        (LONG_ID, "ch"): ("North", 0, 5),
        ("", "ch"): ("North", 1, 0),
        ("Ａ", "ch"): (None, 1000, -4),
        ("lossy", "ch"): ("south", 1000, 150),
        ("tones", "a"): ("south", 44100, 64),
        ("tones", "b"): ("north", 1000, 128),
        ("absent", "ch"): ("south", 7, 20_001),
    }
    columns = ("device_id", "channel_id", "site", "sample_rate_hz", "samples_per_batch")
    rows = [
        dict(zip(columns, (*series_key, *values)))
        for series_key, values in settings.items()
    ]
    return rows + rows[:3]


def _auxiliary_tables() -> dict[str, tuple]:
    limits = [
        (1, "dev", "ch", datetime(2020, 1, 1), 5.0, 0.3),
        (3, "dev", "ch", time_at(-3, MIDNIGHT), 25.0, None),
        (2, "dev", "ch", time_at(-3, MIDNIGHT), 1.0, 0.01),
        (4, "dev", "ch", time_at(4.2, MIDNIGHT), NAN, INF),
        (5, "dev", "ch", time_at(4.1, MIDNIGHT), 30.0, 1.0),
        (6, "DEV", "ch", datetime(2030, 1, 1), 0.0, 0.0),
        (7, "veteran", "ch", datetime(2025, 3, 6), None, 0.5),
    ]
    periods = [
        (1, "dev", time_at(-15, MIDNIGHT), time_at(3, MIDNIGHT)),
        (2, "dev", time_at(-12, MIDNIGHT), time_at(-10, MIDNIGHT)),
        (3, "DEV", time_at(2.5, MIDNIGHT), None),
        (4, "dev ", time_at(10, MIDNIGHT), time_at(-10, MIDNIGHT)),
        (5, "", time_at(-6.5, MIDNIGHT), time_at(-2.5, MIDNIGHT)),
        (6, "tones", datetime(1900, 1, 1), datetime(2025, 3, 5, 12, 0, 1)),
    ]
    rules = [
        (1, None, "snr_db", "<", 15.0, True),
        (2, "same again", "snr_db", "<", 15.0, True),
        (3, "hits", "clipping_count", ">", 2.0, True),
        (4, "off", "noise_level", ">", 0.1, False),
        (5, "unset", "noise_level", ">", 0.1, None),
        (6, "endless", "noise_level", "<", INF, True),
        (7, "not a number", "peak_to_peak", "<", NAN, True),
        (8, "other case", "SNR_DB", "<", 15.0, True),
        (9, "not allowed", "mean_voltage", ">", 0.0, True),
        (10, "other comparison", "rms_voltage", ">=", 0.0, True),
        (11, "swing", "peak_to_peak", ">", 0.25, True),
    ]
    adc_configs = [
        (12, 3.3),
        (None, None),
        (1, 2.0),
        (0, 3.3),
        (17, 3.3),
        (16, 0.0),
        (16, INF),
        (10, NAN),
        (16, 2.5),
    ]
    voltages = [None, NAN, INF, -1.0, 0.0004, 0.00041, 1.0, 1.65, 3.2995, 5.0]
    readings = [
        (100 * i + j, T0, "dev", None, *adc_config, voltage)
        for i, adc_config in enumerate(adc_configs)
        for j, voltage in enumerate(voltages)
    ]
    tables = {
        "quality_limits": (limits, schemas.QUALITY_LIMITS_SCHEMA),
        "maintenance_periods": (periods, schemas.MAINTENANCE_PERIODS_SCHEMA),
        "alert_rules": (rules, schemas.ALERT_RULES_SCHEMA),
        "analog_readings": (readings + readings[::7], schemas.READINGS_SCHEMA),
    }
    return {
        name: ([dict(zip(schema.names, row)) for row in rows], schema)
        for name, (rows, schema) in tables.items()
    }


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> None:
    """Write each input table to ``output_dir``, shuffled and split across files, or with no rows if ``empty``."""
    tables = {
        schemas.SAMPLES_TABLE: (edge_case_samples(), schemas.SAMPLES_SCHEMA),
        "incoming_samples": (edge_case_delivery(), schemas.DELIVERY_SCHEMA),
        "adc_channels": (_series_registry_rows(), schemas.CHANNEL_REGISTRY_SCHEMA),
        **_auxiliary_tables(),
    }
    for name, (rows, schema) in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        shuffled_indices = np.random.default_rng(0).permutation(
            0 if empty else len(rows)
        )
        for file_number, row_indices in enumerate(np.array_split(shuffled_indices, 3)):
            table = make_arrow_table([rows[index] for index in row_indices], schema)
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"{file_number}.parquet"
            )
