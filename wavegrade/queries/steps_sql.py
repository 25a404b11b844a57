"""Reference SQL for the individual pipeline steps."""

from wavegrade.queries.common_sql import (
    ANOMALIES_SQL,
    FINITE_SAMPLES,
    IS_CLIPPED,
    LATEST_BATCH_SQL,
    NOMINAL_VOLTAGE_SQL,
    RUN_TIME,
    SAMPLE_COLUMNS,
    EVENT_SECOND,
    VALID_SAMPLES_SQL,
    WINDOW_METRICS_SQL,
)

_SAMPLE_KEY = "event_time, device_id, channel_id, sample_index"
_WINDOW_KEY = "window_start, device_id, channel_id"

SCAN_SAMPLES = f"SELECT {SAMPLE_COLUMNS} FROM raw_adc_samples"
TYPED_INGEST = f"SELECT {SAMPLE_COLUMNS} FROM {VALID_SAMPLES_SQL}"
TABLE_ROW_COUNT = (
    "SELECT 'raw_adc_samples' AS table_name, count(*) AS row_count FROM raw_adc_samples"
)
NON_EMPTY_GATE = SCAN_SAMPLES
LATEST_SAMPLES = f"SELECT {SAMPLE_COLUMNS} FROM {LATEST_BATCH_SQL}"
CLIPPING_FLAG = f"SELECT {_SAMPLE_KEY}, adc_value, {IS_CLIPPED}::INT AS clipped FROM raw_adc_samples"
WINDOW_START = (
    f"SELECT {_SAMPLE_KEY}, {EVENT_SECOND} AS window_start FROM {FINITE_SAMPLES}"
)
TUMBLING_WINDOWS = f"SELECT {_WINDOW_KEY}, window_start + INTERVAL 1 SECOND AS window_end FROM {WINDOW_METRICS_SQL}"
SAMPLES_COUNT = f"SELECT {_WINDOW_KEY}, samples_count FROM {WINDOW_METRICS_SQL}"
MEAN_VOLTAGE = f"SELECT {_WINDOW_KEY}, mean_voltage FROM {WINDOW_METRICS_SQL}"
RMS_VOLTAGE = f"SELECT {_WINDOW_KEY}, rms_voltage FROM {WINDOW_METRICS_SQL}"
MIN_VOLTAGE = f"SELECT {_WINDOW_KEY}, min_voltage FROM {WINDOW_METRICS_SQL}"
MAX_VOLTAGE = f"SELECT {_WINDOW_KEY}, max_voltage FROM {WINDOW_METRICS_SQL}"
PEAK_TO_PEAK = f"SELECT {_WINDOW_KEY}, peak_to_peak FROM {WINDOW_METRICS_SQL}"
NOISE_LEVEL = f"SELECT {_WINDOW_KEY}, noise_level FROM {WINDOW_METRICS_SQL}"
SNR_DB = f"SELECT {_WINDOW_KEY}, snr_db FROM {WINDOW_METRICS_SQL}"
CLIPPING_COUNT = f"SELECT {_WINDOW_KEY}, clipping_count FROM {WINDOW_METRICS_SQL}"
QUALITY_LABEL = f"SELECT {_WINDOW_KEY}, quality_label FROM {WINDOW_METRICS_SQL}"
WINDOW_METRICS = f"SELECT * FROM {WINDOW_METRICS_SQL}"
ANOMALY_FILTER = f"SELECT * FROM {WINDOW_METRICS_SQL} WHERE quality_label <> 'normal'"
ANOMALY_EVIDENCE = f"SELECT * FROM {ANOMALIES_SQL}"
ANOMALY_RECORDS = (
    f"SELECT {RUN_TIME} AS detected_at, * EXCLUDE (window_start) FROM {ANOMALIES_SQL}"
)

WAVEFORM_VOLTAGE = f"""
SELECT {_SAMPLE_KEY}, signal_mode, voltage, {NOMINAL_VOLTAGE_SQL} AS nominal_voltage FROM raw_adc_samples"""

SAMPLE_CLOCK = f"""
SELECT *, sample_index / 1000 AS t_seconds, {RUN_TIME} + to_milliseconds(sample_index) AS event_time
FROM (SELECT *, unnest(range(1000)) AS sample_index FROM (SELECT DISTINCT device_id, channel_id FROM adc_channels))"""
