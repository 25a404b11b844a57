"""SQL fragments shared by the reference queries.

The queries run in DuckDB against views named after the input tables. They implement each definition as
directly as possible, without optimizing for scale, to provide an independent check on the Spark plans.
"""

SAMPLE_COLUMNS = (
    "event_time, device_id, channel_id, sample_index,"
    " adc_resolution, reference_voltage, adc_value, voltage, signal_mode"
)
EVENT_SECOND = "date_trunc('second', event_time)"
IS_CLIPPED = "(adc_value <= 0 OR adc_value >= 4095)"
IS_VALID_CONVERTER = "(adc_resolution BETWEEN 1 AND 16 AND isfinite(reference_voltage) AND reference_voltage > 0)"
RUN_TIME = "TIMESTAMP '2025-03-11 00:00:00'"
IN_DASHBOARD_RANGE = (
    "window_start >= TIMESTAMP '2025-03-04' AND window_start < TIMESTAMP '2025-03-09'"
)

FINITE_SAMPLES = "(SELECT * FROM raw_adc_samples WHERE isfinite(voltage))"
SERIES_SITES = "(SELECT DISTINCT device_id, channel_id, site FROM adc_channels)"

IS_VALID = """coalesce(
    event_time IS NOT NULL AND device_id IS NOT NULL AND channel_id IS NOT NULL AND signal_mode IS NOT NULL
    AND sample_index >= 0 AND adc_resolution BETWEEN 0 AND 255 AND adc_value BETWEEN 0 AND 65535
    AND isfinite(reference_voltage) AND isfinite(voltage), false)"""
VALID_SAMPLES_SQL = f"(SELECT * FROM incoming_samples WHERE {IS_VALID})"
STORED_AND_VALID_SAMPLES_SQL = f"(SELECT {SAMPLE_COLUMNS} FROM raw_adc_samples UNION ALL SELECT {SAMPLE_COLUMNS} FROM {VALID_SAMPLES_SQL})"

LATEST_FIRST_ORDER = SAMPLE_COLUMNS.replace("event_time", "event_time DESC")
LATEST_BATCH_SQL = (
    f"(SELECT * FROM raw_adc_samples ORDER BY {LATEST_FIRST_ORDER} LIMIT 6000)"
)

METRIC_AGGREGATES_SQL = f"""
    count(*) AS samples_count,
    avg(voltage) AS mean_voltage,
    sqrt(avg(voltage * voltage)) AS rms_voltage,
    min(voltage) AS min_voltage,
    max(voltage) AS max_voltage,
    max_voltage - min_voltage AS peak_to_peak,
    CASE WHEN peak_to_peak > 0 THEN stddev_samp(voltage) ELSE 0 END AS noise_level,
    CASE WHEN noise_level > 0 THEN 20 * log10(rms_voltage / noise_level) ELSE 0 END AS snr_db,
    count(*) FILTER {IS_CLIPPED} AS clipping_count,
    CASE WHEN clipping_count > 0 THEN 'clipping' WHEN snr_db < 15 THEN 'noisy'
         WHEN peak_to_peak < 0.1 THEN 'signal_loss' ELSE 'normal' END AS quality_label"""

# Computes graded window metrics for the relation substituted into the placeholder.
WINDOW_METRICS_SQL_TEMPLATE = f"""(
    SELECT {EVENT_SECOND} AS window_start, device_id, channel_id, {METRIC_AGGREGATES_SQL}
    FROM {{}} WHERE isfinite(voltage) GROUP BY 1, 2, 3)"""
WINDOW_METRICS_SQL = WINDOW_METRICS_SQL_TEMPLATE.format("raw_adc_samples")

ANOMALIES_SQL = f"""(
    SELECT window_start, device_id, channel_id, quality_label AS anomaly_type,
        CASE quality_label WHEN 'clipping' THEN 'clipping_count' WHEN 'noisy' THEN 'snr_db' ELSE 'peak_to_peak' END
            AS metric_name,
        CASE quality_label WHEN 'clipping' THEN clipping_count WHEN 'noisy' THEN snr_db ELSE peak_to_peak END
            AS metric_value,
        CASE quality_label WHEN 'clipping' THEN 'ADC clipping was detected in the signal window'
            WHEN 'noisy' THEN 'Signal-to-noise ratio is below the threshold'
            ELSE 'Signal amplitude is too low, possible signal loss' END AS description
    FROM {WINDOW_METRICS_SQL} WHERE quality_label <> 'normal')"""

LABEL_COUNTS_SQL = """
    count(*) FILTER (quality_label = 'normal') AS normal_windows,
    count(*) FILTER (quality_label = 'noisy') AS noisy_windows,
    count(*) FILTER (quality_label = 'clipping') AS clipping_windows,
    count(*) FILTER (quality_label = 'signal_loss') AS signal_loss_windows"""

NOMINAL_VOLTAGE_SQL = """(
    1.65e0 + CASE signal_mode WHEN 'clipping' THEN 2 WHEN 'signal_loss' THEN 0 ELSE 1 END
    * sin(2 * pi() * CASE signal_mode WHEN 'frequency_change' THEN 120 ELSE 50 END * (sample_index / 1000)))"""
