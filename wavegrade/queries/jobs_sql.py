"""Reference SQL for the expected results of the job queries."""

from wavegrade.queries.common_sql import (
    ANOMALIES_SQL,
    LATEST_BATCH_SQL,
    LATEST_FIRST_ORDER,
    RUN_TIME,
    STORED_AND_VALID_SAMPLES_SQL,
    VALID_SAMPLES_SQL,
    WINDOW_METRICS_SQL,
    WINDOW_METRICS_SQL_TEMPLATE,
)

CREATE_TABLES = """
WITH tables(table_name, table_rows, columns) AS (VALUES
    ('raw_adc_samples', (SELECT count(*) FROM raw_adc_samples), [
        'event_time timestamp_ntz', 'device_id string', 'channel_id string', 'sample_index bigint',
        'adc_resolution int', 'reference_voltage double', 'adc_value int', 'voltage double', 'signal_mode string']),
    ('signal_window_metrics', 0, [
        'window_start timestamp_ntz', 'device_id string', 'channel_id string', 'samples_count bigint',
        'mean_voltage double', 'rms_voltage double', 'min_voltage double', 'max_voltage double', 'peak_to_peak double',
        'noise_level double', 'snr_db double', 'clipping_count bigint', 'quality_label string']),
    ('signal_anomalies', 0, [
        'detected_at timestamp_ntz', 'device_id string', 'channel_id string', 'anomaly_type string',
        'metric_name string', 'metric_value double', 'description string']))
SELECT table_name, list_position(columns, entry)::INT AS ordinal, split_part(entry, ' ', 1) AS column_name,
    split_part(entry, ' ', 2) AS data_type, table_rows
FROM (SELECT *, unnest(columns) AS entry FROM tables)"""

SIGNAL_QUALITY_RUN = f"""
WITH windows AS {WINDOW_METRICS_SQL_TEMPLATE.format(STORED_AND_VALID_SAMPLES_SQL)}
SELECT 'raw_adc_samples' AS table_name, count(*) AS row_count FROM {STORED_AND_VALID_SAMPLES_SQL}
UNION ALL SELECT 'signal_window_metrics', count(*) FROM windows
UNION ALL SELECT 'signal_anomalies', count(*) FROM windows WHERE quality_label <> 'normal'"""

PUBLISH_WINDOW_METRICS = f"SELECT * FROM {WINDOW_METRICS_SQL}"

PUBLISH_ANOMALIES = (
    f"SELECT {RUN_TIME} AS detected_at, * EXCLUDE (window_start) FROM {ANOMALIES_SQL}"
)

PROCESS_LATEST_BATCH = (
    f"SELECT * FROM {WINDOW_METRICS_SQL_TEMPLATE.format(LATEST_BATCH_SQL)}"
)

PROCESS_LATEST_FLEET_BATCH = f"""
WITH batch AS (
    SELECT * FROM raw_adc_samples QUALIFY row_number() OVER (ORDER BY {LATEST_FIRST_ORDER}) <= (
        SELECT coalesce(sum(samples_per_batch), 6000)
        FROM (SELECT DISTINCT device_id, channel_id, samples_per_batch FROM adc_channels)))
SELECT * FROM {WINDOW_METRICS_SQL_TEMPLATE.format("batch")}"""

RUN_SUMMARY = f"""
SELECT 'signal_window_metrics' AS table_name, count(*) AS rows_written FROM {WINDOW_METRICS_SQL}
UNION ALL SELECT 'signal_anomalies', count(*) FROM {ANOMALIES_SQL}"""

ROW_COUNT_GATES = """
WITH counts AS (
    SELECT 'raw_adc_samples' AS table_name, count(*) AS row_count FROM raw_adc_samples
    UNION ALL SELECT 'incoming_samples', count(*) FROM incoming_samples
    UNION ALL SELECT 'adc_channels', count(*) FROM adc_channels)
SELECT table_name, min_rows, row_count, row_count >= min_rows AS passed
FROM (SELECT *, unnest([1, 6000])::BIGINT AS min_rows FROM counts)"""

MERGE_LATE_METRICS = f"""
SELECT window_start, device_id, channel_id, merged.samples_count, merged.snr_db, merged.quality_label,
    earlier.quality_label AS previous_label
FROM {WINDOW_METRICS_SQL_TEMPLATE.format(STORED_AND_VALID_SAMPLES_SQL)} merged
SEMI JOIN {WINDOW_METRICS_SQL_TEMPLATE.format(VALID_SAMPLES_SQL)} touched USING (window_start, device_id, channel_id)
LEFT JOIN {WINDOW_METRICS_SQL} earlier USING (window_start, device_id, channel_id)"""

BACKFILL_DAYS = f"""
SELECT window_start::DATE AS window_date,
    CASE WHEN window_start < TIMESTAMP '2025-03-05' OR window_start >= TIMESTAMP '2025-03-07' THEN quality_label
         WHEN clipping_count > 0 THEN 'clipping' WHEN snr_db < 7.5 THEN 'noisy'
         WHEN peak_to_peak < 0.1 THEN 'signal_loss' ELSE 'normal' END AS quality_label,
    count(*) AS window_count, sum(samples_count)::BIGINT AS samples_count
FROM {WINDOW_METRICS_SQL} GROUP BY 1, 2"""

REGRADE_TIME_RANGE = f"""
SELECT date_trunc('hour', window_start) AS hour_start,
    CASE WHEN window_start < '2025-03-05 09:30:00' OR window_start >= '2025-03-06 16:15:00' THEN quality_label
         WHEN clipping_count > 0 THEN 'clipping' WHEN snr_db < 7.5 THEN 'noisy'
         WHEN peak_to_peak < 0.1 THEN 'signal_loss' ELSE 'normal' END AS quality_label,
    count(*) AS window_count, sum(samples_count)::BIGINT AS samples_count
FROM {WINDOW_METRICS_SQL} GROUP BY 1, 2"""

CATCH_UP_RESULTS = (
    f"SELECT * FROM {WINDOW_METRICS_SQL_TEMPLATE.format(STORED_AND_VALID_SAMPLES_SQL)}"
)

UPSERT_CORRECTED_SAMPLES = f"""
WITH winners AS (
    SELECT * FROM {VALID_SAMPLES_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY event_time, device_id, channel_id, sample_index
        ORDER BY received_at DESC, batch_id DESC, voltage DESC, adc_value DESC) = 1),
stored AS (SELECT event_time, device_id, channel_id, sample_index, count(*) AS copies FROM raw_adc_samples GROUP BY ALL)
SELECT event_time, device_id, channel_id, sample_index, adc_value, voltage, coalesce(copies, 0) AS replaced_rows,
    CASE WHEN copies IS NULL THEN 'insert' ELSE 'update' END AS action
FROM winners LEFT JOIN stored USING (event_time, device_id, channel_id, sample_index)"""

EXPIRE_OLD_SAMPLES = f"""
WITH sorted AS (
    SELECT *, if(event_time < '2025-03-06', 'expired', 'stored') AS fate FROM raw_adc_samples
    UNION ALL BY NAME SELECT *, if(event_time < '2025-03-06', 'too old', 'stored') AS fate FROM {VALID_SAMPLES_SQL}),
graded AS (SELECT * FROM sorted WHERE fate <> 'too old'),
counted AS (
    SELECT device_id, count(*) FILTER (fate = 'expired') AS expired_rows,
        count(*) FILTER (fate = 'too old') AS too_old_rows, count(*) FILTER (fate = 'stored') AS sample_rows
    FROM sorted GROUP BY 1)
SELECT device_id, expired_rows, too_old_rows, sample_rows, count(window_start) AS metrics_rows,
    coalesce(sum(samples_count), 0)::BIGINT AS graded_samples,
    count(*) FILTER (quality_label <> 'normal') AS anomaly_rows
FROM counted LEFT JOIN {WINDOW_METRICS_SQL_TEMPLATE.format("graded")} USING (device_id) GROUP BY 1, 2, 3, 4"""

# Expected output of change_store_layout, excluding series_group, which depends on a Spark-specific hash.
SERIES_HOURS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, device_id, channel_id, count(*) AS row_count,
    sum(adc_value)::BIGINT AS code_sum
FROM {STORED_AND_VALID_SAMPLES_SQL} GROUP BY 1, 2, 3"""
