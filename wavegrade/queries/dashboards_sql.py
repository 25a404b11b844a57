"""Reference SQL for the dashboard panel, alert and fleet report queries."""

from wavegrade.queries.common_sql import (
    ANOMALIES_SQL,
    FINITE_SAMPLES,
    IN_DASHBOARD_RANGE,
    IS_CLIPPED,
    LABEL_COUNTS_SQL,
    SERIES_SITES,
    WINDOW_METRICS_SQL,
)

SNR_SERIES = f"""
SELECT window_start, device_id, channel_id, snr_db FROM {WINDOW_METRICS_SQL} WHERE {IN_DASHBOARD_RANGE} ORDER BY 1, 2, 3"""

RMS_BY_CHANNEL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS step_start, device_id, channel_id, count(*) AS samples_count,
    sqrt(avg(voltage * voltage)) AS rms_voltage
FROM {FINITE_SAMPLES} WHERE event_time >= TIMESTAMP '2025-03-04' AND event_time < TIMESTAMP '2025-03-09' GROUP BY 1, 2, 3"""

NOISE_BY_CHANNEL = f"""
SELECT date_trunc('minute', window_start) AS minute_start, device_id, channel_id, count(*) AS window_count,
    avg(noise_level) AS mean_noise_level, max(noise_level) AS max_noise_level
FROM {WINDOW_METRICS_SQL} WHERE {IN_DASHBOARD_RANGE} GROUP BY 1, 2, 3"""

DETECTED_ANOMALIES = f"""
SELECT row_number() OVER (ORDER BY window_start DESC, device_id, channel_id) AS position, * EXCLUDE (description)
FROM {ANOMALIES_SQL} WHERE {IN_DASHBOARD_RANGE} ORDER BY position"""

LOW_SNR_ALERT = f"""
SELECT window_start, device_id, channel_id, samples_count, snr_db, quality_label FROM {WINDOW_METRICS_SQL} WHERE snr_db < 15"""

LOW_SNR_ALERT_LOG = f"""
SELECT window_start, device_id, channel_id, CASE WHEN snr_db < 15 THEN 'firing' ELSE 'resolved' END AS state, snr_db
FROM {WINDOW_METRICS_SQL}
QUALIFY (snr_db < 15) <> lag(snr_db < 15, 1, false) OVER (PARTITION BY device_id, channel_id ORDER BY window_start)"""

ALERT_RULE_BREACHES = f"""
WITH measured AS (
    SELECT window_start, device_id, channel_id,
        unnest(['rms_voltage', 'peak_to_peak', 'noise_level', 'snr_db', 'clipping_count']) AS metric_name,
        unnest([rms_voltage, peak_to_peak, noise_level, snr_db, clipping_count::DOUBLE]) AS value
    FROM {WINDOW_METRICS_SQL})
SELECT rule_id, device_id, channel_id, count(*) AS breach_count, min(window_start) AS first_window,
    max(window_start) AS last_window, CASE comparison WHEN '<' THEN min(value) ELSE max(value) END AS worst_value
FROM measured JOIN alert_rules USING (metric_name)
WHERE enabled AND isfinite(threshold)
    AND CASE comparison WHEN '<' THEN value < threshold WHEN '>' THEN value > threshold END
GROUP BY rule_id, device_id, channel_id, comparison"""

ANOMALIES_OUTSIDE_MAINTENANCE = f"""
SELECT window_start, device_id, channel_id, quality_label AS anomaly_type, snr_db FROM {WINDOW_METRICS_SQL} w
WHERE quality_label <> 'normal' AND NOT EXISTS (
    SELECT 1 FROM maintenance_periods p
    WHERE p.device_id = w.device_id AND p.starts_at <= w.window_start
        AND (p.ends_at IS NULL OR w.window_start < p.ends_at))"""

ORDERED_METRICS = f"""
SELECT row_number() OVER (ORDER BY window_start, device_id, channel_id) AS position, window_start, device_id,
    channel_id, snr_db, quality_label
FROM {WINDOW_METRICS_SQL} ORDER BY position"""

CHANNEL_COVERAGE = f"""
WITH seen AS (
    SELECT device_id, channel_id, count(*) AS rows, max(event_time) AS last_seen FROM raw_adc_samples GROUP BY ALL)
SELECT device_id, channel_id, site, coalesce(rows, 0) AS row_count, last_seen,
    CASE WHEN is_listed IS NULL THEN 'unlisted' WHEN rows IS NULL THEN 'silent'
         WHEN last_seen < (SELECT max(event_time) FROM raw_adc_samples) - INTERVAL 48 HOUR THEN 'stale'
         ELSE 'reporting' END AS status
FROM (SELECT *, true AS is_listed FROM {SERIES_SITES}) FULL JOIN seen USING (device_id, channel_id)"""

RECORDING_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(
        event_time > lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) + INTERVAL 5 SECOND,
        true) AS opens
    FROM raw_adc_samples),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY device_id ORDER BY event_time) AS session FROM marked)
SELECT device_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS samples_count,
    count(*) FILTER {IS_CLIPPED} AS clipping_count
FROM numbered GROUP BY device_id, session"""

SITE_QUALITY_ROLLUP = f"""
SELECT CASE grouping(site, device_id) WHEN 0 THEN 'device' WHEN 1 THEN 'site' ELSE 'fleet' END AS level, site,
    device_id, count(*) AS window_count, {LABEL_COUNTS_SQL}, normal_windows / nullif(window_count, 0) AS normal_share
FROM {WINDOW_METRICS_SQL} LEFT JOIN {SERIES_SITES} USING (device_id, channel_id) GROUP BY ROLLUP (site, device_id)"""

WORST_CHANNELS_PER_SITE = f"""
WITH series AS (
    SELECT device_id, channel_id, count(*) AS window_count, count(*) FILTER (quality_label <> 'normal') AS anomaly_count
    FROM {WINDOW_METRICS_SQL} GROUP BY 1, 2)
SELECT site,
    row_number() OVER (
        PARTITION BY site ORDER BY anomaly_count DESC, window_count, device_id, channel_id)::INT AS position,
    device_id, channel_id, window_count, anomaly_count
FROM series LEFT JOIN {SERIES_SITES} USING (device_id, channel_id) WHERE anomaly_count > 0 QUALIFY position <= 5"""

SITE_INCIDENTS = f"""
WITH marked AS (
    SELECT *, coalesce(window_start > lag(window_start) OVER in_time + INTERVAL 5 SECOND, true) AS opens
    FROM {ANOMALIES_SQL} JOIN {SERIES_SITES} USING (device_id, channel_id) WHERE site IS NOT NULL
    WINDOW in_time AS (PARTITION BY site ORDER BY window_start)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY site ORDER BY window_start) AS incident FROM marked)
SELECT site, min(window_start) AS incident_start, max(window_start) + INTERVAL 1 SECOND AS incident_end,
    count(*) AS window_count, count(DISTINCT device_id) AS device_count,
    count(DISTINCT (device_id, channel_id)) AS series_count
FROM numbered GROUP BY site, incident HAVING device_count >= 2"""

# The exact distinct counts that the active-series sketches approximate.
EXACT_ACTIVE_SERIES = f"""
WITH days AS (SELECT DISTINCT event_time::DATE AS day FROM raw_adc_samples),
recent AS (
    SELECT day, adc_value, (device_id, channel_id) AS series, event_time::DATE = day AS is_today
    FROM days JOIN raw_adc_samples ON event_time::DATE BETWEEN day - 2 AND day)
SELECT day AS event_date, count(*) FILTER (is_today) AS row_count,
    count(DISTINCT series) FILTER (is_today) AS active_series,
    count(DISTINCT series) FILTER (is_today AND {IS_CLIPPED}) AS clipping_series,
    count(DISTINCT series) AS active_series_3d
FROM recent GROUP BY day ORDER BY day"""
