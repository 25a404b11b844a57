"""Reference SQL for the expected results of the grading queries."""

from wavegrade.queries.common_sql import (
    FINITE_SAMPLES,
    LABEL_COUNTS_SQL,
    METRIC_AGGREGATES_SQL,
    EVENT_SECOND,
    WINDOW_METRICS_SQL,
)

_IN_TIME = "in_time AS (PARTITION BY device_id, channel_id ORDER BY window_start)"

SHORT_WINDOW_METRICS = f"""
SELECT time_bucket(INTERVAL 100 MILLISECOND, event_time) AS window_start, device_id, channel_id, {METRIC_AGGREGATES_SQL}
FROM {FINITE_SAMPLES} GROUP BY 1, 2, 3"""

OWN_RAIL_METRICS = f"SELECT * FROM {WINDOW_METRICS_SQL}".replace(
    "4095", "2 ** adc_resolution - 1"
)

SLIDING_WINDOW_METRICS = f"""
SELECT {EVENT_SECOND} - to_seconds(back) AS window_start, device_id, channel_id, {METRIC_AGGREGATES_SQL}
FROM (SELECT *, unnest(range(5)) AS back FROM {FINITE_SAMPLES}) GROUP BY 1, 2, 3"""

METRICS_ROLLUP = f"""
SELECT grain, date_trunc(grain, event_time) AS period_start, device_id, channel_id, {METRIC_AGGREGATES_SQL}
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {FINITE_SAMPLES}) GROUP BY 1, 2, 3, 4"""

LABELS_WITH_CHANNEL_LIMITS = f"""
SELECT window_start, w.device_id, w.channel_id, limit_id, w.quality_label AS default_label,
    CASE WHEN clipping_count > 0 THEN 'clipping'
         WHEN snr_db < CASE WHEN isfinite(min_snr_db) THEN min_snr_db ELSE 15 END THEN 'noisy'
         WHEN peak_to_peak < CASE WHEN isfinite(min_peak_to_peak) THEN min_peak_to_peak ELSE 0.1 END THEN 'signal_loss'
         ELSE 'normal' END AS quality_label
FROM {WINDOW_METRICS_SQL} w
LEFT JOIN quality_limits q ON q.device_id = w.device_id AND q.channel_id = w.channel_id AND valid_from <= window_start
QUALIFY row_number() OVER (
    PARTITION BY window_start, w.device_id, w.channel_id ORDER BY valid_from DESC, limit_id DESC) = 1"""

THRESHOLD_SWEEP = f"""
WITH pairs AS (
    SELECT min_snr_db, unnest([20, 50, 100, 200, 500]) AS min_swing_mv
    FROM (SELECT unnest(range(31))::INT AS min_snr_db)),
regraded AS (
    SELECT min_snr_db, min_swing_mv, w.quality_label AS default_label,
        CASE WHEN window_start IS NULL THEN NULL WHEN clipping_count > 0 THEN 'clipping'
             WHEN snr_db < min_snr_db THEN 'noisy' WHEN peak_to_peak < min_swing_mv / 1000 THEN 'signal_loss'
             ELSE 'normal' END AS quality_label
    FROM pairs LEFT JOIN {WINDOW_METRICS_SQL} w ON true)
SELECT min_snr_db, min_swing_mv, {LABEL_COUNTS_SQL}, count(*) FILTER (quality_label <> default_label) AS changed_windows
FROM regraded GROUP BY 1, 2"""

MODE_LABEL_CONFUSION = f"""
WITH tags AS (
    SELECT {EVENT_SECOND} AS window_start, device_id, channel_id, signal_mode, count(*) AS rows FROM {FINITE_SAMPLES} GROUP BY ALL),
main_tags AS (
    SELECT * FROM tags
    QUALIFY row_number() OVER (PARTITION BY window_start, device_id, channel_id ORDER BY rows DESC, signal_mode) = 1)
SELECT signal_mode, quality_label, count(*) AS window_count,
    count(*) / sum(count(*)) OVER (PARTITION BY signal_mode) AS mode_share, avg(snr_db) AS mean_snr_db
FROM {WINDOW_METRICS_SQL} JOIN main_tags USING (window_start, device_id, channel_id) GROUP BY 1, 2"""

LEARNED_SNR_THRESHOLDS = f"""
WITH tagged AS (
    SELECT device_id, channel_id, min(signal_mode) AS tag, {METRIC_AGGREGATES_SQL} FROM {FINITE_SAMPLES}
    GROUP BY {EVENT_SECOND}, device_id, channel_id
    HAVING count(*) >= 20 AND count(DISTINCT signal_mode) = 1 AND tag IN ('normal', 'noisy')),
tried AS (
    SELECT device_id, channel_id, count(*) AS window_count, threshold_db,
        count(*) FILTER ((snr_db < threshold_db) <> (tag = 'noisy')) AS error_count
    FROM (SELECT *, unnest(range(161)) * 0.25e0 AS threshold_db FROM tagged)
    GROUP BY device_id, channel_id, threshold_db
    HAVING count(*) FILTER (tag = 'normal') >= 2 AND count(*) FILTER (tag = 'noisy') >= 2)
SELECT *, max(error_count) FILTER (threshold_db = 15) OVER (PARTITION BY device_id, channel_id) AS default_error_count
FROM tried
QUALIFY row_number() OVER (
    PARTITION BY device_id, channel_id ORDER BY error_count, abs(threshold_db - 15), threshold_db) = 1"""

LATEST_CHANNEL_STATUS = f"""
WITH windows AS {WINDOW_METRICS_SQL},
latest AS (
    SELECT * FROM windows
    QUALIFY row_number() OVER (PARTITION BY device_id, channel_id ORDER BY window_start DESC) = 1),
others AS (
    SELECT device_id, channel_id, max(w.window_start) FILTER (w.quality_label <> l.quality_label) AS last_other,
        max(w.window_start) FILTER (w.quality_label = 'normal') AS last_normal
    FROM windows w JOIN latest l USING (device_id, channel_id) GROUP BY 1, 2)
SELECT device_id, channel_id, l.window_start, l.snr_db, l.quality_label,
    min(w.window_start) FILTER (last_other IS NULL OR w.window_start > last_other) AS label_since, last_normal
FROM latest l JOIN others USING (device_id, channel_id) JOIN windows w USING (device_id, channel_id) GROUP BY ALL"""

LABEL_TRANSITIONS = f"""
WITH windows AS {WINDOW_METRICS_SQL}
SELECT a.device_id, a.quality_label AS from_label, b.quality_label AS to_label, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.device_id, a.quality_label) AS share
FROM windows a JOIN windows b
    ON a.device_id = b.device_id AND a.channel_id = b.channel_id AND b.window_start = a.window_start + INTERVAL 1 SECOND
GROUP BY 1, 2, 3"""

ANOMALY_EPISODES = f"""
WITH numbered AS (
    SELECT *, window_start - to_seconds(
        row_number() OVER (PARTITION BY device_id, channel_id, quality_label ORDER BY window_start)) AS episode
    FROM {WINDOW_METRICS_SQL} WHERE quality_label <> 'normal')
SELECT device_id, channel_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 1 SECOND AS episode_end,
    quality_label AS anomaly_type, count(*) AS window_count, sum(samples_count)::BIGINT AS samples_count,
    min(snr_db) AS min_snr_db
FROM numbered GROUP BY device_id, channel_id, quality_label, episode"""

NOISE_BASELINE_DEVIATION = f"""
SELECT window_start, device_id, channel_id, noise_level,
    median(noise_level) OVER (in_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS baseline,
    noise_level / baseline AS ratio
FROM {WINDOW_METRICS_SQL} WINDOW {_IN_TIME}
QUALIFY row_number() OVER in_time > 5 AND baseline > 0 AND noise_level > 1.5 * baseline"""

SMOOTHED_SNR = f"""
SELECT window_start, device_id, channel_id, snr_db,
    list_reduce(so_far, lambda smoothed, value: 0.2e0 * value + 0.8e0 * smoothed) AS smoothed_db,
    smoothed_db < 15 AS below_limit
FROM (SELECT *, list(snr_db) OVER in_time AS so_far FROM {WINDOW_METRICS_SQL} WINDOW {_IN_TIME})"""
