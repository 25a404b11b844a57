"""Reference SQL for the ADC, waveform and spectral analysis queries."""

from wavegrade.queries.common_sql import (
    FINITE_SAMPLES,
    IS_CLIPPED,
    IS_VALID_CONVERTER,
    NOMINAL_VOLTAGE_SQL,
    EVENT_SECOND,
)

_TOP = "(2 ** adc_resolution - 1)"
_IDEAL_CODE = f"round_even(least(greatest(voltage, 0), reference_voltage) / reference_voltage * {_TOP}, 0)::BIGINT"
_HIGHEST_POINTS = f"(SELECT device_id, channel_id, event_time, max(voltage) AS voltage FROM {FINITE_SAMPLES} GROUP BY ALL)"

# Samples from windows eligible for tone detection, with their time offset in the window and mean-centered voltage.
_ANALYSABLE = f"""(
    SELECT {EVENT_SECOND} AS window_start, device_id, channel_id, voltage,
        (epoch_us(event_time) - epoch_us(window_start)) / 1e6 AS t, voltage - avg(voltage) OVER one_window AS swing
    FROM {FINITE_SAMPLES} WINDOW one_window AS (PARTITION BY {EVENT_SECOND}, device_id, channel_id)
    QUALIFY count(DISTINCT event_time) OVER one_window >= 40
        AND max(voltage) OVER one_window - min(voltage) OVER one_window >= 0.1)"""

CLIPPING_BY_RESOLUTION = f"""
SELECT device_id, channel_id, adc_resolution, count(*) AS samples_count, count(*) FILTER (adc_value <= 0) AS low_count,
    count(*) FILTER (adc_value > 0 AND adc_value >= {_TOP}) AS high_count,
    count(*) FILTER {IS_CLIPPED} AS fixed_rule_count, (low_count + high_count) / samples_count AS clipped_share
FROM raw_adc_samples GROUP BY 1, 2, 3"""

CODE_VOLTAGE_MISMATCH = f"""
WITH errors AS (SELECT *, adc_value - {_IDEAL_CODE} AS error FROM {FINITE_SAMPLES} WHERE {IS_VALID_CONVERTER})
SELECT device_id, channel_id, event_time::DATE AS event_date, count(*) AS samples_count,
    count(*) FILTER (error <> 0) AS mismatch_count, sum(error)::BIGINT AS error_sum,
    max(abs(error))::INT AS max_abs_error
FROM errors GROUP BY 1, 2, 3"""

CODE_HISTOGRAM = f"""
WITH used AS (
    SELECT adc_resolution, adc_value, count(*) AS hits, count(DISTINCT device_id) AS devices FROM raw_adc_samples
    WHERE adc_resolution BETWEEN 1 AND 16 AND adc_value BETWEEN 0 AND {_TOP} GROUP BY ALL),
codes AS (
    SELECT adc_resolution, unnest(range({_TOP}::BIGINT + 1))::INT AS adc_value
    FROM (SELECT DISTINCT adc_resolution FROM used))
SELECT adc_resolution, adc_value, coalesce(hits, 0) AS hit_count, coalesce(devices, 0) AS device_count,
    sum(hit_count) OVER (PARTITION BY adc_resolution ORDER BY adc_value)
        / sum(hit_count) OVER (PARTITION BY adc_resolution) AS cumulative_share
FROM codes LEFT JOIN used USING (adc_resolution, adc_value)"""

CONVERTER_CALIBRATION = f"""
WITH usable AS (
    SELECT *, voltage / reference_voltage * {_TOP} AS x FROM {FINITE_SAMPLES}
    WHERE {IS_VALID_CONVERTER} AND adc_value > 0 AND adc_value < {_TOP}),
lines AS (
    SELECT device_id, channel_id, adc_resolution, count(*) AS samples_count, regr_slope(adc_value, x) AS gain,
        regr_intercept(adc_value, x) AS offset_codes
    FROM usable GROUP BY 1, 2, 3
    HAVING count(*) >= 20 AND count(DISTINCT adc_value) >= 3 AND count(DISTINCT voltage) >= 3)
SELECT device_id, channel_id, adc_resolution, samples_count, gain, offset_codes,
    sqrt(avg((adc_value - gain * x - offset_codes) ** 2)) AS rms_error
FROM lines JOIN usable USING (device_id, channel_id, adc_resolution) GROUP BY ALL"""

CLIPPING_EPISODES = f"""
WITH points AS (
    SELECT device_id, channel_id, event_time, CASE WHEN max(adc_value) >= 4095 THEN 'high' ELSE 'low' END AS rail
    FROM raw_adc_samples WHERE {IS_CLIPPED} GROUP BY 1, 2, 3),
numbered AS (
    SELECT *, epoch_us(event_time) - 1000 * row_number() OVER (
        PARTITION BY device_id, channel_id, rail, epoch_us(event_time) % 1000 ORDER BY event_time) AS run
    FROM points)
SELECT device_id, channel_id, min(event_time) AS first_time, max(event_time) AS last_time, rail, count(*) AS point_count
FROM numbered GROUP BY device_id, channel_id, rail, run"""

STUCK_CODE_RUNS = f"""
WITH points AS (
    SELECT device_id, channel_id, event_time, max(adc_value) AS code FROM raw_adc_samples
    WHERE adc_value > 0 AND adc_value < {_TOP} GROUP BY 1, 2, 3),
numbered AS (
    SELECT *, epoch_us(event_time) - 1000 * row_number() OVER (
        PARTITION BY device_id, channel_id, code, epoch_us(event_time) % 1000 ORDER BY event_time) AS run
    FROM points)
SELECT device_id, channel_id, min(event_time) AS first_time, max(event_time) AS last_time, code AS adc_value,
    count(*) AS point_count
FROM numbered GROUP BY device_id, channel_id, code, run HAVING point_count >= 8"""

STUCK_BITS = f"""
WITH bits AS (
    SELECT *, {_IDEAL_CODE} AS ideal, unnest(range(adc_resolution))::INT AS bit FROM {FINITE_SAMPLES}
    WHERE {IS_VALID_CONVERTER} AND adc_value > 0 AND adc_value < {_TOP})
SELECT device_id, channel_id, adc_resolution, bit, min(adc_value >> bit & 1) AS stuck_at, count(*) AS samples_count,
    count(*) FILTER ((adc_value >> bit & 1) <> (ideal >> bit & 1)) AS wrong_count
FROM bits GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT adc_value >> bit & 1) = 1 AND count(DISTINCT adc_value % 61) >= 8 AND wrong_count >= 20
    AND max(adc_value - ideal) - min(adc_value - ideal) >= 0.9 * 2 ^ bit
    AND (count(DISTINCT adc_value >> bit) > 1 OR var_pop(adc_value - ideal)
        - coalesce(covar_pop(adc_value - ideal, ideal) ^ 2 / nullif(var_pop(ideal), 0), 0) >= (2 ^ bit / 8) ^ 2)"""

CHART_ENVELOPE = f"""
SELECT device_id, channel_id, time_bucket(INTERVAL 250 MILLISECOND, event_time) AS bucket_start,
    first(voltage ORDER BY event_time, voltage DESC) AS first_voltage,
    first(voltage ORDER BY event_time DESC, voltage DESC) AS last_voltage,
    min(voltage) AS min_voltage, first(event_time ORDER BY voltage, event_time) AS min_time,
    max(voltage) AS max_voltage, first(event_time ORDER BY voltage DESC, event_time) AS max_time
FROM {FINITE_SAMPLES} GROUP BY 1, 2, 3"""

VOLTAGE_SPIKES = f"""
WITH points AS {_HIGHEST_POINTS},
around AS (SELECT *, event_time + to_milliseconds(unnest([-2, -1, 0, 1, 2])) AS other_time FROM points)
SELECT a.device_id, a.channel_id, a.event_time, a.voltage, median(b.voltage) AS local_median
FROM around a JOIN points b ON a.device_id = b.device_id AND a.channel_id = b.channel_id AND b.event_time = other_time
GROUP BY 1, 2, 3, 4 HAVING count(*) = 5 AND abs(a.voltage - local_median) > 0.5"""

FILL_SHORT_GAPS = f"""
WITH points AS (SELECT device_id, channel_id, epoch_us(event_time) AS t, avg(voltage) AS v FROM {FINITE_SAMPLES} GROUP BY ALL),
gaps AS (
    SELECT *, lag(t) OVER in_time AS t0, lag(v) OVER in_time AS v0 FROM points
    WINDOW in_time AS (PARTITION BY device_id, channel_id ORDER BY t) QUALIFY t - t0 BETWEEN 2000 AND 6000),
lost AS (SELECT *, range((floor(t0 / 1000)::BIGINT + 1) * 1000, t, 1000) AS times FROM gaps)
SELECT device_id, channel_id, make_timestamp(added) AS event_time, v0 + (v - v0) * (added - t0) / (t - t0) AS voltage,
    len(times)::INT AS gap_length
FROM (SELECT *, unnest(times) AS added FROM lost)"""

MOVING_VOLTAGE_FILTER = f"""
SELECT device_id, channel_id, event_time, count(*) OVER span AS span_count, avg(voltage) OVER span AS moving_mean,
    sqrt(avg(voltage * voltage) OVER span) AS moving_rms
FROM {FINITE_SAMPLES}
WINDOW span AS (
    PARTITION BY device_id, channel_id ORDER BY epoch_us(event_time) RANGE BETWEEN 19999 PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER (PARTITION BY device_id, channel_id, event_time) = 1"""

WAVEFORM_RESIDUALS = f"""
SELECT device_id, channel_id, signal_mode, count(*) AS samples_count, sqrt(avg(residual * residual)) AS rms_residual,
    max(abs(residual)) AS max_abs_residual
FROM (SELECT *, voltage - {NOMINAL_VOLTAGE_SQL} AS residual FROM {FINITE_SAMPLES}) GROUP BY 1, 2, 3"""

CHANNEL_CORRELATION = f"""
WITH points AS {_HIGHEST_POINTS}
SELECT {EVENT_SECOND} AS window_start, device_id, a.channel_id AS channel_a, b.channel_id AS channel_b,
    count(*) AS pair_count,
    CASE WHEN min(a.voltage) < max(a.voltage) AND min(b.voltage) < max(b.voltage) THEN corr(a.voltage, b.voltage) END
        AS correlation
FROM points a JOIN points b USING (device_id, event_time) WHERE a.channel_id < b.channel_id
GROUP BY 1, 2, 3, 4 HAVING pair_count >= 20"""

DOMINANT_FREQUENCY = f"""
WITH strengths AS (
    SELECT window_start, device_id, channel_id, f, count(*) AS rows,
        sqrt(sum(swing * cos(2 * pi() * f * t)) ** 2 + sum(swing * sin(2 * pi() * f * t)) ** 2) AS strength
    FROM (SELECT *, unnest(range(1, 500)) AS f FROM {_ANALYSABLE}) GROUP BY 1, 2, 3, 4),
strongest AS (
    SELECT * FROM strengths
    QUALIFY strength >= (1 - 1e-9) * max(strength) OVER (PARTITION BY window_start, device_id, channel_id))
SELECT window_start, device_id, channel_id, min(f)::INT AS frequency_hz, arg_min(2 * strength / rows, f) AS amplitude
FROM strongest GROUP BY 1, 2, 3"""

FREQUENCY_SHIFT_EVENTS = f"""
SELECT window_start, device_id, channel_id, frequency_hz, lag(window_start) OVER in_time AS previous_start,
    lag(frequency_hz) OVER in_time AS previous_hz
FROM ({DOMINANT_FREQUENCY}) WINDOW in_time AS (PARTITION BY device_id, channel_id ORDER BY window_start)
QUALIFY abs(frequency_hz - previous_hz) > 20"""

TRUE_SNR = f"""
WITH waves AS (
    SELECT *, sin(2 * pi() * tone_hz * t) AS s, cos(2 * pi() * tone_hz * t) AS c
    FROM (SELECT *, unnest([50, 120]) AS tone_hz FROM {_ANALYSABLE})),
fits AS (
    SELECT window_start, device_id, channel_id, tone_hz, var_pop(s) * var_pop(c) - covar_pop(s, c) ** 2 AS determinant,
        (covar_pop(voltage, s) * var_pop(c) - covar_pop(voltage, c) * covar_pop(s, c)) / determinant AS a,
        (covar_pop(voltage, c) * var_pop(s) - covar_pop(voltage, s) * covar_pop(s, c)) / determinant AS b
    FROM waves GROUP BY 1, 2, 3, 4),
rated AS (
    SELECT window_start, device_id, channel_id, tone_hz, sqrt(a * a + b * b) AS amplitude,
        stddev_pop(voltage - a * s - b * c) AS noise_rms
    FROM waves JOIN fits USING (window_start, device_id, channel_id, tone_hz) GROUP BY 1, 2, 3, 4, 5)
SELECT *,
    CASE WHEN least(amplitude, noise_rms) >= 1e-6 THEN 20 * log10(amplitude / (sqrt(2) * noise_rms)) END AS true_snr_db
FROM rated
QUALIFY row_number() OVER (PARTITION BY window_start, device_id, channel_id ORDER BY noise_rms, tone_hz) = 1"""

_TRUE_SNR_WHEN_NORMAL = TRUE_SNR.replace(
    FINITE_SAMPLES, f"(SELECT * FROM {FINITE_SAMPLES} WHERE signal_mode = 'normal')"
)

NOISE_GROWTH = f"""
WITH days AS (
    SELECT device_id, channel_id, window_start::DATE - DATE '1970-01-01' AS day, median(noise_rms) AS level
    FROM ({_TRUE_SNR_WHEN_NORMAL}) WHERE noise_rms >= 1e-6 GROUP BY 1, 2, 3)
SELECT device_id, channel_id, count(*) AS day_count, arg_min(level, day) AS first_noise_rms,
    arg_max(level, day) AS last_noise_rms, exp(regr_slope(ln(level), day)) AS daily_factor
FROM days GROUP BY 1, 2 HAVING day_count >= 3"""
