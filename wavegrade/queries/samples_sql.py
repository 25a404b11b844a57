"""Reference SQL for the expected results of the sample queries."""

from wavegrade.queries.common_sql import (
    IS_VALID,
    LATEST_FIRST_ORDER,
    RUN_TIME,
    SAMPLE_COLUMNS,
    VALID_SAMPLES_SQL,
)

_CAPTURE_START = "event_time - to_milliseconds(sample_index)"

VALIDATE_SAMPLES = """
WITH counted(column_name, null_count, invalid_count) AS (
    SELECT 'event_time', count(*) - count(event_time), 0 FROM incoming_samples
    UNION ALL SELECT 'device_id', count(*) - count(device_id), 0 FROM incoming_samples
    UNION ALL SELECT 'channel_id', count(*) - count(channel_id), 0 FROM incoming_samples
    UNION ALL SELECT 'sample_index', count(*) - count(sample_index), count(*) FILTER (sample_index < 0)
        FROM incoming_samples
    UNION ALL SELECT 'adc_resolution', count(*) - count(adc_resolution),
        count(*) FILTER (adc_resolution NOT BETWEEN 0 AND 255) FROM incoming_samples
    UNION ALL SELECT 'reference_voltage', count(*) - count(reference_voltage),
        count(*) FILTER (NOT isfinite(reference_voltage)) FROM incoming_samples
    UNION ALL SELECT 'adc_value', count(*) - count(adc_value), count(*) FILTER (adc_value NOT BETWEEN 0 AND 65535)
        FROM incoming_samples
    UNION ALL SELECT 'voltage', count(*) - count(voltage), count(*) FILTER (NOT isfinite(voltage)) FROM incoming_samples
    UNION ALL SELECT 'signal_mode', count(*) - count(signal_mode), 0 FROM incoming_samples)
SELECT column_name, (SELECT count(*) FROM incoming_samples) AS row_count, null_count, invalid_count,
    null_count = 0 AND invalid_count = 0 AS passed
FROM counted"""

QUARANTINE_BAD_SAMPLES = f"""
SELECT batch_id, {SAMPLE_COLUMNS}, concat_ws(',',
    CASE WHEN event_time IS NULL THEN 'event_time' END,
    CASE WHEN device_id IS NULL THEN 'device_id' END,
    CASE WHEN channel_id IS NULL THEN 'channel_id' END,
    CASE WHEN (sample_index >= 0) IS NOT TRUE THEN 'sample_index' END,
    CASE WHEN (adc_resolution BETWEEN 0 AND 255) IS NOT TRUE THEN 'adc_resolution' END,
    CASE WHEN isfinite(reference_voltage) IS NOT TRUE THEN 'reference_voltage' END,
    CASE WHEN (adc_value BETWEEN 0 AND 65535) IS NOT TRUE THEN 'adc_value' END,
    CASE WHEN isfinite(voltage) IS NOT TRUE THEN 'voltage' END,
    CASE WHEN signal_mode IS NULL THEN 'signal_mode' END) AS failed_columns
FROM incoming_samples WHERE NOT {IS_VALID}"""

APPEND_SAMPLES = f"""
SELECT device_id, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_appended,
    count(*) AS rows_after, max(event_time) AS last_event_time
FROM (SELECT device_id, event_time, false AS is_new FROM raw_adc_samples
      UNION ALL SELECT device_id, event_time, true FROM {VALID_SAMPLES_SQL})
GROUP BY device_id"""

ARRIVAL_DELAY = """
WITH delays AS (
    SELECT device_id, floor((epoch_us(received_at) - epoch_us(event_time)) / 1000)::BIGINT AS delay
    FROM incoming_samples WHERE device_id IS NOT NULL AND event_time IS NOT NULL)
SELECT device_id, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 60000) AS late_count, list(delay ORDER BY delay)[(row_count + 1) // 2] AS median_ms,
    list(delay ORDER BY delay)[(95 * row_count + 99) // 100] AS p95_ms, max(delay) AS max_ms
FROM delays GROUP BY device_id"""

WRITE_TIME_ORDERED = """
SELECT event_time::DATE AS event_date, count(*) AS row_count, min(event_time) AS first_time,
    max(event_time) AS last_time, sum(adc_value)::BIGINT AS code_sum, 0::BIGINT AS out_of_order_rows
FROM raw_adc_samples GROUP BY 1"""

PARTITION_BY_SERIES = """
SELECT device_id, channel_id, count(*) AS row_count, sum(adc_value)::BIGINT AS code_sum, 1::BIGINT AS file_count
FROM raw_adc_samples GROUP BY 1, 2"""

DEDUPLICATE_SAMPLES = f"""
SELECT {SAMPLE_COLUMNS}, count(*) OVER one_sample AS copies,
    count(DISTINCT (voltage, adc_value, adc_resolution, reference_voltage, signal_mode)) OVER one_sample > 1
        AS conflicting
FROM raw_adc_samples
WINDOW one_sample AS (PARTITION BY event_time, device_id, channel_id, sample_index)
QUALIFY row_number() OVER (
    PARTITION BY event_time, device_id, channel_id, sample_index
    ORDER BY NOT isfinite(voltage), voltage, adc_value, adc_resolution, reference_voltage, signal_mode) = 1"""

LATEST_SAMPLES_PER_CHANNEL = f"""
SELECT {SAMPLE_COLUMNS}, row_number() OVER (PARTITION BY device_id, channel_id ORDER BY {LATEST_FIRST_ORDER})::INT AS position
FROM raw_adc_samples QUALIFY position <= 1000"""

SAMPLE_GAPS = f"""
WITH present AS (
    SELECT DISTINCT device_id, channel_id, {_CAPTURE_START} AS capture_start, sample_index
    FROM raw_adc_samples WHERE sample_index >= 0),
gaps AS (
    SELECT device_id, channel_id, capture_start,
        lag(sample_index, 1, -1) OVER (PARTITION BY device_id, channel_id, capture_start ORDER BY sample_index) + 1
            AS first_missing,
        sample_index - 1 AS last_missing
    FROM present)
SELECT *, last_missing - first_missing + 1 AS missing_count FROM gaps WHERE last_missing >= first_missing"""

CAPTURE_COMPLETENESS = f"""
WITH sized AS (
    SELECT device_id, channel_id, {_CAPTURE_START} AS capture_start, sample_index,
        CASE WHEN samples_per_batch >= 1 THEN samples_per_batch ELSE 1000 END AS length
    FROM raw_adc_samples
    LEFT JOIN (SELECT DISTINCT device_id, channel_id, samples_per_batch FROM adc_channels)
        USING (device_id, channel_id))
SELECT device_id, channel_id, capture_start::DATE AS capture_date, count(DISTINCT capture_start) AS capture_count,
    capture_count * max(length) AS expected_count,
    count(DISTINCT (capture_start, sample_index)) FILTER (sample_index BETWEEN 0 AND length - 1) AS received_count,
    count(*) - received_count AS surplus_count, received_count / expected_count AS completeness
FROM sized GROUP BY 1, 2, 3"""

SAMPLE_GRID = f"""
WITH channels AS (
    SELECT DISTINCT device_id, channel_id, coalesce(sample_rate_hz, 1000) AS rate,
        coalesce(samples_per_batch, 1000) AS length
    FROM adc_channels)
SELECT device_id, channel_id, sample_index, sample_index / rate AS t_seconds,
    {RUN_TIME} + to_milliseconds(sample_index * 1000 // rate) AS event_time
FROM (SELECT *, unnest(range(length)) AS sample_index FROM channels WHERE rate >= 1 AND length >= 1)"""

QUANTIZE_VOLTAGE = """
WITH readings AS (
    SELECT reading_id, voltage, coalesce(adc_resolution, 12) AS bits, coalesce(reference_voltage, 3.3e0) AS full_scale
    FROM analog_readings)
SELECT reading_id,
    CASE WHEN isfinite(voltage) AND bits BETWEEN 1 AND 16 AND isfinite(full_scale) AND full_scale > 0
         THEN round_even(least(greatest(voltage, 0), full_scale) / full_scale * (2 ** bits - 1), 0)::INT
    END AS adc_value,
    adc_value = 0 OR adc_value = 2 ** bits - 1 AS at_rail
FROM readings"""

CLOCK_SKEW = """
WITH transmissions AS (
    SELECT device_id, max(floor((epoch_us(event_time) - epoch_us(received_at)) / 1000))::BIGINT AS lead,
        max(received_at) AS received_at
    FROM incoming_samples WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY device_id, batch_id)
SELECT device_id, count(*) AS batch_count, count(*) FILTER (lead > 0) AS ahead_count, greatest(max(lead), 0) AS skew_ms,
    list_sort(list(lead) FILTER (lead > 0))[(ahead_count + 1) // 2] AS median_ahead_ms,
    max(received_at) FILTER (lead > 0) AS last_ahead_at
FROM transmissions GROUP BY 1"""
