"""Tests for device clock skew estimation against hand-computed values."""

from tests.builders import time_at, make_delivery_rows, make_df, collect_sorted, sample
from wavegrade import schemas
from wavegrade.operators.captures import estimate_clock_skews


def test_batch_clock_skew_is_max_skew_of_its_samples(spark):
    # Batches are ahead by 2000 (the max of two samples), 500, 3000 and 40 ms, then by under 1 ms; the last is late.
    delays = [
        (1, -1.0),
        (1, -2.0),
        (2, -0.5),
        (3, -3.0),
        (3, -3.0),
        (4, -0.0409),
        (5, -0.0009),
        (6, 60.0),
    ]
    rows = [
        row
        for batch_id, delay in delays
        for row in make_delivery_rows(
            [sample(time_at(100 * batch_id))], batch_id, delay
        )
    ]
    rows += make_delivery_rows(
        [
            sample(device_id="DEV"),
            sample(device_id=None),
            sample(None, device_id="timeless"),
        ]
    )
    assert collect_sorted(
        estimate_clock_skews(make_df(spark, rows, schemas.DELIVERY_SCHEMA))
    ) == [
        ("DEV", 1, 0, 0, None, None),
        ("dev", 6, 4, 3000, 500, time_at(400 - 0.0409)),
    ]
