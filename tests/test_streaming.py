"""Tests for streaming jobs, including restarts between input files and micro-batch replay after a crash."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DAY,
    NAN,
    T0,
    make_arrow_table,
    time_at,
    make_samples,
    list_parquet_files,
    make_delivery_rows,
    corrupt_files,
    list_table_files,
    make_df,
    collect_sorted,
    sample,
    window,
)
from tests.comparison import assert_same_rows
from wavegrade import schemas
from wavegrade.operators.history import find_alert_transitions
from wavegrade.operators.metrics import window_metrics
from wavegrade.operators.sessions import sessionize_samples
from wavegrade.plans.relayout import change_layout
from wavegrade.plans.retention import expire_samples
from wavegrade.sources.store import Layout, SignalStore
from wavegrade.streaming import activity, closed_windows, grading, intake, runner
from wavegrade.streaming.runner import read_stream

MIDNIGHT = datetime(2025, 3, 6)


class FileStreamFeeder:
    """Feeds a streaming job one input file at a time, restarting the query for each file."""

    def __init__(self, store, job, schema):
        self.store = store
        self.job = job
        self.schema = schema
        self.rows = []
        self.root = Path(store.location.removeprefix("file:"))
        self.inbox = self.root.parent / "inbox"
        self.inbox.mkdir()

    def start(self, **options):
        return self.job(
            read_stream(self.store.spark, str(self.inbox), self.schema),
            self.store,
            **options,
        )

    def drop(self, rows):
        self.rows += rows
        temp_path = self.inbox / "_draft"
        pq.write_table(make_arrow_table(rows, self.schema), temp_path)
        temp_path.rename(self.inbox / f"{len(self.rows)}.parquet")

    def send(self, rows):
        self.drop(rows)
        self.start().awaitTermination()

    def replay_last_batch(self):
        """Delete the last checkpoint commit and restart, replaying the batch with its writes still in place."""
        commit_file = max(
            self.root.glob("checkpoints/*/commits/[0-9]*"),
            key=lambda path: int(path.name),
        )
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        self.start().awaitTermination()
        assert commit_file.exists()

    def everything(self):
        return make_df(self.store.spark, self.rows, self.schema)


def test_ingest_is_exactly_once_and_keeps_source_duplicates(store):
    feeder = FileStreamFeeder(store, intake.ingest, schemas.DELIVERY_SCHEMA)
    feeder.send(
        make_delivery_rows([sample(adc_value=5)] * 2 + [sample(None)], batch_id=1)
    )
    feeder.send(
        make_delivery_rows([sample(adc_value=5)], batch_id=1)
        + make_delivery_rows([sample(voltage=NAN)], batch_id=2)
    )
    feeder.replay_last_batch()
    assert collect_sorted(intake.build_transmission_report(store)) == [
        (1, 3, 1, 15),
        (2, 0, 1, 0),
    ]
    assert store.samples.read().columns == schemas.SAMPLES_SCHEMA.names
    assert collect_sorted(store.quarantine.read(), "failed_columns") == [
        ("event_time",),
        ("voltage",),
    ]


def test_ingest_distinct_deduplicates_regardless_of_delay_and_keeps_corrections(store):
    feeder = FileStreamFeeder(store, intake.ingest_distinct, schemas.DELIVERY_SCHEMA)
    feeder.send(
        make_delivery_rows(
            [sample(), sample(), sample(device_id="DEV"), sample(voltage=NAN)]
        )
    )
    feeder.send(
        make_delivery_rows(
            [sample(), sample(voltage=2.0), sample(time_at(DAY))],
            batch_id=2,
            delay=30 * DAY,
        )
    )
    feeder.replay_last_batch()
    assert collect_sorted(
        store.samples.read(), "event_time", "device_id", "voltage"
    ) == [
        (T0, "DEV", 1.5),
        (T0, "dev", 1.5),
        (T0, "dev", 2.0),
        (time_at(DAY), "dev", 1.5),
    ]


def test_running_query_merges_late_samples_into_their_windows(store):
    feeder = FileStreamFeeder(store, grading.live_metrics, schemas.SAMPLES_SCHEMA)
    query = feeder.start(every=timedelta(milliseconds=100))
    try:
        initial_rows = make_samples([0.1] * 3) + window("noisy", time_at(DAY))
        late_rows = make_samples([0.1] * 7) + [sample(time_at(DAY), 3.4)]
        for batch in (initial_rows, [sample(voltage=NAN)], late_rows):
            feeder.drop(batch)
            query.processAllAvailable()
            assert_same_rows(store.metrics.read(), window_metrics(feeder.everything()))
    finally:
        query.stop()


def test_window_is_appended_once_after_watermark_and_late_samples_are_excluded(store):
    feeder = FileStreamFeeder(store, closed_windows.start, schemas.SAMPLES_SCHEMA)
    start = datetime(2025, 3, 9, 2, 30)
    feeder.send([sample(start, 1.5), sample(time_at(60.999, start))])
    assert closed_windows.closed(store).read().isEmpty()
    feeder.send([sample(time_at(0.5, start), 1.75), sample(time_at(61, start))])
    feeder.replay_last_batch()
    feeder.send([sample(time_at(0.7, start), 3.4)])
    assert_same_rows(
        closed_windows.closed(store).read(),
        window_metrics(make_df(store.spark, window("normal", start))),
    )
    assert collect_sorted(
        closed_windows.set_aside(store).read(), "voltage", "reason"
    ) == [(3.4, "behind")]
    assert collect_sorted(
        closed_windows.reconcile_window_metrics(store)
        .groupBy("state")
        .sum("samples_count")
    ) == [
        ("closed", 2),
        ("open", 2),
        ("set_aside", 1),
    ]


def test_clock_skew_on_one_device_does_not_drop_windows_of_other_devices(store):
    feeder = FileStreamFeeder(store, closed_windows.start, schemas.SAMPLES_SCHEMA)
    feeder.send(
        [
            sample(),
            sample(time_at(30 * DAY), device_id="fast"),
            sample(datetime(2999, 1, 1)),
        ]
    )
    feeder.send(
        [
            sample(time_at(0.5), 1.75),
            sample(time_at(1)),
            sample(time_at(100)),
            sample(device_id="fast"),
        ]
    )
    assert collect_sorted(
        closed_windows.closed(store).read(), "window_start", "samples_count"
    ) == [(T0, 2), (time_at(1), 1)]
    excluded_df = closed_windows.set_aside(store).read()
    assert collect_sorted(excluded_df, "device_id", "reason") == [
        ("dev", "ahead"),
        ("fast", "behind"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        grading.live_anomalies,
        grading.live_alerts,
        intake.ingest_distinct,
        activity.live_status,
    ],
)
def test_single_window_batch_reads_and_rewrites_only_affected_partitions(
    live_store, job
):
    feeder = FileStreamFeeder(live_store, job, schemas.DELIVERY_SCHEMA)
    fleet_rows = [
        sample(time_at(hour * 3600), device_id=f"dev-{i}")
        for hour in (-99, 0, 1, 30)
        for i in range(16)
    ]
    feeder.send(make_delivery_rows(fleet_rows))
    late_rows = make_delivery_rows(
        [sample(time_at(30 * 3600 + 0.5), 3.4, device_id="dev-0")]
    )
    (target_partition,) = live_store.metrics.filing.folders_of(
        window_metrics(make_df(live_store.spark, late_rows))
    )
    files_before = list_parquet_files(live_store.location)
    bucket_files = {
        path
        for path in files_before
        if target_partition.rpartition("/")[2] in path.parts
    }
    affected_files = {
        path
        for path in bucket_files
        if "2025-03-06" in str(path) or "_date=" not in str(path)
    }
    required_files = affected_files | {
        path
        for path in bucket_files
        if "closing_windows" in path.parts and "2025-03-05" in str(path)
    }
    corrupt_files(files_before - required_files)
    feeder.send(late_rows)
    live_store.free_storage(timedelta(0))
    files_after = list_parquet_files(live_store.location)
    assert files_before - affected_files <= files_after and files_after - files_before
    assert (
        len({path.parent for path in affected_files})
        <= len({path.parent for path in files_before}) / 4
    )


def test_anomalies_are_inserted_updated_and_deleted(store):
    feeder = FileStreamFeeder(store, grading.live_anomalies, schemas.SAMPLES_SCHEMA)
    anomalies_table = grading.current_anomalies(store)
    feeder.send([sample(), sample(time_at(DAY)), *window("normal", time_at(DAY + 1))])
    assert collect_sorted(anomalies_table.read(), "window_start", "anomaly_type") == [
        (T0, "noisy"),
        (time_at(DAY), "noisy"),
    ]
    feeder.send(
        [
            sample(time_at(0.5), 1.75),
            sample(time_at(DAY), 1.51),
            sample(time_at(DAY + 1), 3.4),
        ]
    )
    feeder.replay_last_batch()
    assert collect_sorted(
        anomalies_table.read(), "window_start", "anomaly_type", "metric_value"
    ) == [
        (time_at(DAY), "signal_loss", pytest.approx(0.01)),
        (time_at(DAY + 1), "clipping", 1.0),
    ]


def test_late_window_corrects_alert_log_for_later_days(any_store):
    store = any_store
    feeder = FileStreamFeeder(store, grading.live_alerts, schemas.SAMPLES_SCHEMA)
    alert_log = grading.alert_log(store)
    other_device_rows = window("noisy", time_at(DAY), device_id="other") + window(
        "noisy", time_at(9 * DAY), device_id="other"
    )
    feeder.send(
        window("noisy", time_at(9 * DAY))
        + window("normal", time_at(20 * DAY))
        + window("normal")
        + other_device_rows
    )
    feeder.send(
        window("noisy", time_at(3 * DAY)) + window("noisy", time_at(3 * DAY + 7200))
    )
    feeder.replay_last_batch()
    assert collect_sorted(alert_log.read(), "device_id", "window_start", "state") == [
        ("dev", time_at(3 * DAY), "firing"),
        ("dev", time_at(20 * DAY), "resolved"),
        ("other", time_at(DAY), "firing"),
    ]
    assert_same_rows(
        alert_log.read(),
        find_alert_transitions(window_metrics(feeder.everything()), 15),
    )


def test_rows_more_than_one_minute_late_are_routed_to_side_table(store):
    feeder = FileStreamFeeder(store, grading.punctual_metrics, schemas.DELIVERY_SCHEMA)
    feeder.send(
        make_delivery_rows([sample(voltage=3.0)], delay=60)
        + make_delivery_rows([sample(), sample(time_at(1))], delay=60.001)
    )
    early_rows = make_delivery_rows(
        [sample(voltage=-3.0), sample(adc_value=None)], delay=-5
    )
    feeder.send(early_rows + make_delivery_rows([sample(time_at(1))], delay=DAY))
    feeder.replay_last_batch()
    report = collect_sorted(grading.build_lateness_report(store))
    assert report == [
        (T0, "dev", "ch", 2, 1, 3.0),
        (time_at(1), "dev", "ch", 0, 2, None),
    ]


def test_late_sample_merges_two_sessions_across_midnight(store):
    feeder = FileStreamFeeder(store, activity.live_sessions, schemas.SAMPLES_SCHEMA)
    sessions_table = activity.get_session_table(store)
    initial_rows = [
        sample(time_at(seconds, MIDNIGHT)) for seconds in (-10.001, -5, 5, 10, 3 * DAY)
    ]
    feeder.send([*initial_rows, sample(time_at(-5, MIDNIGHT), device_id="other")])
    assert sessions_table.read().count() == 5
    feeder.send([sample(MIDNIGHT, NAN, channel_id="second", adc_value=0)])
    feeder.replay_last_batch()
    assert collect_sorted(sessions_table.read().filter("samples_count > 1")) == [
        ("dev", time_at(-5, MIDNIGHT), time_at(10, MIDNIGHT), 4, 1)
    ]
    assert_same_rows(sessions_table.read(), sessionize_samples(feeder.everything()))


def test_late_sample_is_counted_without_overwriting_latest_status(store):
    feeder = FileStreamFeeder(store, activity.live_status, schemas.DELIVERY_SCHEMA)
    other_device_rows = [sample(device_id=f"other-{i}") for i in range(20)]
    feeder.send(
        make_delivery_rows([sample(time_at(9), 3.0), *other_device_rows])
        + make_delivery_rows(
            [sample(time_at(9), 1.0), sample(time_at(9), 2.0)], delay=2
        )
    )
    feeder.send(
        make_delivery_rows(
            [sample(time_at(1), 3.4), sample(time_at(99), NAN)], delay=DAY
        )
    )
    feeder.replay_last_batch()
    status_df = activity.status_table(store).read()
    assert status_df.count() == 21
    assert collect_sorted(status_df.filter("device_id = 'dev'")) == [
        ("dev", "ch", 4, 1, time_at(9), 2.0)
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (grading.live_alerts, grading.alert_log),
        (grading.live_anomalies, grading.current_anomalies),
        (activity.live_status, activity.status_table),
        (closed_windows.start, closed_windows.still_open),
    ],
)
def test_running_query_handles_layout_change(spark, store, tmp_path, job, table):
    baseline_feeder = FileStreamFeeder(
        SignalStore(spark, str(tmp_path / "other" / "store")).create(),
        job,
        schemas.DELIVERY_SCHEMA,
    )
    feeder = FileStreamFeeder(store, job, schemas.DELIVERY_SCHEMA)
    first_batch = [
        row
        for n in range(6)
        for hour in (0, 2)
        for row in window("noisy", time_at(hour * 3600), device_id=f"d{n}")
    ]
    second_batch = window("noisy", time_at(3600), device_id="d0") + window(
        "normal", time_at(3600), device_id="d1"
    )
    second_batch += window("normal", time_at(2 * 3600 + 1), device_id="d2")
    query = feeder.start(every=timedelta(milliseconds=100))
    try:
        for batch in (first_batch, second_batch):
            baseline_feeder.send(make_delivery_rows(batch))
            feeder.drop(make_delivery_rows(batch))
            query.processAllAvailable()
            change_layout(store, Layout(updatable=True, hours=1, buckets=3))
    finally:
        query.stop()
    assert_same_rows(table(store).read(), table(baseline_feeder.store).read())


def test_concurrent_queries_serialize_writes_to_shared_store(store):
    feeder = FileStreamFeeder(store, intake.ingest, schemas.DELIVERY_SCHEMA)
    for second in range(3):
        feeder.drop(make_delivery_rows(window("noisy", time_at(second))))
    stream_df = read_stream(
        store.spark, str(feeder.inbox), schemas.DELIVERY_SCHEMA, files_per_batch=1
    )
    for query in [
        job(stream_df, store) for job in (intake.ingest, grading.live_metrics)
    ]:
        query.awaitTermination()
    assert store.samples.read().count() == 6
    assert_same_rows(store.metrics.read(), window_metrics(store.samples.read()))


def test_stream_skips_expired_windows_and_vacuums_replaced_files(store, monkeypatch):
    monkeypatch.setattr(runner, "_BATCHES_PER_CLEAN_UP", 2)
    monkeypatch.setattr(runner, "READERS_GRACE", timedelta(0))
    feeder = FileStreamFeeder(store, grading.live_metrics, schemas.SAMPLES_SCHEMA)
    feeder.send([sample(), sample(time_at(1))])
    expire_samples(store, time_at(1))
    feeder.send([sample(time_at(0.5)), sample(time_at(1.5))])
    assert collect_sorted(store.metrics.read(), "window_start", "samples_count") == [
        (T0, 1),
        (time_at(1), 2),
    ]
    assert collect_sorted(store.too_old.read(), "event_time") == [(time_at(0.5),)]
    assert list_parquet_files(store.metrics.location) == list_table_files(store.metrics)
