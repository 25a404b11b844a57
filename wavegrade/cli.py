"""The command line: ``python -m wavegrade <command>``, or the same through ``spark-submit``."""

import argparse
import inspect
import logging
import os
import random
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wavegrade import schemas
from wavegrade.errors import DataQualityError, StoreBusyError
from wavegrade.functions.clock import MILLISECOND, MINUTE, now
from wavegrade.operators import gates, monitoring, synthesis
from wavegrade.operators.selection import LATEST_BATCH_ROWS
from wavegrade.plans import audits, intake, ledger, publishing, retention, updates
from wavegrade.plans.database_runs import DatabaseRun
from wavegrade.plans.relayout import change_layout
from wavegrade.plans.runs import Run
from wavegrade.queries import (
    dashboards,
    grades,
    jobs,
    learning,
    samples,
    signals,
    steps,
)
from wavegrade.session import build_session
from wavegrade.settings import ALL_TIME, DEFAULT_GRADING, Grading, TimeRange
from wavegrade.sources import files
from wavegrade.sources.database import ID_LENGTH, Database
from wavegrade.sources.filing import ROWS_PER_FILE
from wavegrade.sources.store import READERS_GRACE, Layout, SignalStore
from wavegrade.sources.text_files import PARSERS
from wavegrade.streaming import activity, closed_windows, grading
from wavegrade.streaming import intake as stream_intake
from wavegrade.streaming.runner import read_stream

PASSWORD_ENV_VAR = "WAVEGRADE_DATABASE_PASSWORD"
# Exit statuses; the second is the conventional one for "try again later".
BAD_DATA, STORE_BUSY = 1, 75

# Each streaming job with the schema of the files that it reads.
STREAMS = {
    "ingest": (stream_intake.ingest, schemas.DELIVERY_SCHEMA),
    "ingest-distinct": (stream_intake.ingest_distinct, schemas.DELIVERY_SCHEMA),
    "metrics": (grading.live_metrics, schemas.SAMPLES_SCHEMA),
    "closed-windows": (closed_windows.start, schemas.SAMPLES_SCHEMA),
    "anomalies": (grading.live_anomalies, schemas.SAMPLES_SCHEMA),
    "alerts": (grading.live_alerts, schemas.SAMPLES_SCHEMA),
    "punctual-metrics": (grading.punctual_metrics, schemas.DELIVERY_SCHEMA),
    "sessions": (activity.live_sessions, schemas.SAMPLES_SCHEMA),
    "status": (activity.live_status, schemas.DELIVERY_SCHEMA),
}

QUERIES = {
    name: query
    for module in (dashboards, grades, jobs, learning, samples, signals, steps)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

Arguments = argparse.Namespace


def _open_store(
    spark: SparkSession, args: Arguments, layout: Layout | None = None
) -> SignalStore:
    return SignalStore(
        spark, args.store, args.database, layout, timedelta(seconds=args.wait)
    ).create()


def _build_grading(args: Arguments) -> Grading:
    max_code = None if args.own_rails else DEFAULT_GRADING.max_code
    return Grading(
        args.window_ms * MILLISECOND, args.min_snr_db, args.min_peak_to_peak, max_code
    )


def _build_layout(args: Arguments) -> Layout | None:
    if args.live_series is not None:
        return Layout.live(args.live_series)
    named = {
        name: value
        for name in ("updatable", "hours", "buckets")
        if (value := getattr(args, name)) is not None
    }
    return Layout(**named) if named else None


def _build_run_settings(args: Arguments) -> dict:
    run_id = args.id or intake.new_delivery_id()
    print(f"run {run_id}")
    retrying = {
        "retries": args.retries,
        "retry_delay": timedelta(seconds=args.retry_delay),
    }
    return {
        "run_id": run_id,
        "grading": _build_grading(args),
        "latest": args.latest,
        **retrying,
    }


def _load_series(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        spark.read.parquet(args.register)
        if args.register
        else synthesis.bench_rig(spark)
    )


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def create(spark: SparkSession, args: Arguments) -> None:
    """Create the store's tables where they are absent, and list what exists."""
    store = _open_store(spark, args, _build_layout(args))
    (store.listing() if args.database else store.row_counts()).show(100, truncate=False)


def generate(spark: SparkSession, args: Arguments) -> None:
    """Append one labelled second of test samples per channel."""
    row_count = intake.append_generated_samples(
        _open_store(spark, args),
        _load_series(spark, args),
        args.start,
        args.seed,
        args.id,
    )
    print(f"appended {row_count} samples from {args.start} with seed {args.seed}")


def append(spark: SparkSession, args: Arguments) -> None:
    """Append a delivery's valid rows to the sample table, and quarantine the rest."""
    store = _open_store(spark, args)
    if args.format == "parquet":
        print(
            intake.take_in(store, spark.read.parquet(args.source), args.id, args.strict)
        )
    else:
        print(
            intake.load_files(
                store, args.source, args.format, args.id, args.strict
            ).counts
        )


def check(spark: SparkSession, args: Arguments) -> None:
    """Fail unless a table holds a minimum of rows."""
    rows = SignalStore(spark, args.store).main_tables[args.table].read()
    print(
        f"{args.table} has {gates.require_min_rows(args.table, rows, args.min_rows)} rows"
    )


def process(spark: SparkSession, args: Arguments) -> None:
    """Grade the stored samples, or only the newest, and replace both result tables, or only a range of them."""
    store = _open_store(spark, args)
    during = TimeRange(args.since, args.until)
    if during != ALL_TIME:
        if args.only_new:
            raise SystemExit("--only-new cannot be combined with a range")
        print(
            updates.process_range(
                store, during, latest=args.latest, grading=_build_grading(args)
            )
        )
    elif args.only_new:
        print(updates.process_incremental(store, _build_grading(args)))
    else:
        print(
            publishing.process_samples(
                store, latest=args.latest, grading=_build_grading(args)
            )
        )


def run(spark: SparkSession, args: Arguments) -> None:
    """Append a delivery or a test batch, check, grade, publish and check again; the same --id resumes."""
    job = Run(
        _open_store(spark, args), only_new=args.only_new, **_build_run_settings(args)
    )
    if args.delivery:
        print(job.of_delivery(spark.read.parquet(args.delivery)))
    else:
        print(job.of_generated_batch(_load_series(spark, args), args.start, args.seed))


def merge(spark: SparkSession, args: Arguments) -> None:
    """Append a delivery and update the results of just the windows that it touches."""
    delivery = spark.read.parquet(args.source)
    _write_or_show(
        updates.merge_late_samples(
            _open_store(spark, args), delivery, args.id, grading=_build_grading(args)
        ),
        args,
    )


def correct(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery into the sample table, its rows replacing stored ones of the same key, and regrade."""
    delivery = spark.read.parquet(args.source)
    _write_or_show(
        updates.apply_corrections(
            _open_store(spark, args), delivery, args.id, grading=_build_grading(args)
        ),
        args,
    )


def reconcile(spark: SparkSession, args: Arguments) -> None:
    """List the windows whose published results do not match the stored samples, and repair them."""
    job = audits.audit if args.dry_run else audits.reconcile
    _write_or_show(job(_open_store(spark, args), _build_grading(args)), args)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files that deliveries leave in the sample table into few ordered ones."""
    print(
        f"compacted {len(_open_store(spark, args).samples.compact(args.rows_per_file))} folders"
    )


def relayout(spark: SparkSession, args: Arguments) -> None:
    """Move the store to another layout, keeping every row, result and completed delivery."""
    print(
        f"filed anew: {change_layout(_open_store(spark, args), _build_layout(args) or Layout(), args.rows_per_file)}"
    )


def expire(spark: SparkSession, args: Arguments) -> None:
    """Take the samples before a cutoff out of the store, after making sure of their results, which then stay."""
    expiry = retention.expire_samples(
        _open_store(spark, args), args.cutoff, grading=_build_grading(args)
    )
    print(
        f"expired {expiry.expired_rows} samples; the command unused lists {len(expiry.to_remove)} of their folders"
    )


def unused(spark: SparkSession, args: Arguments) -> None:
    """List, one on each line, the store's folders and files that nothing reads any more and that may be removed."""
    for location in SignalStore(spark, args.store).versions.unused(
        timedelta(minutes=args.grace)
    ):
        print(location)


def deliveries(spark: SparkSession, args: Arguments) -> None:
    """Show, per delivery and device, the rows written and how many are still stored, corrected or expired."""
    _write_or_show(ledger.build_delivery_report(SignalStore(spark, args.store)), args)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Regrade a range of days and replace only their results."""
    print(
        updates.backfill(
            _open_store(spark, args), args.first_day, args.end_day, _build_grading(args)
        )
    )


def panel(spark: SparkSession, args: Arguments) -> None:
    """Compute a dashboard panel or the low-quality alert from the store."""
    store = SignalStore(spark, args.store).snapshot()
    during = TimeRange(args.since, args.until)
    metrics = store.metrics.read_between(during)
    panels = {
        "snr": lambda: monitoring.build_snr_panel(metrics),
        "rms": lambda: monitoring.build_rms_panel(store.samples.read_between(during)),
        "noise": lambda: monitoring.build_noise_panel(metrics),
        "anomalies": lambda: monitoring.build_anomaly_panel(metrics),
        "alert": lambda: monitoring.evaluate_low_snr_alert(
            metrics, args.min_snr_db
        ).breaches,
    }
    _write_or_show(panels[args.name](), args)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep tables current from the Parquet files that appear in a folder."""
    job, schema = STREAMS[args.job]
    every = None if args.every is None else timedelta(seconds=args.every)
    store = _open_store(
        spark,
        args,
        None if files.exists(spark, args.store) else Layout.live(args.live_series),
    )
    job(
        read_stream(spark, args.source, schema, args.files_per_batch), store, every
    ).awaitTermination()


def database(spark: SparkSession, args: Arguments) -> None:
    """In an SQL database: create, append, check, grade, publish and check again; the same --id resumes."""
    options = dict(option.split("=", 1) for option in args.option)
    if PASSWORD_ENV_VAR in os.environ:
        options["password"] = os.environ[PASSWORD_ENV_VAR]
    target = Database(
        spark, args.url, options, args.connections, args.text_length, args.id_length
    )
    job = DatabaseRun(target, **_build_run_settings(args))
    if args.delivery:
        print(job.of_delivery(spark.read.parquet(args.delivery)))
    elif args.generate:
        print(job.of_generated_batch(_load_series(spark, args), args.seed, args.start))
    else:
        print(job.of_stored_samples())


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.folder), args)


def _location_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="the store's folder")


def _store_options(parser: argparse.ArgumentParser) -> None:
    _location_option(parser)
    parser.add_argument(
        "--database",
        help="also keep the tables in the catalog, in a database of this name",
    )
    parser.add_argument(
        "--wait",
        type=float,
        default=0,
        metavar="SECONDS",
        help="how long to wait for another writer",
    )


def _id_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--id", help="names this piece of work, so that repeating it does not double it"
    )


def _run_options(parser: argparse.ArgumentParser) -> None:
    for add_options in (_id_option, _grading_options, _batch_options):
        add_options(parser)
    parser.add_argument(
        "--retries",
        type=int,
        default=Run.retries,
        help="further attempts at a step that fails",
    )
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=Run.retry_delay.total_seconds(),
        metavar="SECONDS",
    )


def _database_input_options(parser: argparse.ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group()
    either.add_argument(
        "--delivery", help="a Parquet table whose valid rows are appended first"
    )
    either.add_argument(
        "--generate",
        action="store_true",
        help="append a test batch and, by default, grade just that",
    )


def _layout_options(parser: argparse.ArgumentParser) -> None:
    option = parser.add_argument
    option(
        "--updatable",
        action="store_true",
        default=None,
        help="file anomalies by window, for merges and backfills",
    )
    option(
        "--hours",
        type=int,
        help="how many hours a folder of samples or results holds, instead of a day",
    )
    option("--buckets", type=int, help="deal the series into so many folders")
    option(
        "--live-series",
        type=int,
        metavar="COUNT",
        help="sets those three for the streams of such a fleet",
    )


def _file_size_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)


def _grading_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--window-ms", type=int, default=DEFAULT_GRADING.window // MILLISECOND
    )
    parser.add_argument("--min-snr-db", type=float, default=DEFAULT_GRADING.min_snr_db)
    parser.add_argument(
        "--min-peak-to-peak", type=float, default=DEFAULT_GRADING.min_peak_to_peak
    )
    parser.add_argument(
        "--own-rails",
        action="store_true",
        help="take the upper rail from each sample's resolution",
    )


def _scope_options(parser: argparse.ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group()
    _latest_option(either)
    either.add_argument(
        "--only-new",
        action="store_true",
        help="grade only the windows with samples not yet graded",
    )


def _latest_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--latest",
        type=int,
        nargs="?",
        const=LATEST_BATCH_ROWS,
        metavar="ROWS",
        help=f"grade only the newest rows, {LATEST_BATCH_ROWS} unless given",
    )


def _batch_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--register",
        help="a Parquet table of device_id and channel_id; else a six-channel rig",
    )
    parser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=now(),
        help="the batch's first instant",
    )
    parser.add_argument("--seed", type=int, default=random.getrandbits(31))


def _range_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--since", type=datetime.fromisoformat, help="included")
    parser.add_argument("--until", type=datetime.fromisoformat, help="excluded")


def _output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else its first rows are shown",
    )


def build_parser() -> argparse.ArgumentParser:
    """One sub-command per function above, described by its docstring."""
    parser = argparse.ArgumentParser(
        prog="wavegrade", description="Signal-quality analytics for converter fleets."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *option_sets: Callable[[argparse.ArgumentParser], None]
    ) -> Callable:
        sub = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for add_options in option_sets:
            add_options(sub)
        return sub.add_argument

    command(create, _store_options, _layout_options)
    command(generate, _store_options, _id_option, _batch_options)

    option = command(append, _store_options, _id_option)
    option("source", help="a Parquet table, or a folder of text files")
    option("--format", choices=["parquet", *PARSERS], default="parquet")
    option(
        "--strict",
        action="store_true",
        help="fail on any invalid row, before anything is written",
    )

    option = command(check, _location_option)
    option(
        "--table",
        required=True,
        choices=[schemas.SAMPLES_TABLE, schemas.METRICS_TABLE, schemas.ANOMALIES_TABLE],
    )
    option("--min-rows", type=int, default=1)

    command(process, _store_options, _grading_options, _scope_options, _range_options)

    option = command(run, _store_options, _run_options, _scope_options)
    option(
        "--delivery", help="a Parquet table of samples; else a test batch is generated"
    )

    command(merge, _store_options, _id_option, _grading_options, _output_option)(
        "source", help="a Parquet table"
    )
    command(correct, _store_options, _id_option, _grading_options, _output_option)(
        "source", help="a Parquet table"
    )
    command(reconcile, _store_options, _grading_options, _output_option)(
        "--dry-run", action="store_true"
    )
    command(compact, _store_options, _file_size_option)
    command(relayout, _store_options, _layout_options, _file_size_option)
    command(expire, _store_options, _grading_options)(
        "cutoff", type=datetime.fromisoformat, help="the first time kept"
    )
    command(deliveries, _location_option, _output_option)

    option = command(unused, _location_option)
    option(
        "--grace",
        type=float,
        default=READERS_GRACE / MINUTE,
        metavar="MINUTES",
        help="how long a query may run",
    )

    option = command(backfill, _store_options, _grading_options)
    option("first_day", type=date.fromisoformat)
    option("end_day", type=date.fromisoformat, help="excluded")

    option = command(panel, _location_option, _range_options, _output_option)
    option("name", choices=["snr", "rms", "noise", "anomalies", "alert"])
    option("--min-snr-db", type=float, default=DEFAULT_GRADING.min_snr_db)

    option = command(stream, _store_options)
    option("job", choices=STREAMS)
    option("source", help="the folder to watch")
    option(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running; else stop once the folder is consumed",
    )
    option("--files-per-batch", type=int)
    option(
        "--live-series",
        type=int,
        default=2048,
        metavar="COUNT",
        help="the fleet that a new store is laid out for",
    )

    option = command(database, _run_options, _latest_option, _database_input_options)
    option("url", help=f"a JDBC address; the password is read from {PASSWORD_ENV_VAR}")
    option(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for the JDBC source, such as user=...",
    )
    option("--connections", type=int, default=8)
    option(
        "--id-length",
        type=int,
        default=ID_LENGTH,
        help="the longest device or channel id that new tables take",
    )
    option(
        "--text-length",
        type=int,
        help="bound their other text too, which is faster in some databases",
    )

    option = command(query, _output_option)
    option(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(sorted(QUERIES))
    )
    option("folder", help="holds the input tables as <name>.parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status tells a scheduler whether the data failed a check or the store was busy."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wavegrade").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (DataQualityError, StoreBusyError) as error:
        print(f"failed: {error}", file=sys.stderr)
        return STORE_BUSY if isinstance(error, StoreBusyError) else BAD_DATA
    return 0
