"""Ingest samples into the store.

Every job is idempotent per delivery id, which the store commits atomically with the rows. Resending a completed
delivery skips the write and returns the original counts, even if its rows have since been corrected, compacted or
expired. With a different id, or none, the rows are appended again.
"""

import logging
import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from wavegrade.functions.validity import is_valid_sample
from wavegrade.operators.synthesis import generate_samples
from wavegrade.operators.validation import (
    filter_rejected_rows,
    require_valid,
    filter_valid_rows,
)
from wavegrade.session import materialize
from wavegrade.settings import ALL_TIME
from wavegrade.sources.store import SignalStore
from wavegrade.sources.text_files import read_sample_files

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """Accepted and rejected row counts for a delivery."""

    accepted: int
    refused: int


class FileLoadResult(NamedTuple):
    """Row counts for a text file load, and the accepted rows with their ``file_name``."""

    counts: IngestResult
    accepted: DataFrame


def new_delivery_id() -> str:
    """Generate a unique delivery id."""
    return uuid.uuid4().hex


def quarantine_expired_samples(
    store: SignalStore, samples: DataFrame, delivery_id: str
) -> DataFrame:
    """Quarantine samples outside the retention period in ``too_old`` and return the rest."""
    if store.retained == ALL_TIME:
        return samples
    is_expired = store.retained.contains("event_time").eqNullSafe(False)
    row_count = store.too_old.append(
        samples.filter(is_expired).hint("rebalance"), delivery_id
    )
    log.info("set %d rows of delivery %s aside as too old", row_count, delivery_id)
    return samples.filter(~is_expired)


def append_samples(
    store: SignalStore, samples: DataFrame, delivery_id: str | None = None
) -> int:
    """Append rows already in the sample schema as is, quarantining expired ones. Return the appended row count."""
    delivery_id = delivery_id or new_delivery_id()
    with store.change():
        table = store.samples
        if table.has_completed(delivery_id):
            log.info("delivery %s was completed before", delivery_id)
        else:
            samples = quarantine_expired_samples(store, samples, delivery_id)
        row_count = table.append(samples, delivery_id)
    log.info(
        "delivery %s added %d samples to %s", delivery_id, row_count, table.location
    )
    return row_count


def quarantine(store: SignalStore, delivery: DataFrame, delivery_id: str) -> int:
    """Quarantine invalid rows with their rejection reasons, rebalancing to avoid small files. Return the row count."""
    row_count = store.quarantine.append(
        filter_rejected_rows(delivery).hint("rebalance"), delivery_id
    )
    log.info("quarantined %d rows of delivery %s", row_count, delivery_id)
    return row_count


def take_in(
    store: SignalStore,
    delivery: DataFrame,
    delivery_id: str | None = None,
    strict: bool = False,
) -> IngestResult:
    """Append the delivery's valid rows, including duplicates, and quarantine the rest with their rejection reasons.

    With ``strict``, any invalid value fails the job before anything is written.
    """
    delivery_id = delivery_id or new_delivery_id()
    with store.change():
        if strict:
            require_valid(delivery)
        rejected_count = quarantine(store, delivery, delivery_id)
        return IngestResult(
            append_samples(store, filter_valid_rows(delivery), delivery_id),
            rejected_count,
        )


def load_files(
    store: SignalStore,
    source_dir: str,
    extension: str,
    delivery_id: str | None = None,
    strict: bool = False,
) -> FileLoadResult:
    """Append the valid lines of the ``csv`` or ``jsonl`` files in ``source_dir`` and quarantine the rest.

    Each line is parsed once for both tables. With ``strict``, any invalid line fails the job before it writes.
    """
    delivery_id = delivery_id or new_delivery_id()
    lines = materialize(read_sample_files(store.spark, source_dir, extension))
    if strict:
        require_valid(lines)
    accepted = lines.filter(is_valid_sample()).drop("line")
    with store.change():
        rejected_count = store.refused_lines.append(
            lines.filter(~is_valid_sample()).hint("rebalance"), delivery_id
        )
        log.info("refused %d lines in %s", rejected_count, source_dir)
        return FileLoadResult(
            IngestResult(append_samples(store, accepted, delivery_id), rejected_count),
            accepted,
        )


def append_generated_samples(
    store: SignalStore,
    series: DataFrame,
    start: datetime,
    seed: int,
    delivery_id: str | None = None,
) -> int:
    """Append one second of labelled synthetic samples for every series. Return the row count."""
    return append_samples(store, generate_samples(series, start, seed), delivery_id)
