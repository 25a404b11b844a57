"""The whole job, from a delivery to published and checked results, in steps that can be resumed."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from wavegrade import schemas
from wavegrade.functions.clock import now
from wavegrade.operators.gates import require_min_rows
from wavegrade.plans.intake import (
    IngestResult,
    append_generated_samples,
    new_delivery_id,
    take_in,
)
from wavegrade.plans.publishing import (
    PublishResult,
    read_stored_samples,
    commit_results,
    write_anomalies,
    write_metrics,
)
from wavegrade.plans.steps import Resumable, RunSummary
from wavegrade.plans.updates import process_incremental
from wavegrade.settings import DEFAULT_GRADING, Grading
from wavegrade.sources import files
from wavegrade.sources.store import SignalStore
from wavegrade.sources.table import StagedWrite
from wavegrade.sources.versions import checked_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run(Resumable):
    """One run on ``store``, whose finished steps are noted in the store under ``run_id``.

    Starting it again with the same id skips those steps. It grades all stored samples, or the ``latest`` so many,
    or with ``only_new`` does as ``catch_up``. It holds the store's lock from its first step to its last, so a second
    writer is refused before it changes anything, and readers get the earlier results until both tables are complete.
    """

    store: SignalStore
    run_id: str
    grading: Grading = DEFAULT_GRADING
    latest: int | None = None
    only_new: bool = False

    def __post_init__(self) -> None:
        if self.only_new and self.latest is not None:
            raise ValueError("a run grades either the latest samples or the new ones")

    @classmethod
    def new(cls, store: SignalStore, **options: Any) -> "Run":
        """A run with an id that no other has."""
        return cls(store, new_delivery_id(), **options)

    def of_delivery(
        self, delivery: DataFrame, detected_at: datetime | None = None
    ) -> RunSummary:
        """Take in ``delivery``, then grade the store's samples and publish the results."""
        return self._complete(
            lambda: take_in(self.store, delivery, self.run_id), detected_at
        )

    def of_generated_batch(
        self,
        series: DataFrame,
        start: datetime,
        seed: int,
        detected_at: datetime | None = None,
    ) -> RunSummary:
        """The same for a fresh batch of test samples for ``series``."""
        return self._complete(
            lambda: IngestResult(
                append_generated_samples(self.store, series, start, seed, self.run_id),
                0,
            ),
            detected_at,
        )

    def of_stored_samples(self, detected_at: datetime | None = None) -> RunSummary:
        """The same without taking anything in."""
        return self._complete(lambda: IngestResult(0, 0), detected_at)

    def read_note(self, step: str) -> dict | None:
        return files.read_note(self.store.spark, self._note(step))

    def write_note(self, step: str, note: dict) -> None:
        files.write_note(self.store.spark, self._note(step), note)

    def _note(self, step: str) -> str:
        return f"{self.store.location}/runs/{self.run_id}/{step}.json"

    def _complete(
        self, append: Callable[[], IngestResult], detected_at: datetime | None
    ) -> RunSummary:
        store = self.store
        log.info(
            "run %s on %d task slots",
            checked_name(self.run_id),
            store.spark.sparkContext.defaultParallelism,
        )
        with store.lock():
            store.create()
            started = datetime.fromisoformat(
                self.step("start", (detected_at or now()).isoformat)
            )
            intake = self.step("append", append)
            # One row decides either gate, so no table is counted.
            self.step(
                "check_samples",
                lambda: require_min_rows(
                    schemas.SAMPLES_TABLE, store.samples.read().limit(1)
                ),
            )
            published = (
                note["result"]
                if (note := self.read_note("publish"))
                else self._publish(started)
            )
            self.step(
                "check_metrics",
                lambda: require_min_rows(
                    schemas.METRICS_TABLE, store.metrics.read().limit(1)
                ),
            )
        return RunSummary(*intake, *published)

    def _publish(self, detected_at: datetime) -> PublishResult:
        """A table that an earlier attempt finished writing is used, unless someone has changed the store since."""
        store = self.store
        version = self.store.versions.current().number
        if self.only_new:
            return self.step(
                "publish", lambda: process_incremental(store, self.grading, detected_at)
            )
        if self._recorded():
            return self.step("publish", self._switched_before)

        def grade() -> StagedWrite:
            return write_metrics(
                store,
                read_stored_samples(store, self.latest),
                self.grading,
                self.latest,
            )

        def explain() -> StagedWrite:
            return write_anomalies(
                store, store.metrics.scan_parts(metrics.new), detected_at
            )

        def switch() -> PublishResult:
            with store.versions.change(based_on=version):
                published = commit_results(
                    store,
                    metrics,
                    anomalies,
                    self.grading if self.latest is None else None,
                )
                store.versions.amend(
                    completed={
                        self._work(name): rows
                        for name, rows in published._asdict().items()
                    }
                )
            return published

        metrics = StagedWrite(*self.step("write_metrics", grade, version))
        anomalies = StagedWrite(*self.step("write_anomalies", explain, version))
        return self.step(
            "publish", lambda: self._switched_before() if self._recorded() else switch()
        )

    def _work(self, name: str) -> str:
        return f"runs/{self.run_id}/{name}"

    def _recorded(self) -> PublishResult | None:
        """What this run has published. The switch itself records that, so no later attempt undoes another run."""
        counts = [
            self.store.versions.completed_rows(self._work(name))
            for name in PublishResult._fields
        ]
        return None if None in counts else PublishResult(*counts)

    def _switched_before(self) -> PublishResult:
        """The attempt that switched may have stopped before the catalog followed, which an empty change makes it do."""
        with self.store.change():
            return self._recorded()
