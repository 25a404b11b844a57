"""A lease-based single-writer lock backed by a directory.

Each writer creates its own lock file and then lists the directory. Of two concurrent writers, at least one sees the
other, so this needs no atomic operation and also works on object stores. The holder renews its lease by rewriting
its file. A file not renewed for a full lease duration is assumed to belong to a dead process and is ignored.
"""

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from wavegrade.errors import StoreBusyError
from wavegrade.sources import files

log = logging.getLogger(__name__)

LEASE_DURATION = timedelta(minutes=2)
_RENEWALS_PER_LEASE = 4


class WriterLock:
    """A lock stored in ``lock_dir``. It is reentrant for the owning thread; any other thread is a separate writer."""

    def __init__(
        self,
        spark: SparkSession,
        lock_dir: str,
        timeout: timedelta = timedelta(0),
        lease: timedelta = LEASE_DURATION,
    ) -> None:
        self._spark = spark
        self._folder = lock_dir
        self._patience = timeout
        self._lease_seconds = lease.total_seconds()
        self._holder: int | None = None

    @contextmanager
    def held(self, timeout: timedelta | None = None) -> Iterator[None]:
        """Hold the lock for the block, or raise ``StoreBusyError`` if it cannot be acquired within the timeout."""
        if self._holder == threading.get_ident():
            yield
            return
        lock_file = self._acquire(self._patience if timeout is None else timeout)
        released = threading.Event()
        heartbeat_thread = threading.Thread(
            target=self._renew, args=(lock_file, released), daemon=True
        )
        heartbeat_thread.start()
        self._holder = threading.get_ident()
        try:
            yield
        finally:
            self._holder = None
            released.set()
            heartbeat_thread.join()
            files.remove_if_owned(self._spark, lock_file)

    def _acquire(self, timeout: timedelta) -> str:
        deadline = time.monotonic() + timeout.total_seconds()
        while True:
            name = files.generate_unique_name(
                self._folder, f"{self._spark.sparkContext.applicationId}-"
            )
            lock_file = f"{self._folder}/{name}"
            files.touch(self._spark, lock_file)
            # All timestamps come from the file system, so clock skew between writers does not matter.
            mtimes = files.get_modification_times(self._spark, self._folder)
            expiry_cutoff = mtimes.pop(name) - self._lease_seconds
            other_writers = sorted(
                writer for writer, mtime in mtimes.items() if mtime > expiry_cutoff
            )
            if not other_writers:
                return lock_file
            files.remove_if_owned(self._spark, lock_file)
            if time.monotonic() >= deadline:
                raise StoreBusyError(
                    f"another writer holds {self._folder}/{other_writers[0]}"
                )
            time.sleep(random.uniform(0.1, 1.0))

    def _renew(self, lock_file: str, released: threading.Event) -> None:
        while not released.wait(self._lease_seconds / _RENEWALS_PER_LEASE):
            try:
                files.touch(self._spark, lock_file)
            except Py4JError:
                log.warning("could not renew %s", lock_file, exc_info=True)
