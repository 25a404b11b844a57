"""Moving a store that its fleet has outgrown to another layout."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from operator import attrgetter

from wavegrade.sources.filing import ROWS_PER_FILE
from wavegrade.sources.store import Layout, SignalStore
from wavegrade.sources.table import Table
from wavegrade.streaming import activity, closed_windows, grading

log = logging.getLogger(__name__)

_PARTITIONED_TABLE_GETTERS: tuple[Callable[[SignalStore], Table], ...] = (
    attrgetter("samples"),
    attrgetter("metrics"),
    attrgetter("anomalies"),
    grading.current_anomalies,
    grading.alert_log,
    activity.status_table,
    closed_windows.still_open,
)


def change_layout(
    store: SignalStore, layout: Layout, rows_per_file: int = ROWS_PER_FILE
) -> dict[str, int]:
    """Give ``store`` another layout, and return the rows of each table that had to be filed anew for it.

    Each of those is shuffled and written once, into as few ordered files as its new folders need. No row changes,
    and each keeps its delivery. Readers use the old folders until all tables and the layout switch together, so a
    stop changes nothing. Completed deliveries stay completed, and streams carry on from their checkpoints.
    """
    row_counts = {}
    with store.change():
        snapshot = store.snapshot()
        store.versions.amend(settings={"layout": asdict(layout)})
        for get_table in _PARTITIONED_TABLE_GETTERS:
            source, target = get_table(snapshot), get_table(store)
            if source.filing != target.filing and source.parts():
                row_counts[target.name] = target.refile(
                    source.scan().drop(*source.filing.columns),
                    source.parts(),
                    rows_per_file,
                )
        latest_windows = grading.closing_windows(store)
        if store.metrics.name in row_counts and latest_windows.parts():
            row_counts[latest_windows.name] = latest_windows.refile(
                grading.compute_latest_windows(store),
                latest_windows.parts(),
                rows_per_file,
            )
    log.info("%s now has the %s", store.location, layout)
    return row_counts
