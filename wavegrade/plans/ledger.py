"""Track stored and removed row counts for every completed delivery.

Each stored sample carries its delivery id, and every operation that removes samples records the count in the same
commit. Stored and removed rows therefore always sum to the rows written, and appends need no extra accounting pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.schemas import DELIVERY_ID
from wavegrade.session import materialize
from wavegrade.sources.store import SignalStore

CORRECTED, EXPIRED = "corrected", "expired"
_LEDGER_KEY = (DELIVERY_ID, "device_id")


def record_removal(
    store: SignalStore, removed: DataFrame, copies: Column, reason: str, change_id: str
) -> int:
    """Record how many ``copies`` of each row in ``removed`` are deleted by ``change_id``. Return the total."""
    counts = materialize(
        removed.groupBy(*_LEDGER_KEY).agg(F.sum(copies).alias("removed_rows"))
    )
    audit_cols = {
        "origin_id": F.col(DELIVERY_ID),
        "reason": F.lit(reason),
        "removed_by": F.lit(change_id),
    }
    store.removals.append(counts.withColumns(audit_cols), change_id)
    return counts.agg(F.sum("removed_rows")).first()[0] or 0


def build_delivery_report(store: SignalStore) -> DataFrame:
    """Report written, stored, corrected and expired row counts per delivery and device.

    ``code_sum``, ``batch_count`` (distinct transmissions) and ``last_received_at`` cover only rows still stored.
    """
    store = store.snapshot()
    stored = store.samples.scan().select(
        *_LEDGER_KEY, F.lit(1).alias("stored"), "adc_value", "batch_id", "received_at"
    )
    removals = store.removals.read().withColumnRenamed("origin_id", DELIVERY_ID)
    entries = stored.unionByName(removals, allowMissingColumns=True)

    def sum_or_zero(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    def count_removed(reason: str) -> Column:
        return sum_or_zero(
            F.when(F.col("reason") == reason, F.col("removed_rows"))
        ).alias(f"{reason}_rows")

    return entries.groupBy(*_LEDGER_KEY).agg(
        (sum_or_zero("stored") + sum_or_zero("removed_rows")).alias("written_rows"),
        sum_or_zero("stored").alias("stored_rows"),
        count_removed(CORRECTED),
        count_removed(EXPIRED),
        sum_or_zero("adc_value").alias("code_sum"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.max("received_at").alias("last_received_at"),
    )
