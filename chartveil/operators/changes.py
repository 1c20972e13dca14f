"""Apply a change data capture (CDC) feed of inserts, updates and deletes that may arrive late or duplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.sources.store import DELETED


def get_latest_changes(
    changes: DataFrame, key: str = "patient_id", value_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the ``value_columns`` and ``deleted`` flag of the latest change for each key.

    Changes are ordered by ``changed_at``, then ``change_id``, so arrival order and duplicates do not matter.
    Using an aggregate reduces hot keys before the shuffle and also works on streaming DataFrames.
    """
    payload = F.struct(
        (F.col("change_type") == "delete").alias(DELETED), *value_columns
    )
    latest = F.max_by(payload, F.struct("changed_at", "change_id"))
    return changes.groupBy(key).agg(latest.alias("latest")).select(key, "latest.*")


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, key: str = "patient_id"
) -> DataFrame:
    """Merge ``changes`` into ``snapshot``, which must predate them all. An update after a delete restores the row."""
    latest_changes = get_latest_changes(
        changes, key, [name for name in snapshot.columns if name != key]
    )
    unchanged = snapshot.join(latest_changes, key, "left_anti")
    return unchanged.unionByName(
        latest_changes.where(~F.col(DELETED)).drop(DELETED)
    ).select(*snapshot.columns)
