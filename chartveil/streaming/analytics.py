"""Streaming writes to the analytics zone. Both the output and the streaming state hold only masked columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chartveil.jobs.publishing import masked_table
from chartveil.operators.changes import get_latest_changes
from chartveil.operators.policies import PolicyEntry, apply_policy
from chartveil.operators.skew import is_small, narrowed
from chartveil.operators.views import MASKED_PATIENTS, MASKED_RECORDS
from chartveil.sources.zones import Warehouse
from chartveil.streaming.sinks import build_foreach_batch_writer


def append_masked_records(
    records: DataFrame, patients: Callable[[], DataFrame], warehouse: Warehouse
) -> DataStreamWriter:
    """Append incoming admission records to the masked records table.

    ``patients`` reads the patient table. It is called for every micro-batch to pick up newly added patients.
    A large patient table is filtered to the batch's patient IDs before the join, so it is scanned but not shuffled.
    """
    table = masked_table(warehouse, MASKED_RECORDS)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        patients_df = patients()
        if not is_small(patients_df):
            patients_df = narrowed(batch_df.select("patient_id"))(patients_df)
        table.append(MASKED_RECORDS.over(batch_df, patients_df), label)
        warehouse.analytics.expose(MASKED_RECORDS.name, table)

    return build_foreach_batch_writer(
        records,
        f"{warehouse.root}/checkpoints/{MASKED_RECORDS.name}",
        write_batch,
        table,
    )


def maintain_masked_patients(
    changes: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Apply a stream of patient change events to the masked patients table as upserts and deletes.

    The state holds the latest change for each changed patient, including deletes. An older change that
    arrives late is ignored, so it cannot overwrite newer values or restore a deleted patient.
    """
    table = masked_table(warehouse, MASKED_PATIENTS)
    cdc_policy = [
        PolicyEntry(name) for name in ("change_id", "change_type", "changed_at")
    ]
    masked_df = apply_policy(changes, [*MASKED_PATIENTS.policy, *cdc_policy])
    key_column, *value_columns = table.schema.names

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(batch_df, label)
        warehouse.analytics.expose(MASKED_PATIENTS.name, table)

    checkpoint_dir = f"{warehouse.root}/checkpoints/{MASKED_PATIENTS.name}"
    return build_foreach_batch_writer(
        get_latest_changes(masked_df, key_column, value_columns),
        checkpoint_dir,
        write_batch,
        table,
    ).outputMode("update")
