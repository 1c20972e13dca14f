"""Load the raw zone from landed CSV lines, typed tables and the patient register's change feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.jobs.together import map_concurrently
from chartveil.operators.changes import get_latest_changes
from chartveil.operators.constraints import (
    enforce_foreign_key,
    enforce_primary_key,
    unknown_parent_reason,
)
from chartveil.operators.landing import get_distinct_data_lines, parse_typed_lines
from chartveil.operators.numbering import assign_serial
from chartveil.operators.skew import lookup
from chartveil.schemas import CHILD_TABLES, PATIENTS, RAW_TABLES, TableSpec
from chartveil.sources.inbox import read_landing_files
from chartveil.sources.scratch import materialize
from chartveil.sources.store import DELETED
from chartveil.sources.tables import union_all
from chartveil.sources.zones import Warehouse


def ingest_new_files(warehouse: Warehouse, paths: Mapping[TableSpec, str]) -> DataFrame:
    """Append the CSV files at each table's path to the landing table, and return all landed lines.

    Files are identified by path and ingested only once. Line IDs continue from the current maximum.
    """
    landing_table = warehouse.landed_lines()
    existing_lines = landing_table.read()
    max_line_id = existing_lines.agg(F.max("line_id")).first()[0] or 0
    lines = read_landing_files(warehouse.spark, paths, max_line_id + 1)
    ingested_files = existing_lines.select(
        "file_name", F.lit(True).alias("known")
    ).distinct()
    landing_table.append(
        lookup(lines, ingested_files, "file_name", spread_by="line_id").where(
            "known IS NULL"
        )
    )
    return landing_table.read()


def load_landed_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load all three tables, patients first, so that file arrival order does not matter."""
    load_table(warehouse, PATIENTS, lines)
    map_concurrently(
        warehouse.spark, lambda table: load_table(warehouse, table, lines), CHILD_TABLES
    )


def load_table(warehouse: Warehouse, table: TableSpec, lines: DataFrame) -> None:
    """Append the landed lines for ``table`` that pass type and key validation, and quarantine the rest.

    Serial keys continue without gaps from the stored maximum, in ``line_id`` order. Each row is stored with its
    ``line_id``, which makes reruns and restarts idempotent. Rejections are permanent, except for an unknown
    patient: such a line is loaded and removed from quarantine when it is retried after the patient has loaded.
    """
    target = warehouse.raw_table(table)
    quarantine = warehouse.quarantine(table)
    existing = target.read()
    quarantined = quarantine.read()
    permanent_rejects = quarantined.where(
        F.col("reason") != unknown_parent_reason(PATIENTS.key)
    )
    processed_ids = union_all(
        df.select("line_id")
        for df in (existing, warehouse.applied_changes().read(), permanent_rejects)
    )
    incoming = get_distinct_data_lines(lines.where(F.col("target_table") == table.name))
    parsed = materialize(
        parse_typed_lines(incoming.join(processed_ids, "line_id", "left_anti"), table)
    )
    if table.serial is None:
        validated = enforce_primary_key(parsed, table.key, existing)
    else:
        validated = enforce_foreign_key(
            parsed, PATIENTS.key, warehouse.raw_rows(PATIENTS)
        )

    outcomes = validated.join(
        quarantined.selectExpr("line_id", "true AS was_held"), "line_id", "left"
    )
    quarantine.merge(
        outcomes.where("reason IS NOT NULL OR was_held").withColumn(
            DELETED, F.isnull("reason")
        )
    )

    accepted = validated.where("reason IS NULL").select("line_id", *table.field_names)
    if table.serial is not None:
        max_serial = (
            existing.agg(F.max(table.serial)).first()[0] if target.commits() else None
        )
        accepted = assign_serial(
            accepted, ["line_id"], table.serial, start=(max_serial or 0) + 1
        )
    target.append(accepted)
    warehouse.raw.expose(table.name, target, table.columns)


def summarize_load(warehouse: Warehouse) -> DataFrame:
    """Count landed lines by table and ``outcome``, which is either ``loaded`` or the rejection reason."""
    loaded = (
        warehouse.raw_table(table)
        .read()
        .where("line_id IS NOT NULL")
        .select(F.lit(table.name).alias("target_table"))
        for table in RAW_TABLES
    )
    rejected = (
        warehouse.quarantine(table).read().select("target_table", "reason")
        for table in RAW_TABLES
    )
    outcome = F.coalesce("reason", F.lit("loaded")).alias("outcome")
    return (
        union_all([*loaded, *rejected])
        .groupBy("target_table", outcome)
        .agg(F.count("*").alias("line_count"))
    )


def overwrite_raw_table(
    warehouse: Warehouse, table: TableSpec, rows: DataFrame
) -> None:
    """Overwrite a raw table with ``rows``, which must already have the table's types and keys."""
    target = warehouse.raw_table(table)
    target.replace(rows.withColumn("line_id", F.lit(None)))
    warehouse.raw.expose(table.name, target, table.columns)


def merge_patient_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge a batch from the register's change feed into the raw patients table in a single commit.

    The latest applied change is recorded per patient, so older changes that arrive late are ignored. The
    ``line_id`` of a replaced row is also recorded, so rerunning its load cannot restore a deleted patient.
    Returns the merged rows, one per patient, with a ``deleted`` flag.
    """
    target = warehouse.raw_table(PATIENTS)
    applied_changes = warehouse.applied_changes()
    version = "struct(changed_at, change_id)"
    applied_versions = applied_changes.read().selectExpr(
        "patient_id", f"{version} AS applied", "line_id AS first_line_id"
    )
    latest = get_latest_changes(
        changes, PATIENTS.key, [*PATIENTS.field_names[1:], "changed_at", "change_id"]
    )
    updates = latest.join(applied_versions, PATIENTS.key, "left").where(
        f"applied IS NULL OR {version} >= applied"
    )
    loaded_line_ids = (
        target.read().where("line_id IS NOT NULL").select(PATIENTS.key, "line_id")
    )
    change_state = updates.drop(DELETED).join(loaded_line_ids, PATIENTS.key, "left")
    applied_changes.merge(
        change_state.withColumn("line_id", F.coalesce("line_id", "first_line_id"))
    )
    target.merge(updates.withColumn("line_id", F.lit(None)))
    warehouse.raw.expose(PATIENTS.name, target, PATIENTS.columns)
    return updates.select(*PATIENTS.columns, DELETED)
