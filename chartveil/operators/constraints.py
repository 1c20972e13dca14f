"""Primary and foreign key checks. Spark does not enforce these constraints, so these operators find violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.operators.skew import lookup


def flag_has_parent(
    child_df: DataFrame, parent_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Add a ``has_parent`` flag to ``child_df``. Only the key of ``parent_df`` is read, and it must be unique."""
    parent_keys = parent_df.select(key, F.lit(True).alias("has_parent"))
    return lookup(child_df, parent_keys, key, spread_by=row_id).fillna(
        False, "has_parent"
    )


def primary_key_violations(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return one row per ``repeated`` key and one for all ``missing`` keys, with ``row_count`` and ``first_row``."""
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("row_count"), F.min(row_id).alias("first_row")
    )
    violation = F.when(F.isnull(key), "missing").when(
        F.col("row_count") > 1, "repeated"
    )
    return key_counts.select(
        key, violation.alias("problem"), "row_count", "first_row"
    ).where("problem IS NOT NULL")


def foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Return the child rows whose key has no match in ``parent_df``. Null keys are not violations."""
    non_null_df = child_df.where(F.isnotnull(key))
    return (
        flag_has_parent(non_null_df, parent_df, key, row_id)
        .where("NOT has_parent")
        .select(*child_df.columns)
    )


def enforce_primary_key(
    lines: DataFrame, key: str, existing_df: DataFrame
) -> DataFrame:
    """Set a rejection ``reason`` on valid lines whose key is null, in ``existing_df`` or on an earlier valid line.

    The first line for each key is found with an aggregate and joined back on ``line_id``, so a heavily
    duplicated key does not skew a single task.
    """
    valid = lines.where(F.isnull("reason") & F.isnotnull(key))
    first_lines = (
        valid.groupBy(key)
        .agg(F.min("line_id").alias("line_id"))
        .join(existing_df.select(key), key, "left_anti")
    )
    flagged = lines.join(
        first_lines.select("line_id", F.lit(True).alias("_first")), "line_id", "left"
    )
    violation = F.when(F.isnull(key), f"{key}: missing").when(
        F.isnull("_first"), f"{key}: repeated"
    )
    return flagged.withColumn("reason", F.coalesce("reason", violation)).drop("_first")


def enforce_foreign_key(lines: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on valid lines whose non-null key has no match in ``parent_df``."""
    flagged = flag_has_parent(lines, parent_df, key, "line_id")
    violation = F.when(
        F.isnotnull(key) & ~F.col("has_parent"), unknown_parent_reason(key)
    )
    return flagged.withColumn("reason", F.coalesce("reason", violation)).drop(
        "has_parent"
    )


def unknown_parent_reason(key: str) -> str:
    """Return the rejection reason set by ``enforce_foreign_key``."""
    return f"{key}: unknown"
