"""Audit tokens for join integrity, hash collisions and vulnerability to brute-force attacks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions.patterns import matches
from chartveil.functions.text import normalize_text, case_by_key
from chartveil.functions.tokens import token_short
from chartveil.operators.constraints import flag_has_parent
from chartveil.sources.tables import union_all

# The published formats of policy identifiers: MEM100000 to MEM999999 and GRP1000 to GRP9999.
POLICY_ID_FORMATS = {
    "member_id": "MEM[1-9][0-9]{5}",
    "group_number": "GRP[1-9][0-9]{3}",
}


def union_identifier_values(column_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named single-column DataFrames into rows of ``id_column`` and the normalized, non-null ``value``."""
    return union_all(
        df.toDF("value")
        .where("value IS NOT NULL")
        .select(
            F.lit(name).alias("id_column"),
            normalize_text(F.col("value")).alias("value"),
        )
        for name, df in column_dfs.items()
    )


def find_short_token_collisions(identifiers: DataFrame) -> DataFrame:
    """Find short tokens shared by distinct values of one column, given the output of ``union_identifier_values``."""
    return (
        identifiers.groupBy("id_column", "value")
        .count()
        .groupBy("id_column", token_short(F.col("value")).alias("short_token"))
        .agg(F.count("*").alias("value_count"), F.sum("count").alias("row_count"))
        .where("value_count > 1")
    )


def guessable_tokens(
    df: DataFrame, by: str, formats: Mapping[str, str] = POLICY_ID_FORMATS
) -> DataFrame:
    """Count the unsalted tokens that an attacker could reverse by hashing every identifier of a known format.

    This brute-force attack recovers a token if and only if its identifier matches the format. The audit has
    the raw identifiers, so it matches them directly instead of building a hash dictionary.
    """
    value_counts = (
        df.unpivot(by, list(formats), "id_column", "value")
        .where("value IS NOT NULL")
        .groupBy(by, "id_column", normalize_text(F.col("value")).alias("value"))
        .count()
    )
    is_guessable = case_by_key(
        F.col("id_column"),
        {name: matches(F.col("value"), pattern) for name, pattern in formats.items()},
    )
    return (
        value_counts.withColumn("guessable", is_guessable)
        .groupBy(by, "id_column")
        .agg(
            F.count("*").alias("token_count"),
            F.count_if("guessable").alias("guessable_tokens"),
            F.sum(F.expr("if(guessable, count, 0)")).alias("guessable_rows"),
        )
        .withColumn("guessable_share", F.expr("guessable_tokens / token_count"))
    )


def check_join_integrity(
    child_df: DataFrame,
    patients: DataFrame,
    masked_child_df: DataFrame,
    masked_patients: DataFrame,
    row_id: str,
    row_token: str,
) -> DataFrame:
    """Reconcile a masked child relation with its raw table and return a single summary row.

    ``intact`` is true if no row was dropped or duplicated and the token join returns exactly the rows that
    reference a known patient. The raw and masked counts are computed independently.
    """
    raw_counts = flag_has_parent(child_df, patients, "patient_id", row_id).selectExpr(
        "count(*) AS raw_rows",
        "count_if(patient_id IS NULL) AS raw_null_keys",
        "count_if(patient_id IS NOT NULL AND NOT has_parent) AS raw_orphans",
    )
    masked_counts = masked_child_df.agg(
        F.count("*").alias("masked_rows"),
        F.count_distinct(row_token).alias("distinct_row_tokens"),
    )
    join_sides = [
        masked_child_df.selectExpr("patient_token", "true AS is_child"),
        masked_patients.selectExpr("patient_token", "false AS is_child"),
    ]
    join_counts = (
        union_all(join_sides)
        .groupBy("patient_token")
        .agg(
            F.expr("count_if(is_child AND patient_token IS NOT NULL) AS rows"),
            F.expr("count_if(NOT is_child) AS patients"),
        )
        .selectExpr(
            "sum(rows * patients) AS joined_rows",
            "sum(if(rows = 0, patients, 0)) AS patients_without_rows",
        )
    )
    all_counts = union_all([raw_counts, masked_counts, join_counts])
    intact_expr = """
        raw_rows = masked_rows AND raw_rows = distinct_row_tokens
        AND raw_rows = joined_rows + raw_null_keys + raw_orphans
    """
    summary = all_counts.agg(
        *(F.zeroifnull(F.max(name)).alias(name) for name in all_counts.columns)
    )
    return summary.withColumn("intact", F.expr(intact_expr))
