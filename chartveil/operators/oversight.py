"""Privacy oversight across all uploads: risk rollups, residual exposure and drift between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartveil.functions.masks import date_to_month
from chartveil.functions.patterns import matches_any
from chartveil.functions.text import normalize_text
from chartveil.operators.actions import (
    NO_ACTION,
    PASSTHROUGH,
    apply_action,
    resolve_actions,
)
from chartveil.operators.components import connected_components, build_edges_by_key
from chartveil.operators.detection import classify_columns, count_matches
from chartveil.operators.numbering import assign_serial
from chartveil.operators.scoring import (
    UNSHAREABLE_GRADES,
    column_points,
    score_from_deductions,
    score_datasets,
)
from chartveil.operators.skew import lookup
from chartveil.operators.uploads import UPLOAD_COLUMN_KEY, Uploads
from chartveil.rules import AUDIT, DEFAULT_RULES, RuleSet
from chartveil.sources.tables import create_local_df, union_all


def summarize_detected_categories(uploads: Uploads, findings: DataFrame) -> DataFrame:
    """Count the detected columns and their values per upload and identifier category."""
    column_categories = uploads.with_value_counts(findings).withColumn(
        "category", F.explode("phi_types")
    )
    return column_categories.groupBy("upload_id", "category").agg(
        F.count("*").cast("int").alias("column_count"),
        F.sum("value_count").alias("value_count"),
    )


def build_risk_rollup(uploads: Uploads, findings: DataFrame) -> DataFrame:
    """Roll up scores by department and month, by department, and overall. ``total_level`` labels the level."""
    scores = score_datasets(uploads.with_row_counts(), findings, "upload_id")
    level = F.when(F.grouping("department") == 1, "all").when(
        F.grouping("upload_month") == 1, "department"
    )
    # A rollup of empty input has no grand total row. This placeholder forces one without affecting the aggregates.
    placeholder = create_local_df(scores.sparkSession, [(0,)], "row_count bigint")
    totals = (
        union_all(
            [
                scores.withColumn("upload_month", date_to_month(F.col("uploaded_at"))),
                placeholder,
            ]
        )
        .rollup("department", "upload_month")
        .agg(
            level.otherwise("month").alias("total_level"),
            F.count("upload_id").alias("upload_count"),
            F.sum("row_count").alias("row_count"),
            F.avg("score").alias("mean_score"),
            F.min("score").alias("worst_score"),
            F.count_if(F.col("grade").isin(*UNSHAREABLE_GRADES)).alias(
                "unshareable_count"
            ),
        )
    )
    return totals.where("upload_count > 0 OR total_level = 'all'").selectExpr(
        "total_level", "* EXCEPT (total_level)"
    )


def riskiest_uploads(
    uploads: Uploads, findings: DataFrame, per_department: int = 3
) -> DataFrame:
    """Return each department's top uploads by score deductions, breaking ties by flagged cell count."""
    exposure = (
        uploads.with_value_counts(findings.where("flagged"))
        .groupBy("upload_id")
        .agg(
            F.sum(column_points()).cast("int").alias("deductions"),
            F.sum("value_count").alias("flagged_cells"),
        )
    )
    risk_window = Window.partitionBy("department").orderBy(
        F.desc("deductions"), F.desc("flagged_cells"), "upload_id"
    )
    ranked = exposure.join(uploads.headers, "upload_id").select(
        "department",
        F.row_number().over(risk_window).alias("risk_rank"),
        "upload_id",
        "deductions",
        "flagged_cells",
    )
    return ranked.where(F.col("risk_rank") <= per_department)


def detect_findings_drift(uploads: Uploads, findings: DataFrame) -> DataFrame:
    """Find identifier columns added, removed or changed since the previous delivery of a recurring extract.

    Columns are matched by name. If a name is duplicated, its first occurrence is used.
    """
    stacked_pairs = _pair_consecutive_uploads(uploads.headers).selectExpr(
        "upload_id AS delivery",
        "previous_upload_id",
        "stack(2, previous_upload_id, upload_id) AS upload_id",
    )
    finding = F.struct(
        "column_no",
        F.array_join("phi_types", ", ").alias("types"),
        "confidence",
        "flagged",
    )
    is_current = F.expr("upload_id = delivery")
    paired = (
        findings.where("column_name IS NOT NULL")
        .join(stacked_pairs, "upload_id")
        .groupBy("delivery", "column_name", "previous_upload_id")
        .agg(
            F.min(F.when(~is_current, finding)).alias("before"),
            F.min(F.when(is_current, finding)).alias("after"),
        )
    )
    drift_sql = """
        CASE WHEN before IS NULL AND after.flagged THEN 'added'
             WHEN after IS NULL AND before.flagged THEN 'removed'
             WHEN before.types <> after.types OR before.confidence <> after.confidence THEN 'changed' END
    """
    return paired.selectExpr(
        "delivery AS upload_id",
        "column_name",
        "previous_upload_id",
        f"{drift_sql} AS drift",
        "before.types AS types_before",
        "after.types AS types_after",
        "before.confidence AS confidence_before",
        "after.confidence AS confidence_after",
    ).where("drift IS NOT NULL")


def _pair_consecutive_uploads(headers: DataFrame) -> DataFrame:
    """Pair each ``upload_id`` with the ``previous_upload_id`` for the same file name.

    ``lag`` would sort all uploads of a file name in one task. A self-join on row numbers distributes the work.
    """
    sort_keys = ["file_name", "uploaded_at", "upload_id"]
    numbered = assign_serial(headers.select(*sort_keys), sort_keys, "serial")
    previous = numbered.selectExpr(
        "file_name", "serial + 1 AS serial", "upload_id AS previous_upload_id"
    )
    return numbered.join(previous, ["serial", "file_name"]).select(
        "upload_id", "previous_upload_id"
    )


def find_residual_exposure(
    uploads: Uploads, findings: DataFrame, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Find data still exposed after masking: unmasked flagged columns, and identifiers in unflagged columns."""
    normalized = uploads.values().withColumn("value", normalize_text(F.col("value")))
    values = normalized.withColumn("shaped", matches_any(F.col("value"), rules))
    column_stats = values.groupBy(*UPLOAD_COLUMN_KEY).agg(
        F.expr(
            "struct(count(*) AS exposed_cells, min(row_no) AS first_row_no) AS every"
        ),
        F.expr(
            "struct(count_if(shaped) AS exposed_cells, min(row_no) FILTER (WHERE shaped) AS first_row_no) AS stray"
        ),
    )
    unmasked = resolve_actions(
        findings.where(~F.col("mask_mode").eqNullSafe(AUDIT))
    ).where(F.col("mask_action").isin(NO_ACTION, PASSTHROUGH))
    exposed = unmasked.join(column_stats, list(UPLOAD_COLUMN_KEY)).selectExpr(
        *UPLOAD_COLUMN_KEY,
        "column_name",
        f"if(flagged, '{PASSTHROUGH}', 'stray') AS exposure",
        "if(flagged, every, stray) AS tally",
    )
    return exposed.select(
        *UPLOAD_COLUMN_KEY, "column_name", "exposure", "tally.*"
    ).where("exposed_cells > 0")


def scan_masked_uploads(
    uploads: Uploads, findings: DataFrame, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Rescan the masked uploads using only value-based rules, and add each upload's ``measured_score``.

    Masking never fills a missing cell or empties a populated one, so sampling before masking gives the same
    result as sampling after it. Only the sampled cells are therefore masked.
    """
    actions = resolve_actions(findings).select(
        *UPLOAD_COLUMN_KEY, "mask_action", "mask_mode"
    )
    masked_value = apply_action(
        F.col("value"), F.col("mask_action"), F.col("mask_mode")
    )
    sample = uploads.sample(rules).join(actions, list(UPLOAD_COLUMN_KEY), "left")
    match_counts = count_matches(
        sample.withColumn("value", masked_value), UPLOAD_COLUMN_KEY, rules
    )
    deductions = F.sum(column_points()).over(Window.partitionBy("upload_id"))
    return (
        classify_columns(
            uploads.columns(), match_counts, UPLOAD_COLUMN_KEY, rules.values_only()
        )
        .withColumn("deductions", deductions)
        .withColumn("measured_score", score_from_deductions(F.col("deductions")))
        .drop("deductions")
    )


def find_linkable_groups(uploads: Uploads, findings: DataFrame) -> DataFrame:
    """Group uploads that can be linked, directly or transitively, through shared unsalted tokens.

    Values without a digit are treated as placeholders (e.g. "pending") and ignored.
    """
    identifiers = uploads.tokenized_identifiers(findings).where(
        F.col("identifier").rlike("[0-9]")
    )
    edges = build_edges_by_key(identifiers, "upload_id", ["identifier"])
    components = connected_components(
        uploads.headers.select("upload_id", "department"), "upload_id", edges
    )
    department_counts = components.groupBy("group_id").agg(
        F.count_distinct("department").alias("department_count")
    )
    return lookup(
        components, department_counts, "group_id", spread_by="upload_id"
    ).select("upload_id", "group_id", "group_size", "department_count")
