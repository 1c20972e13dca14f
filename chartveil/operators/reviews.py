"""Apply data steward reviews of upload columns to correct findings and evaluate the detection rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.operators.uploads import UPLOAD_COLUMN_KEY
from chartveil.rules import NO_PII_CATEGORY, HIGH, LOW


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each column's latest non-null review category as ``verdict``, breaking ties by highest review ID."""
    verdict = F.max_by("category", F.struct("reviewed_at", "review_id"))
    return (
        reviews.where("category IS NOT NULL")
        .groupBy(*UPLOAD_COLUMN_KEY)
        .agg(verdict.alias("verdict"))
    )


def build_corrected_findings(findings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return corrected findings for reviewed columns. The verdict is authoritative and replaces all categories."""
    is_phi = F.col("verdict") != NO_PII_CATEGORY
    corrections = {
        "phi_types": F.when(is_phi, F.array("verdict")).otherwise(F.array()),
        "methods": F.lit(["review"]),
        "confidence": F.when(is_phi, HIGH).otherwise(LOW),
        "flagged": is_phi,
    }
    return (
        findings.join(verdicts, list(UPLOAD_COLUMN_KEY))
        .withColumns(corrections)
        .drop("verdict")
    )


def categories_or_none_label() -> Column:
    """Return a finding's categories as review labels, using ``none`` for an unflagged column."""
    return F.when(F.col("flagged"), F.col("phi_types")).otherwise(
        F.lit([NO_PII_CATEGORY])
    )


def compute_detection_accuracy(findings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute precision and recall per category over the columns that have a verdict."""
    labeled = findings.join(verdicts, list(UPLOAD_COLUMN_KEY)).select(
        "verdict", categories_or_none_label().alias("detected")
    )
    outcomes = labeled.withColumn(
        "category", F.explode(F.array_union("detected", F.array("verdict")))
    )
    is_detected = F.expr("array_contains(detected, category)")
    is_confirmed = F.expr("category = verdict")
    counts = outcomes.groupBy("category").agg(
        F.count_if(is_detected & is_confirmed).alias("agreed"),
        F.count_if(~is_confirmed).alias("false_hits"),
        F.count_if(~is_detected).alias("misses"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(agreed, agreed + false_hits) AS precision_rate",
        "try_divide(agreed, agreed + misses) AS recall_rate",
    )
