"""Score and grade a dataset's PHI exposure from its findings. The score is a heuristic, not a legal assessment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.functions.text import contains_any, case_when, case_by_key
from chartveil.operators.detection import has_category
from chartveil.rules import AUDIT, CITY_WORDS, FULL, GENERALIZE, HIGH, MEDIUM

MAX_SCORE = 100

# Points deducted per flagged column before masking, by confidence level.
HIGH_POINTS = 10
MEDIUM_POINTS = 5

# Residual deductions in Generalize mode, per column category and for a city column that stays readable.
GENERALIZED_POINTS = {"Name": 4, "SSN": 3, "Date": 2, "ZIP": 2}
CITY_POINTS = 3

# Minimum score for each grade.
GRADE_THRESHOLDS = {"A": 90, "B": 75, "C": 60, "D": 40, "F": 0}
UNSHAREABLE_GRADES = ("D", "F")

SEVERITIES = {"A": "success", "B": "info", "C": "warning", "D": "warning", "F": "error"}
VERDICTS = {
    "A": "Little or nothing in this dataset looks sensitive.",
    "B": "Have the flagged columns looked over before sharing.",
    "C": "Masking is advised before this dataset is shared.",
    "D": "As it stands, this dataset is unsuitable to share.",
    "F": "Do not share this dataset until it has been masked.",
}


def grade(score: Column) -> Column:
    """Map a score from 0 to 100 to a letter grade. A null score returns null."""
    return case_when(
        (score >= min_score, letter) for letter, min_score in GRADE_THRESHOLDS.items()
    )


def score_from_deductions(deductions: Column) -> Column:
    return (
        F.when(deductions > MAX_SCORE, 0).otherwise(MAX_SCORE - deductions).cast("int")
    )


def column_points() -> Column:
    """Return the points deducted from a dataset's score for one finding."""
    return case_by_key(
        F.col("confidence"), {HIGH: HIGH_POINTS, MEDIUM: MEDIUM_POINTS}
    ).otherwise(0)


def score_datasets(
    datasets: DataFrame, findings: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Add column counts, deductions and the pre-masking ``score`` and ``grade`` to ``datasets``.

    ``extra_aggs`` are computed in the same aggregation over each dataset's findings, avoiding a separate pass.
    """
    confidence = F.col("confidence")
    counts = findings.groupBy(key).agg(
        F.count_if(confidence == HIGH).cast("int").alias("high_count"),
        F.count_if(confidence == MEDIUM).cast("int").alias("medium_count"),
        *extra_aggs,
    )
    return (
        datasets.join(counts, key, "left")
        .fillna(0, ["high_count", "medium_count"])
        .withColumn("high_points", F.col("high_count") * HIGH_POINTS)
        .withColumn("medium_points", F.col("medium_count") * MEDIUM_POINTS)
        .withColumn("deductions", F.expr("high_points + medium_points"))
        .withColumn("score", score_from_deductions(F.col("deductions")))
        .withColumn("grade", grade(F.col("score")))
    )


def with_risk_status(scores: DataFrame, grade_column: str = "grade") -> DataFrame:
    """Add a ``severity`` and a sharing recommendation (``verdict``) to ``scores`` based on the grade."""
    letter_grade = F.col(grade_column)
    return scores.withColumns(
        {
            "severity": case_by_key(letter_grade, SEVERITIES),
            "verdict": case_by_key(letter_grade, VERDICTS),
        }
    )


def compare_scores(
    datasets: DataFrame, findings: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Add the pre-masking score and the residual score for each dataset's ``mask_mode`` to ``datasets``.

    The residual score is derived from the original findings; the masked data is not scanned. It is null in
    audit mode and zero for an unknown mode.
    """
    scores = score_datasets(
        datasets,
        findings,
        key,
        F.sum(_generalized_points()).alias("_generalized"),
        *extra_aggs,
    )
    deductions = case_by_key(
        F.coalesce("mask_mode", F.lit(FULL)),
        {
            FULL: F.lit(0),
            GENERALIZE: F.coalesce("_generalized", F.lit(0)),
            AUDIT: F.lit(None),
        },
    ).otherwise(MAX_SCORE)
    return (
        scores.withColumnsRenamed({"score": "score_before", "grade": "grade_before"})
        .withColumn("deductions_after", deductions.cast("int"))
        .withColumn("score_after", score_from_deductions(F.col("deductions_after")))
        .withColumns(
            {
                "grade_after": grade(F.col("score_after")),
                "improvement": F.expr("score_after - score_before"),
            }
        )
        .drop("_generalized")
    )


def _generalized_points() -> Column:
    """Sum the Generalize mode deductions over all of a column's categories, although only one selects the mask."""
    is_city = has_category("Geographic") & contains_any(
        F.lower("column_name"), CITY_WORDS
    )
    deductions = [
        (has_category(category), points)
        for category, points in GENERALIZED_POINTS.items()
    ]
    return sum(
        F.when(condition, points).otherwise(0)
        for condition, points in [*deductions, (is_city, CITY_POINTS)]
    )
