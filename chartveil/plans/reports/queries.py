"""Queries that score the uploads and report on them. None of them returns a cell value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.jobs.deidentify import write_reports
from chartveil.operators import oversight, reports, reviews, scoring
from chartveil.operators.detection import flatten_findings, split_findings
from chartveil.operators.uploads import UPLOAD_COLUMN_KEY
from chartveil.plans.inputs import Inputs, resolve_output_dir
from chartveil.rules import MODES

_SCORE_COMPARISON_COLUMNS = (
    "score_before",
    "grade_before",
    "score_after",
    "grade_after",
    "improvement",
)


def compliance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's score and grade before masking, with its deductions and sharing risk status."""
    uploads = Inputs(spark, data_dir).uploads()
    return scoring.with_risk_status(
        scoring.score_datasets(
            uploads.headers.select("upload_id"), uploads.findings(), "upload_id"
        )
    )


def grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload count and the minimum and maximum score for each grade."""
    return (
        compliance_score(spark, data_dir)
        .groupBy("grade")
        .agg(
            F.count("*").alias("upload_count"),
            F.min("score").alias("lowest_score"),
            F.max("score").alias("highest_score"),
        )
    )


def risk_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload count and the total deductions for High and Medium columns, by severity."""
    return (
        compliance_score(spark, data_dir)
        .groupBy("severity")
        .agg(
            F.count("*").alias("upload_count"),
            *(F.sum(name).alias(name) for name in ("high_points", "medium_points")),
        )
    )


def score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload's score before masking with its residual score under its masking mode."""
    uploads = Inputs(spark, data_dir).uploads()
    return scoring.compare_scores(
        uploads.headers, uploads.findings(), "upload_id"
    ).select(
        "upload_id",
        "score_before",
        "grade_before",
        "deductions_after",
        "score_after",
        "grade_after",
        "improvement",
    )


def residual_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each upload's residual score under every masking mode, to help choose a mode."""
    uploads = Inputs(spark, data_dir).uploads()
    upload_modes = uploads.headers.select(
        "upload_id", F.explode(F.lit(list(MODES))).alias("mask_mode")
    )
    scores = scoring.compare_scores(upload_modes, uploads.findings(), "upload_id")
    return scores.select(
        "upload_id", "mask_mode", "deductions_after", "score_after", "grade_after"
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's file name and its row, column and flagged column counts."""
    uploads = Inputs(spark, data_dir).uploads()
    return scoring.score_datasets(
        uploads.with_row_counts(), uploads.findings(), "upload_id"
    ).selectExpr(
        "upload_id",
        "file_name",
        "row_count",
        "size(column_names) AS column_count",
        "high_count + medium_count AS flagged_count",
    )


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each upload's flagged columns for review, with their detection methods and point deductions."""
    flagged, _ = split_findings(Inputs(spark, data_dir).uploads().findings())
    return flatten_findings(flagged).select(
        *UPLOAD_COLUMN_KEY,
        "column_name",
        "phi_types",
        "methods",
        "confidence",
        scoring.column_points().alias("points"),
    )


def describe_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the recommended action (Audit mode) or the applied masking (other modes) for each flagged column."""
    flagged, _ = split_findings(Inputs(spark, data_dir).uploads().findings())
    return reports.describe_actions(flagged).select(
        *UPLOAD_COLUMN_KEY, "topics", "description"
    )


def detected_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the identifier categories detected in each upload, with counts per category."""
    uploads = Inputs(spark, data_dir).uploads()
    return oversight.summarize_detected_categories(uploads, uploads.findings())


def compliance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a structured report for each upload, and return one summary row per report."""
    uploads = Inputs(spark, data_dir).uploads()
    datasets = uploads.with_row_counts().withColumnRenamed("file_name", "dataset_name")
    saved_reports = write_reports(
        reports.build_compliance_reports(datasets, uploads.findings(), "upload_id"),
        f"{resolve_output_dir(spark, output_dir)}/reports",
    )
    return reports.build_report_overview(saved_reports, "upload_id").selectExpr(
        "upload_id",
        "dataset_name AS file_name",
        "row_count",
        "column_count",
        "flagged_count",
        *_SCORE_COMPARISON_COLUMNS,
        "flagged_columns",
        "clean_columns",
    )


def risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up risk exposure by department and month, with subtotals, for a privacy office."""
    uploads = Inputs(spark, data_dir).uploads()
    return oversight.build_risk_rollup(uploads, uploads.findings())


def riskiest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-risk uploads per department, to prioritize remediation."""
    uploads = Inputs(spark, data_dir).uploads()
    return oversight.riskiest_uploads(uploads, uploads.findings())


def findings_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect identifier columns that were added, removed or changed between deliveries of a recurring extract."""
    uploads = Inputs(spark, data_dir).uploads()
    return oversight.detect_findings_drift(uploads, uploads.findings())


def detection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the detection rules per category, using steward reviews as ground truth."""
    inputs = Inputs(spark, data_dir)
    return reviews.compute_detection_accuracy(
        inputs.uploads().findings(),
        reviews.get_latest_verdicts(inputs["column_reviews"]),
    )
