"""Queries for each stage of PHI detection for uploads, from reading cells to producing findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartveil.functions.patterns import match_keyword_categories
from chartveil.operators import detection, oversight
from chartveil.operators.detection import FINDING_COLUMNS, flatten_findings
from chartveil.operators.uploads import UPLOAD_COLUMN_KEY, explode_headers
from chartveil.plans.inputs import Inputs
from chartveil.rules import DEFAULT_RULES, RuleSet

# Site-specific rules: drop keywords that cause false positives, and add local keywords and MRN/member ID patterns.
SITE_RULES = DEFAULT_RULES.edited(
    drop_keywords=["sin", "face", "cell", "provider"],
    add_keywords={"Geographic": ["town", "municipality"], "Date": ["born"]},
    add_patterns={"Medical Record #": "MR-[0-9]+", "Health Plan ID": "MEM[0-9]{6}"},
)


def read_upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each upload's cells as strings aligned to its header, converting missing values to null."""
    return Inputs(spark, data_dir).uploads().cells()


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifier categories whose keywords match each column name, with the rule number."""
    category = F.explode(match_keyword_categories(F.col("column_name"), DEFAULT_RULES))
    rule_no = F.array_position(
        F.lit(list(DEFAULT_RULES.keywords)), F.col("category")
    ).cast("int")
    columns = explode_headers(Inputs(spark, data_dir)["uploads"])
    return columns.select(*UPLOAD_COLUMN_KEY, category.alias("category")).withColumn(
        "rule_no", rule_no
    )


def match_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the cells whose entire value matches an identifier pattern."""
    return Inputs(spark, data_dir).uploads().pattern_matches()


def sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first values of each upload column, which form the sample used for detection."""
    values = Inputs(spark, data_dir).uploads().within_headers().values()
    sample = detection.take_first_values(
        values, UPLOAD_COLUMN_KEY, "row_no", DEFAULT_RULES.sample_size
    )
    return sample.selectExpr(
        *UPLOAD_COLUMN_KEY, "sample_no", "row_no", "value AS cell_value"
    )


def pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each pattern in each upload column's sample."""
    uploads = Inputs(spark, data_dir).uploads()
    hits = detection.compute_pattern_hits(
        uploads.columns(), uploads.evidence(), UPLOAD_COLUMN_KEY, DEFAULT_RULES
    )
    return hits.withColumns(
        {name: F.col(name).cast("int") for name in ("sample_size", "match_count")}
    )


def detect_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which upload columns contain protected health information, with a confidence level."""
    findings = Inputs(spark, data_dir).uploads().findings()
    return flatten_findings(findings).select(
        *UPLOAD_COLUMN_KEY, "column_name", *FINDING_COLUMNS
    )


def split_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each upload's columns into flagged and clean lists, numbered in header order."""
    list_window = Window.partitionBy("upload_id", "flagged").orderBy("column_no")
    return (
        Inputs(spark, data_dir)
        .uploads()
        .findings()
        .withColumn("place", F.row_number().over(list_window))
        .selectExpr(
            "upload_id",
            "if(flagged, 'flagged', 'clean') AS list_name",
            "place",
            "column_no",
            "column_name",
        )
    )


def detect_columns_full_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection on all values of each column and flag findings that differ from the sample-based ones."""
    uploads = Inputs(spark, data_dir).uploads()
    compared = detection.flag_baseline_differences(
        uploads.findings(DEFAULT_RULES.full_scan()),
        uploads.findings(),
        UPLOAD_COLUMN_KEY,
        "sample_differs",
    )
    return flatten_findings(compared).selectExpr(
        *UPLOAD_COLUMN_KEY,
        "sample_size AS value_count",
        *FINDING_COLUMNS,
        "sample_differs",
    )


def detect_custom_rules(
    spark: SparkSession, data_dir: str, rules: RuleSet = SITE_RULES
) -> DataFrame:
    """Run detection with site-specific ``rules`` and flag findings that differ from those of the default rules."""
    uploads = Inputs(spark, data_dir).uploads().sampled_once()
    compared = detection.flag_baseline_differences(
        uploads.findings(rules), uploads.findings(), UPLOAD_COLUMN_KEY, "changed"
    )
    return flatten_findings(compared).select(
        *UPLOAD_COLUMN_KEY, *FINDING_COLUMNS, "changed"
    )


def detect_values_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescan the masked uploads for remaining identifiers, using values only and ignoring column names."""
    uploads = Inputs(spark, data_dir).uploads().sampled_once()
    rescanned = oversight.scan_masked_uploads(uploads, uploads.findings())
    return flatten_findings(rescanned).select(
        *UPLOAD_COLUMN_KEY, "phi_types", "confidence", "flagged", "measured_score"
    )
