"""Queries that prepare one or more tables or CSV files for sharing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.masks import SSN_PREFIX
from chartveil.functions.tokens import pack_token, unpack_token
from chartveil.jobs.deidentify import (
    DeidentificationResult,
    ScannedCsv,
    deidentify_tables,
    save_findings,
)
from chartveil.operators import policies
from chartveil.operators.actions import mask_table
from chartveil.operators.detection import FINDING_COLUMNS, flatten_findings
from chartveil.operators.policies import PolicyEntry
from chartveil.operators.reports import (
    DEDUCTION_COLUMNS,
    recommendation_text,
    recommendation_category,
)
from chartveil.operators.scoring import score_datasets
from chartveil.operators.table_scan import Dataset, scan_datasets
from chartveil.plans.inputs import Inputs, resolve_output_dir
from chartveil.rules import AUDIT, FULL, GENERALIZE
from chartveil.sources import csv
from chartveil.sources.store import save_table
from chartveil.sources.tables import union_all

CATALOG = ("patients", "medical_records", "insurance", "customer", "orders", "pages")
EXPORTED_FORM_COLUMNS = (
    "form_no",
    "zip",
    "full_name",
    "street_address",
    "acct_no",
    "notes",
)

FORM_POLICY = (
    PolicyEntry("form_no", "token", "form_token"),
    PolicyEntry("patient_id", "token", "patient_token"),
    PolicyEntry("full_name", "keep_prefix", "name_initial"),
    PolicyEntry("ssn", "keep_suffix", "masked_ssn", {"prefix": SSN_PREFIX}),
    PolicyEntry("zip", "zip_prefix", "zip_region"),
    PolicyEntry("submitted_at", "month", "submitted_period"),
    PolicyEntry("email", "constant"),
    PolicyEntry("nursing_unit"),
    PolicyEntry("weight_kg"),
)


def deidentify_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """De-identify the patients table with the default settings, saving the findings for review."""
    (patients,) = _load_datasets(spark, data_dir, ["patients"])
    findings = scan_datasets([patients])
    save_findings(findings, resolve_output_dir(spark, output_dir))
    return mask_table(patients.rows, findings)


def deidentify_linked_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mask the three raw tables independently, and count the rows per patient token in each export."""
    count_columns = {
        "patients": "patient_rows",
        "medical_records": "record_rows",
        "insurance": "policy_rows",
    }
    output_path = resolve_output_dir(spark, output_dir)
    results = deidentify_tables(
        _load_datasets(spark, data_dir, list(count_columns)), output_path
    )
    tokens = union_all(
        csv.read_export(
            spark, f"{output_path}/{name}/data", result.masked.schema, ["patient_id"]
        ).select("patient_id", F.lit(name).alias("copy"))
        for name, result in results.items()
    )
    count_exprs = (
        F.count_if(F.col("copy") == name).alias(column)
        for name, column in count_columns.items()
    )
    token_counts = tokens.groupBy(
        pack_token(F.col("patient_id").cast("string")).alias("packed")
    ).agg(*count_exprs)
    token = unpack_token(F.col("packed")).cast(tokens.schema["patient_id"].dataType)
    return token_counts.select(
        token.alias("masked_patient_id"), *count_columns.values()
    )


def detect_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = CATALOG,
) -> DataFrame:
    """Build an inventory of the identifier columns in ``tables``, regardless of schema, with each table's score."""
    findings = scan_datasets(_load_datasets(spark, data_dir, tables))
    inventory = flatten_findings(
        score_datasets(findings, findings, "table_name")
    ).select(
        "table_name",
        "column_name",
        "column_no",
        *FINDING_COLUMNS,
        F.col("score").alias("table_score"),
    )
    return save_table(inventory, f"{resolve_output_dir(spark, output_dir)}/inventory")


def apply_policy(
    spark: SparkSession, data_dir: str, policy: Sequence[PolicyEntry] = FORM_POLICY
) -> DataFrame:
    """Mask the intake forms using an explicit policy instead of detection. Unlisted columns are dropped."""
    return policies.apply_policy(Inputs(spark, data_dir)["intake_forms"], policy)


def write_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = EXPORTED_FORM_COLUMNS,
) -> DataFrame:
    """Export ``columns`` of the intake forms to CSV, overwriting any previous export, and read the files back."""
    forms = Inputs(spark, data_dir)["intake_forms"].select(*columns)
    output_path = resolve_output_dir(spark, output_dir)
    csv.write_csv(forms, output_path)
    return csv.read_export(spark, output_path, forms.schema)


def _load_datasets(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> list[Dataset]:
    """Load the named tables as datasets, each ordered by its first column."""
    inputs = Inputs(spark, data_dir)
    return [
        Dataset(name, inputs[name], order_by=inputs[name].columns[0])
        for name in table_names
    ]
