"""Approximate queries that accept a bounded error to avoid shuffling every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartveil.operators import estimates
from chartveil.plans.inputs import Inputs, resolve_output_dir
from chartveil.schemas import FORM_FIELDS
from chartveil.sources.store import save_table


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each upload column to find nearly unique columns that were not flagged."""
    uploads = Inputs(spark, data_dir).uploads()
    return estimates.estimate_column_cardinality(uploads, uploads.findings())


def approx_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pattern match rates for the intake form columns, without the bias of sampling only the first rows."""
    return estimates.estimate_match_rates(
        Inputs(spark, data_dir)["intake_forms"], "form_no", FORM_FIELDS
    )


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per medication, by year and across all years, from persisted sketches."""
    sketches = estimates.medication_sketches(Inputs(spark, data_dir).masked_records())
    return estimates.estimate_distinct_patients(
        save_table(
            sketches, f"{resolve_output_dir(spark, output_dir)}/medication_sketches"
        )
    )


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens common enough to be identified by frequency analysis, such as shared placeholder identities."""
    columns = (
        "medical_records.patient_id",
        "insurance.member_id",
        "insurance.group_number",
    )
    return estimates.find_frequent_tokens(Inputs(spark, data_dir).identifiers(*columns))
