"""Typical analyst queries. They use only the columns of the masked relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.periods import decade
from chartveil.operators import research
from chartveil.plans.inputs import Inputs


def monthly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions and patients by state and month, with the month-over-month change."""
    inputs = Inputs(spark, data_dir)
    return research.aggregate_monthly_admissions(
        inputs.masked_records(), inputs.masked_patients()
    )


def return_visit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-month readmission rates by month and birth decade."""
    inputs = Inputs(spark, data_dir)
    return research.compute_return_visit_rates(
        inputs.masked_records(), inputs.masked_patients()
    )


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a research table with one row per masked patient from all three relations."""
    inputs = Inputs(spark, data_dir)
    return research.build_patient_summary(
        inputs.masked_patients(), inputs.masked_records(), inputs.masked_insurance()
    )


def insurer_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each admission to the policy in effect at the time, approximated from the masked years."""
    inputs = Inputs(spark, data_dir)
    return research.join_policy_at_admission(
        inputs.masked_records(), inputs.masked_insurance()
    )


def top_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three medications for each diagnosis, ranked by patient count."""
    return research.top_medications(Inputs(spark, data_dir).masked_records())


def cohort_counts_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by state, gender and birth decade with all totals, suppressing small cells for publication."""
    patients = (
        Inputs(spark, data_dir)
        .masked_patients()
        .withColumn("birth_decade", decade(F.col("birth_year")))
    )
    return research.count_with_suppression(
        patients, ["state", "gender", "birth_decade"]
    )
