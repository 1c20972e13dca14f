"""Research analyses that use only the masked tables.

Records can be heavily skewed toward the token shared by unidentified patients, so they are either
pre-aggregated per token before joining or joined with the skew-aware ``lookup``. Windows run over the
months or years of one token or state, so their partition size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartveil.functions.periods import decade, month_number, period_year
from chartveil.operators.skew import lookup


def aggregate_monthly_admissions(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Count records, patients and new patients per state and month, with the month-over-month change in records."""
    first_period = F.min("admissions_period").over(Window.partitionBy("patient_token"))
    visits = _count_monthly_visits(records).withColumn(
        "is_first", F.col("admissions_period") == first_period
    )
    monthly_counts = (
        visits.join(
            _unhex_patient_token(patients).select("patient_token", "state"),
            "patient_token",
            "left",
        )
        .groupBy("state", "admissions_period")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.count("patient_token").alias("patient_count"),
            F.count_if(F.expr("is_first AND patient_token IS NOT NULL")).alias(
                "new_patients"
            ),
        )
    )
    prev_month_window = (
        Window.partitionBy("state")
        .orderBy(month_number(F.col("admissions_period")))
        .rangeBetween(-1, -1)
    )
    prev_month_count = F.coalesce(
        F.sum("record_count").over(prev_month_window), F.lit(0)
    )
    return monthly_counts.withColumn(
        "change_on_month", F.col("record_count") - prev_month_count
    )


def compute_return_visit_rates(
    records: DataFrame, patients: DataFrame, within_months: int = 3
) -> DataFrame:
    """Compute the share of patients readmitted in the next ``within_months`` months, per month and birth decade."""
    birth_decades = _unhex_patient_token(patients).select(
        "patient_token", decade(F.col("birth_year")).alias("birth_decade")
    )
    month = month_number(F.col("admissions_period"))
    visits = _count_monthly_visits(
        records.where("patient_token IS NOT NULL")
    ).withColumn("month", month)
    months_to_next_visit = F.lead("month").over(
        Window.partitionBy("patient_token").orderBy("month")
    ) - F.col("month")
    return (
        visits.withColumn("returned", months_to_next_visit <= within_months)
        .join(birth_decades, "patient_token")
        .groupBy("admissions_period", "birth_decade")
        .agg(
            F.count("*").alias("patient_count"),
            F.count_if("returned").alias("returned_count"),
        )
        .withColumn("return_rate", F.expr("returned_count / patient_count"))
    )


def _count_monthly_visits(records: DataFrame) -> DataFrame:
    dated_records = _unhex_patient_token(records.where("admissions_period IS NOT NULL"))
    return dated_records.groupBy("patient_token", "admissions_period").agg(
        F.count("*").alias("record_count")
    )


def _unhex_patient_token(df: DataFrame) -> DataFrame:
    """Convert ``patient_token`` from hex to binary, halving the size of the shuffle key."""
    return df.withColumn("patient_token", F.to_binary("patient_token", F.lit("hex")))


def build_patient_summary(
    patients: DataFrame, records: DataFrame, policies: DataFrame
) -> DataFrame:
    """Return one row per patient with admission and insurance aggregates."""
    admission_stats = (
        _unhex_patient_token(records.where("patient_token IS NOT NULL"))
        .groupBy("patient_token")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("diagnosis").alias("diagnosis_count"),
            F.min("admissions_period").alias("first_period"),
            F.max("admissions_period").alias("last_period"),
        )
    )
    newest_first = F.expr(
        "struct(policy_effective_year IS NULL, -policy_effective_year, insurance_token)"
    )
    policy_stats = (
        _unhex_patient_token(policies.where("patient_token IS NOT NULL"))
        .groupBy("patient_token")
        .agg(
            F.count("*").alias("policy_count"),
            F.min_by("insurance_provider", newest_first).alias("latest_provider"),
        )
    )
    return (
        _unhex_patient_token(
            patients.select("patient_token", "birth_year", "gender", "zip_region")
        )
        .join(admission_stats, "patient_token", "left")
        .join(policy_stats, "patient_token", "left")
        .fillna(0, ["record_count", "diagnosis_count", "policy_count"])
        .withColumn("patient_token", F.lower(F.hex("patient_token")))
    )


def enrich_records(
    patients: DataFrame, records: DataFrame, policies: DataFrame
) -> DataFrame:
    """Enrich each record with its patient's birth year, masked SSN and policy count."""
    policy_counts = policies.groupBy("patient_token").agg(
        F.count("*").alias("policy_count")
    )
    patient_attrs = patients.select("patient_token", "birth_year", "masked_ssn").join(
        policy_counts, "patient_token", "left"
    )
    enriched = lookup(
        records, patient_attrs, "patient_token", spread_by="record_token"
    ).fillna(0, "policy_count")
    return enriched.select(
        "record_token",
        "patient_token",
        "admissions_period",
        "pcp_masked",
        *patient_attrs.columns[1:],
    )


def join_policy_at_admission(records: DataFrame, policies: DataFrame) -> DataFrame:
    """As-of join each record to its patient's latest policy that took effect in or before the admission year.

    Policies are first deduplicated to one per patient and year, keeping the lowest token. Each record then joins
    to one small array of policies, which avoids fanning out to every policy of its patient.
    """
    yearly_policies = (
        policies.where(
            "patient_token IS NOT NULL AND policy_effective_year IS NOT NULL"
        )
        .groupBy("patient_token", "policy_effective_year")
        .agg(
            F.min(
                F.struct(
                    "policy_effective_year", "insurance_token", "insurance_provider"
                )
            ).alias("policy")
        )
    )
    timelines = yearly_policies.groupBy("patient_token").agg(
        F.collect_list("policy").alias("timeline")
    )
    admissions = records.select("record_token", "patient_token", "admissions_period")
    admission_year = period_year(F.col("admissions_period"))
    effective_policy = F.array_max(
        F.filter(
            "timeline", lambda policy: policy.policy_effective_year <= admission_year
        )
    )
    return (
        lookup(admissions, timelines, "patient_token", spread_by="record_token")
        .withColumn("policy", effective_policy)
        .select(
            "record_token",
            "admissions_period",
            "policy.insurance_token",
            "policy.insurance_provider",
            "policy.policy_effective_year",
        )
    )


def top_medications(records: DataFrame, per_diagnosis: int = 3) -> DataFrame:
    """Return the top medications for each diagnosis, ranked by distinct patient count."""
    usage = (
        _unhex_patient_token(
            records.where(
                "patient_token IS NOT NULL AND diagnosis IS NOT NULL AND medication IS NOT NULL"
            )
        )
        .groupBy("diagnosis", "medication")
        .agg(
            F.count_distinct("patient_token").alias("patient_count"),
            F.count("*").alias("record_count"),
        )
    )
    usage_window = Window.partitionBy("diagnosis").orderBy(
        F.desc("patient_count"), F.desc("record_count"), "medication"
    )
    rank = F.row_number().over(usage_window).alias("medication_rank")
    ranked = usage.select(
        "diagnosis", rank, "medication", "patient_count", "record_count"
    )
    return ranked.where(F.col("medication_rank") <= per_diagnosis)


def count_with_suppression(
    patients: DataFrame, dimensions: Sequence[str], min_cell_size: int = 11
) -> DataFrame:
    """Count patients by every subset of ``dimensions``, suppressing counts below ``min_cell_size``."""
    grouping_label = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    base_counts = patients.groupBy(*dimensions).count()
    cube = base_counts.cube(*dimensions).agg(
        grouping_label.alias("used"), F.sum("count").alias("patients")
    )
    is_publishable = F.col("patients") >= min_cell_size
    return cube.select(
        F.expr("if(used = '', 'all', used) AS grouped_by"),
        *dimensions,
        F.when(is_publishable, F.col("patients")).alias("patient_count"),
        (~is_publishable).alias("suppressed"),
    )
