"""Queries that measure the k-anonymity of masked patients and generalize their records to achieve it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.operators import anonymity
from chartveil.operators.actions import mask_table
from chartveil.operators.policies import apply_policy
from chartveil.operators.table_scan import scan_table
from chartveil.operators.views import MASKED_PATIENTS, MASKED_RECORDS
from chartveil.plans.inputs import Inputs
from chartveil.rules import FULL, GENERALIZE
from chartveil.schemas import PATIENTS
from chartveil.sources.tables import union_all


def anonymity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each equivalence class and whether it discloses its members' diagnoses."""
    inputs = Inputs(spark, data_dir)
    # The output contains no tokens, so join on the raw IDs to avoid hashing and long join keys.
    patients, records = (
        apply_policy(inputs[relation.name], relation.policy, tokenizer=lambda key: key)
        for relation in (MASKED_PATIENTS, MASKED_RECORDS)
    )
    return anonymity.compute_equivalence_classes(patients, records)


def policy_risk_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients who stay unique under each of the three masking policies, with and without SSN/phone suffixes."""
    inputs = Inputs(spark, data_dir)
    findings = scan_table(inputs["patients"], PATIENTS.key)
    masked_by_policy = {
        mode: mask_table(inputs["patients"], findings, mode)
        for mode in (FULL, GENERALIZE)
    }
    masked_by_policy["view"] = inputs.masked_patients().toDF(*PATIENTS.columns)
    non_key_columns = [name for name in PATIENTS.columns if name != PATIENTS.key]
    quasi_identifier_sets = {
        "all": non_key_columns,
        "no_tails": [name for name in non_key_columns if name not in ("ssn", "phone")],
    }
    return union_all(
        anonymity.measure_uniqueness(df, quasi_identifier_sets).select(
            F.lit(policy).alias("policy_name"), "*"
        )
        for policy, df in masked_by_policy.items()
    )


def search_generalization_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the finest global generalization of birth year and ZIP that makes almost all patients 5-anonymous."""
    return anonymity.search_generalization_levels(
        Inputs(spark, data_dir).masked_patients()
    )


def coarsen_until_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize each masked patient only as far as needed to reach k-anonymity with k = 5."""
    return anonymity.generalize_to_k_anonymity(
        Inputs(spark, data_dir).masked_patients()
    )
