"""Pre-release audit queries for residual exposure and token integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.operators import identity, leaks, oversight, token_audits
from chartveil.operators.changes import get_latest_changes
from chartveil.operators.views import MASKED_CHILDREN
from chartveil.plans.inputs import Inputs
from chartveil.sources.store import DELETED
from chartveil.sources.tables import union_all


def residual_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passthrough columns and undetected identifiers in masked uploads, regardless of their score."""
    uploads = Inputs(spark, data_dir).uploads()
    return oversight.find_residual_exposure(uploads, uploads.findings())


def linkable_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of masked uploads that recipients could link transitively through shared tokens."""
    uploads = Inputs(spark, data_dir).uploads()
    return oversight.find_linkable_groups(uploads, uploads.findings())


def free_text_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers that leak to analysts through the free-text diagnosis."""
    inputs = Inputs(spark, data_dir)
    return leaks.find_free_text_leaks(inputs["medical_records"], inputs["patients"])


def linkage_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether staff with access to the unmasked intake forms could re-identify masked patients."""
    inputs = Inputs(spark, data_dir)
    return leaks.compute_linkage_exposure(
        inputs["intake_forms"], inputs.masked_patients()
    )


def locate_deleted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every table and upload that still references a patient deleted from the patients table."""
    inputs = Inputs(spark, data_dir)
    tables = {
        name: inputs[name] for name in ("medical_records", "insurance", "intake_forms")
    }
    return leaks.locate_patients(
        get_latest_changes(inputs["patient_changes"]).where(DELETED),
        tables,
        inputs.uploads(),
    )


def token_join_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the masked medical records and insurance policies with their raw tables."""
    inputs = Inputs(spark, data_dir)
    patients = inputs["patients"]
    return union_all(
        token_audits.check_join_integrity(
            inputs[relation.name],
            patients,
            relation.over(inputs[relation.name], patients),
            inputs.masked_patients(),
            row_id=relation.table.key,
            row_token=relation.token,
        ).select(F.lit(relation.name).alias("relation_name"), "*")
        for relation in MASKED_CHILDREN
    )


def short_token_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collisions where Generalize mode would map distinct identifiers to the same eight-character token."""
    columns = (
        "patients.patient_id",
        "medical_records.record_id",
        "insurance.member_id",
    )
    return token_audits.find_short_token_collisions(
        Inputs(spark, data_dir).identifiers(*columns)
    )


def token_guessing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per insurer, the unsalted policy tokens that could be brute-forced from known identifier formats."""
    return token_audits.guessable_tokens(
        Inputs(spark, data_dir)["insurance"], by="insurance_provider"
    )


def link_patient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate registrations by person, so that each person can be assigned a single token."""
    return identity.link_identities(Inputs(spark, data_dir)["patients"])
