"""Queries that publish and refresh the masked relations, and release data to external recipients."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.jobs import publishing
from chartveil.operators.anonymity import build_strict_release
from chartveil.operators.leaks import scrub_free_text
from chartveil.operators.research import enrich_records
from chartveil.operators.views import MASKED_CHILDREN, MASKED_RECORDS, MASKED_RELATIONS
from chartveil.plans.inputs import Inputs, resolve_output_dir
from chartveil.schemas import RAW_TABLES
from chartveil.sources.csv import read_export
from chartveil.sources.store import save_table
from chartveil.sources.tables import union_all

# Placeholder salts for demo runs. A production release must pass its own secret salts.
EXAMPLE_SALTS = {"registry": "test-salt-one", "university": "test-salt-two"}


def view_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked patients: token, initials, partially masked numbers, birth year and ZIP region."""
    return Inputs(spark, data_dir).masked_patients()


def view_medical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked admissions with patient token, admission month and truncated physician name."""
    return Inputs(spark, data_dir).masked_records()


def view_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked policies, linked to patients by token, with member and group numbers redacted."""
    return Inputs(spark, data_dir).masked_insurance()


def scrubbed_medical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked admissions with identifiers also redacted from the free-text diagnosis."""
    inputs = Inputs(spark, data_dir)
    return MASKED_RECORDS.over(
        scrub_free_text(inputs["medical_records"], inputs["patients"]),
        inputs["patients"],
    )


def link_parent_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each admission and policy token to its patient token, or to null if the patient is unknown."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        relation.over(inputs[relation.name], inputs["patients"]).select(
            F.lit(relation.name).alias("relation_name"),
            F.col(relation.token).alias("row_token"),
            "patient_token",
        )
        for relation in MASKED_CHILDREN
    )


def publish_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw tables, publish the masked relations to the separate analytics zone, and profile that zone."""
    warehouse = Inputs(spark, data_dir).warehouse(output_dir, *RAW_TABLES)
    publishing.publish_masked_tables(warehouse)
    return publishing.profile_zone(warehouse.analytics)


def load_and_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from landed files to the three CSV exports, and return them joined as a recipient would."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    export_dir = f"{warehouse.root}/exports"
    publishing.load_and_publish(warehouse, inputs["landing_lines"], export_dir)
    exports = (
        read_export(spark, f"{export_dir}/{relation.name}", relation.ddl)
        for relation in MASKED_RELATIONS
    )
    return enrich_records(*exports)


def refresh_masked_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the published admissions and policies whose patient token changes after patient inserts and deletes."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir, *RAW_TABLES)
    publishing.publish_masked_tables(warehouse)
    return publishing.refresh_incrementally(warehouse, inputs["patient_changes"])


def salted_recipient_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salts: Mapping[str, str] = EXAMPLE_SALTS,
) -> DataFrame:
    """Write one release per recipient using that recipient's salt, and return the released admissions."""
    inputs = Inputs(spark, data_dir)
    releases = publishing.release_to_recipients(
        inputs["patients"],
        inputs["medical_records"],
        salts,
        resolve_output_dir(spark, output_dir),
    )
    return union_all(
        relations["medical_records"].select(F.lit(recipient).alias("recipient"), "*")
        for recipient, relations in releases.items()
    )


def strict_patient_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_year: int = 2025,
) -> DataFrame:
    """Write and return patients without initials or last digits, top-coding age and suppressing small ZIP areas."""
    inputs = Inputs(spark, data_dir)
    release = build_strict_release(
        inputs["patients"], inputs["zip_areas"], release_year
    )
    return save_table(
        release, f"{resolve_output_dir(spark, output_dir)}/strict_patients"
    )
