"""Queries that replay a table through a streaming job in micro-batches, and return the job's output.

Rerunning a query with the same ``output_dir`` ingests the files added to its table since the last run. The ``inbox``
directory there contains raw rows as they arrived, and is accessible only to its owner.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartveil import schemas
from chartveil.functions.text import MISSING_MARKERS
from chartveil.jobs.deidentify import findings_table, save_findings
from chartveil.jobs.publishing import masked_table
from chartveil.operators.table_scan import Dataset, scan_datasets
from chartveil.operators.views import MASKED_PATIENTS, MASKED_RECORDS
from chartveil.plans.inputs import Inputs, resolve_output_dir
from chartveil.sources.tables import read_table, table_path
from chartveil.streaming.analytics import (
    append_masked_records,
    maintain_masked_patients,
)
from chartveil.streaming.forms import FormMasking, PatternMonitor
from chartveil.streaming.landing import LandingValidation
from chartveil.streaming.replay import StreamJob, backfill
from chartveil.streaming.uploads import UploadScores

# Declared schema and key columns of each table that can be streamed.
_FEEDS = {
    "intake_forms": (schemas.INTAKE_FORMS_DDL, ["form_no"]),
    "medical_records": (schemas.MEDICAL_RECORDS.ddl, ["record_id"]),
    "patient_changes": (schemas.PATIENT_CHANGES_DDL, ["change_id"]),
    "landing_lines": (schemas.LANDING_LINES_DDL, ["line_id"]),
    "upload_rows": (schemas.UPLOAD_ROWS_DDL, ["upload_id", "row_no"]),
}


def stream_deidentify_forms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mask streamed intake forms in Full mode using precomputed findings."""
    output_path = resolve_output_dir(spark, output_dir)
    job = FormMasking(
        _get_or_create_form_findings(spark, data_dir, output_path), output_path
    )
    _backfill_table(spark, data_dir, "intake_forms", job, f"{output_path}/inbox")
    return job.read()


def stream_pattern_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count daily pattern matches in streamed forms, alerting when a clean column starts to contain identifiers."""
    output_path = resolve_output_dir(spark, output_dir)
    job = PatternMonitor(
        _get_or_create_form_findings(spark, data_dir, output_path), output_path
    )
    _backfill_table(spark, data_dir, "intake_forms", job, f"{output_path}/inbox")
    return job.counts.read()


def stream_masked_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mask streamed admissions, append them to the analytics zone, and return the resulting table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    job = partial(
        append_masked_records, patients=lambda: inputs["patients"], warehouse=warehouse
    )
    _backfill_table(
        spark, data_dir, "medical_records", job, warehouse.raw.path("inbox")
    )
    return masked_table(warehouse, MASKED_RECORDS).read()


def stream_masked_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the patient CDC stream to the analytics zone's masked patients, and return the resulting table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    table = masked_table(warehouse, MASKED_PATIENTS)
    if not table.commits():
        table.replace(inputs.masked_patients())
    job = partial(maintain_masked_patients, warehouse=warehouse)
    _backfill_table(
        spark, data_dir, "patient_changes", job, warehouse.raw.path("inbox")
    )
    return table.read()


def stream_landing_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route streamed lines as valid, invalid or malformed, and return the counts per landed file."""
    output_path = resolve_output_dir(spark, output_dir)
    job = LandingValidation(spark, output_path)
    _backfill_table(spark, data_dir, "landing_lines", job, f"{output_path}/inbox")
    return job.counts()


def stream_upload_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each upload's score incrementally as its rows arrive out of order, and return the scores."""
    output_path = resolve_output_dir(spark, output_dir)
    job = UploadScores(read_table(spark, data_dir, "uploads"), output_path)
    _backfill_table(spark, data_dir, "upload_rows", job, f"{output_path}/inbox")
    return job.scores.read()


def _backfill_table(
    spark: SparkSession, data_dir: str, table: str, job: StreamJob, inbox_dir: str
) -> None:
    schema, key_columns = _FEEDS[table]
    backfill(
        spark,
        table_path(data_dir, table),
        schema,
        key_columns,
        job,
        f"{inbox_dir}/{table}",
    )


def _get_or_create_form_findings(
    spark: SparkSession, data_dir: str, output_path: str
) -> DataFrame:
    """Return the saved intake form findings, first computing them from the static table if none exist."""
    table = findings_table(spark, output_path)
    if not table.commits():
        forms_df = read_table(spark, data_dir, "intake_forms")
        dataset = Dataset(
            "intake_forms",
            forms_df,
            "form_no",
            ["form_no", "submitted_at"],
            MISSING_MARKERS,
        )
        save_findings(scan_datasets([dataset]), output_path)
    return table.read()
