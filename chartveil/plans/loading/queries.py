"""Queries that parse, validate and load landed CSV lines, and keep the raw tables up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.jobs import loading
from chartveil.operators import constraints, landing, numbering
from chartveil.plans.inputs import Inputs
from chartveil.schemas import (
    CHILD_TABLES,
    INSURANCE,
    MEDICAL_RECORDS,
    PATIENTS,
    TableSpec,
)
from chartveil.sources.tables import union_all


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed records into unmodified string fields, flagging malformed records."""
    return landing.explode_fields(
        landing.get_distinct_data_lines(Inputs(spark, data_dir)["landing_lines"])
    )


def assign_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive serial numbers to the landed data lines in load order, starting at 1."""
    line_ids = landing.get_distinct_data_lines(
        Inputs(spark, data_dir)["landing_lines"]
    ).select("line_id")
    return numbering.assign_serial(line_ids, ["line_id"], "serial")


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed values that exceed their column's length limit or are not valid integers or dates."""
    return landing.find_type_errors(Inputs(spark, data_dir)["landing_lines"])


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate patient primary keys in the landed files before loading."""
    keys = landing.extract_landed_keys(
        Inputs(spark, data_dir)["landing_lines"], PATIENTS
    )
    violations = constraints.primary_key_violations(keys, PATIENTS.key, "line_id")
    return violations.withColumnsRenamed(
        {"row_count": "line_count", "first_row": "first_line_id"}
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned admissions and policies, whose patient is not in the patients table."""
    inputs = Inputs(spark, data_dir)
    child_keys = union_all(
        inputs[table.name].select(
            F.lit(table.name).alias("child_table"),
            F.col(table.key).alias("child_id"),
            PATIENTS.key,
        )
        for table in CHILD_TABLES
    )
    return constraints.foreign_key_violations(
        child_keys, inputs["patients"], PATIENTS.key, "child_id"
    )


def load_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the raw patients table, enforcing type, length and primary key constraints."""
    return _load_tables(Inputs(spark, data_dir), output_dir, [PATIENTS])


def load_medical_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the raw admissions, casting types, assigning serial keys and enforcing the foreign key."""
    return _load_tables(
        Inputs(spark, data_dir), output_dir, [PATIENTS, MEDICAL_RECORDS]
    )


def load_insurance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the raw policies, casting types, assigning serial keys and enforcing the foreign key."""
    return _load_tables(Inputs(spark, data_dir), output_dir, [PATIENTS, INSURANCE])


def append_medical_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append landed admissions to the existing table, continuing its serial key, and return the full table."""
    tables = [PATIENTS, MEDICAL_RECORDS]
    return _load_tables(
        Inputs(spark, data_dir), output_dir, tables, already_stored=tables
    )


def load_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three tables and return the counts of loaded lines and of rejected lines by reason."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    loading.load_landed_lines(warehouse, inputs["landing_lines"])
    return loading.summarize_load(warehouse)


def merge_patient_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the CDC feed into the raw patients table, handling late and duplicate events, and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir, PATIENTS)
    loading.merge_patient_changes(warehouse, inputs["patient_changes"])
    return warehouse.raw_rows(PATIENTS)


def _load_tables(
    inputs: Inputs,
    output_dir: str | None,
    tables: Sequence[TableSpec],
    already_stored: Sequence[TableSpec] = (),
) -> DataFrame:
    """Load ``tables`` in order and return the last one."""
    warehouse = inputs.warehouse(output_dir, *already_stored)
    for table in tables:
        loading.load_table(warehouse, table, inputs["landing_lines"])
    return warehouse.raw_rows(tables[-1])
