"""Queries that write and return a synthetic version of a raw table, sized to match the patients table.

Only the patient count is taken from the real data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartveil.plans.inputs import Inputs, resolve_output_dir
from chartveil.sources.csv import write_csv
from chartveil.sources.synthetic import SyntheticRegister

SEED = 42
AS_OF = date(2025, 12, 31)


def synth_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate synthetic patients with sequential IDs starting at 1."""
    return _export_rows(
        _build_register(spark, data_dir).patients(), output_dir, "patients"
    )


def synth_medical_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate one to five admissions per synthetic patient."""
    return _export_rows(
        _build_register(spark, data_dir).medical_records(),
        output_dir,
        "medical_records",
    )


def synth_insurance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate one insurance policy per synthetic patient."""
    return _export_rows(
        _build_register(spark, data_dir).insurance(), output_dir, "insurance"
    )


def _build_register(spark: SparkSession, data_dir: str) -> SyntheticRegister:
    return SyntheticRegister(
        spark, Inputs(spark, data_dir)["patients"].count(), SEED, AS_OF
    )


def _export_rows(rows: DataFrame, output_dir: str | None, table_name: str) -> DataFrame:
    write_csv(rows, f"{resolve_output_dir(rows.sparkSession, output_dir)}/{table_name}")
    return rows
