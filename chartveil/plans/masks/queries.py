"""Queries that apply a single mask to an entire column, to help choose the masks for a policy.

Each returns the table's key and the ``masked`` value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions import masks, text, tokens
from chartveil.sources.tables import read_table


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all kinds of leading and trailing whitespace from street addresses."""
    return _mask_column(spark, data_dir, "patients", "address", text.normalize_text)


def mask_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask Social Security numbers in any format, keeping the last four digits."""
    return _mask_column(spark, data_dir, "patients", "ssn", masks.mask_ssn)


def mask_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask phone numbers in any format, keeping the last four digits."""
    return _mask_column(spark, data_dir, "patients", "phone", masks.mask_phone)


def year_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from free-text birth dates in any format."""
    return _mask_column(spark, data_dir, "intake_forms", "dob", masks.year_from_text)


def name_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce first names to an uppercase initial."""
    return _mask_column(spark, data_dir, "patients", "first_name", masks.name_initial)


def zip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize ZIP codes to their three-character prefix."""
    return _mask_column(
        spark,
        data_dir,
        "patients",
        "zip",
        lambda value: masks.zip_prefix(text.normalize_text(value)),
    )


def generalize_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three geographic columns of the intake forms and mask all but the city."""
    geo_values = read_table(spark, data_dir, "intake_forms").unpivot(
        "form_no", ["street_address", "city", "county"], "column_name", "masked"
    )
    return geo_values.withColumn(
        "masked", masks.generalize_geo(F.col("masked"), F.col("column_name"))
    )


def redact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact last names, revealing only whether a value was present."""
    return _mask_column(spark, data_dir, "patients", "last_name", masks.redact)


def token_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the patient IDs of admissions with eight-character tokens."""
    return _mask_column(
        spark, data_dir, "medical_records", "patient_id", tokens.token_short
    )


def token_sha256(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the patient IDs of admissions with full-length SHA-256 tokens."""
    return _mask_column(
        spark, data_dir, "medical_records", "patient_id", tokens.token_sha256
    )


def mask_keep_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask physician names, keeping the first five characters."""
    return _mask_column(
        spark,
        data_dir,
        "medical_records",
        "pcp_name",
        lambda value: masks.mask_keep_prefix(value, 5),
    )


def mask_keep_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask phone numbers, keeping the last four characters whether or not they are digits."""
    return _mask_column(
        spark,
        data_dir,
        "patients",
        "phone",
        lambda value: masks.mask_keep_suffix(value, masks.PHONE_PREFIX),
    )


def mask_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace member IDs with a constant, which also hides whether a value was present."""
    return _mask_column(spark, data_dir, "insurance", "member_id", masks.mask_constant)


def date_to_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize date-typed birth dates to the year."""
    return _mask_column(spark, data_dir, "patients", "dob", masks.date_to_year)


def date_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize date-typed admission dates to the year and month."""
    return _mask_column(
        spark, data_dir, "medical_records", "admissions_date", masks.date_to_month
    )


def _mask_column(
    spark: SparkSession,
    data_dir: str,
    table: str,
    column: str,
    mask_fn: Callable[[Column], Column],
) -> DataFrame:
    df = read_table(spark, data_dir, table)
    return df.select(df.columns[0], mask_fn(F.col(column)).alias("masked"))
