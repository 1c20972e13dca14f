"""Ingest folders of CSV files into the jobs' input tables: landing lines and uploads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.operators.numbering import assign_serial
from chartveil.operators.skew import lookup
from chartveil.operators.uploads import Uploads
from chartveil.rules import FULL, validate_mode
from chartveil.schemas import TableSpec
from chartveil.sources.csv import read_cells
from chartveil.sources.records import read_records
from chartveil.sources.tables import union_all


def read_landing_files(
    spark: SparkSession, paths: Mapping[TableSpec, str], first_line_id: int = 1
) -> DataFrame:
    """Read the CSV files (with headers) at each table's path into landing lines, keeping each record verbatim.

    Line IDs start at ``first_line_id`` and are ordered by file and position, so they are deterministic for the
    same files. Empty and malformed records are kept for the load step to reject.
    """
    records_df = union_all(
        read_records(spark, path).withColumn("target_table", F.lit(table.name))
        for table, path in paths.items()
    )
    lines_df = _number_lines(records_df, first_line_id)
    return lines_df.selectExpr(
        "line_id", "file_name", "target_table", "line_no", "record AS csv_text"
    )


def read_upload_files(spark: SparkSession, path: str, mode: str = FULL) -> Uploads:
    """Read CSV files with headers and arbitrary schemas as uploads with the masking mode ``mode``.

    ``upload_id`` is a hash of the file path, so it remains stable as more files arrive.
    """
    lines_df = _number_lines(read_cells(spark, path)).withColumn(
        "upload_id", F.xxhash64("file_name")
    )
    headers_df = lines_df.where("is_header").select(
        "upload_id",
        "file_name",
        F.lit(None).cast("string").alias("department"),
        F.lit(validate_mode(mode)).alias("mask_mode"),
        F.col("modified_at").alias("uploaded_at"),
        F.col("record").alias("column_names"),
    )
    rows_df = lines_df.where("NOT is_header").selectExpr(
        "upload_id", "line_no - 1 AS row_no", "record AS cells"
    )
    return Uploads(headers_df, rows_df)


def _number_lines(records_df: DataFrame, first_line_id: int = 1) -> DataFrame:
    """Add a global ``line_id`` and a per-file ``line_no`` to each record."""
    lines_df = assign_serial(
        records_df, ["file_name", "position"], "line_id", first_line_id
    )
    file_offsets_df = lines_df.groupBy("file_name").agg(F.min("line_id").alias("start"))
    return lookup(
        lines_df, file_offsets_df, "file_name", spread_by="line_id"
    ).withColumn("line_no", F.expr("line_id - start + 1"))
