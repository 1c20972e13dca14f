"""Parse landed CSV lines and validate them against the declared table schemas.

A landed line is one CSV record with its ``line_id`` (load order), ``file_name``, ``line_no``, ``target_table``
and ``csv_text``. Fields are mapped to columns by position, regardless of the header.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.functions.csv_fields import field_error_code, split_record, cast_field
from chartveil.functions.text import case_by_key
from chartveil.schemas import MEDICAL_RECORDS, RAW_TABLES, Field, TableSpec

MALFORMED = "malformed"
LINE_COLUMNS = ("line_id", "file_name", "target_table", "line_no", "csv_text")

_IS_DATA_LINE = "line_no <> 1"


def get_distinct_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and deduplicate redelivered lines by ``line_id``."""
    return lines.where(_IS_DATA_LINE).select(*LINE_COLUMNS).dropDuplicates(["line_id"])


def parse_lines(
    lines: DataFrame, tables: Sequence[TableSpec] = RAW_TABLES
) -> DataFrame:
    """Add a ``fields`` array to each line, or null if the quoting or field count is invalid.

    Lines for an undeclared table are expected to have the same field count as a medical record.
    """
    field_counts = {table.name: F.lit(len(table.fields)) for table in tables}
    expected_count = case_by_key(F.col("target_table"), field_counts).otherwise(
        len(MEDICAL_RECORDS.fields)
    )
    parsed = lines.withColumn("fields", split_record(F.col("csv_text")))
    return parsed.withColumn(
        "fields", F.when(F.size("fields") == expected_count, F.col("fields"))
    )


def explode_fields(lines: DataFrame) -> DataFrame:
    """Return one row per field of each well-formed line, and one row with ``field_no`` 0 per malformed line."""
    fields = parse_lines(lines).select(
        "line_id", F.posexplode_outer("fields").alias("index", "field_value")
    )
    return fields.selectExpr(
        "line_id",
        "coalesce(index + 1, 0) AS field_no",
        "field_value",
        f"if(index IS NULL, '{MALFORMED}', 'ok') AS status",
    )


def find_type_errors(
    lines: DataFrame, tables: Sequence[TableSpec] = RAW_TABLES
) -> DataFrame:
    """Return one row per field that is too long or is not a valid integer or date, omitting its value.

    Redelivered lines are deduplicated last so that only the invalid fields are shuffled.
    """
    parsed = parse_lines(lines.where(_IS_DATA_LINE), tables)
    errors = parsed.select("line_id", "target_table", F.inline(_field_errors(tables)))
    return errors.select("line_id", "column_name", "target_table", "problem").distinct()


def extract_landed_keys(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Return the ``line_id`` and typed key (first field) of the table's well-formed lines, skipping invalid keys."""
    key_field = table.fields[0]
    key_text = F.col("text")
    parsed = parse_lines(
        lines.where(_IS_DATA_LINE).where(F.col("target_table") == table.name), [table]
    )
    raw_keys = parsed.select(
        "line_id", F.explode(F.slice("fields", 1, 1)).alias("text")
    ).distinct()
    return raw_keys.where(F.isnull(field_error_code(key_text, key_field))).select(
        "line_id", cast_field(key_text, key_field).alias(key_field.name)
    )


def validate_lines(
    lines: DataFrame, tables: Sequence[TableSpec] = RAW_TABLES
) -> DataFrame:
    """Add the parsed ``fields`` and a rejection ``reason``, which is null for valid lines."""
    messages = F.transform(
        _field_errors(tables),
        lambda error: F.concat_ws(": ", error.column_name, error.problem),
    )
    reason = F.when(F.isnull("fields"), MALFORMED).otherwise(
        F.array_join(F.sort_array(messages), "; ")
    )
    return (
        parse_lines(lines, tables)
        .withColumn("reason", reason)
        .withColumn("reason", F.expr("nullif(reason, '')"))
    )


def parse_typed_lines(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Parse one table's lines into its typed columns and add the rejection ``reason``."""
    fields = F.col("fields")
    columns = {
        field.name: cast_field(F.get(fields, index), field)
        for index, field in enumerate(table.fields)
    }
    return validate_lines(lines, [table]).withColumns(columns).drop("fields")


def _field_errors(tables: Sequence[TableSpec]) -> Column:
    """Return an array with the ``column_name`` and ``problem`` of each invalid field in a parsed line."""

    def check_field(index: int, field: Field) -> Column:
        error_code = field_error_code(F.get("fields", index), field)
        return F.struct(
            F.lit(field.name).alias("column_name"), error_code.alias("problem")
        )

    checks = {
        table.name: F.array(*starmap(check_field, enumerate(table.fields)))
        for table in tables
    }
    return F.filter(
        case_by_key(F.col("target_table"), checks),
        lambda result: F.isnotnull(result.problem),
    )
