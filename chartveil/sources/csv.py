"""Read and write RFC 4180 CSV, preserving zeros, whitespace, quotes, line breaks and header names."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartveil.functions.csv_fields import split_fields_lenient
from chartveil.functions.text import MISSING_MARKERS, missing_to_null, quoted
from chartveil.sources import commits
from chartveil.sources.records import read_records
from chartveil.sources.tables import to_struct_type

# Override Spark's defaults, which escape quotes with a backslash and trim values.
_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
# Column metadata key that stores the original header name.
_ORIGINAL_NAME_KEY = "name_in_file"


def read_csv(
    spark: SparkSession,
    path: str,
    missing_markers: Sequence[str] = MISSING_MARKERS,
    position_column: str | None = None,
    blanked: Collection[int] = (),
) -> DataFrame:
    """Read a CSV file, an export, or files with the same header as string columns, with missing markers as null.

    The files are parsed once, by ``read_cells``. Empty or duplicate (case-insensitive) column names are suffixed
    with their position, as in ``name (2)``; ``get_original_header`` returns the originals. Short rows are padded
    with nulls. A value beyond the last header column raises an error, since that row's cells may be misaligned.
    ``position_column`` names an extra column for sorting rows in file order. ``blanked`` is passed to ``read_cells``.
    """
    records_df = read_cells(spark, path, blanked)
    headers = records_df.where("is_header").select("record").distinct().take(2)
    if len(headers) != 1:
        # Applying one header to files with different layouts could leak identifiers into a non-sensitive column.
        reason = (
            "one header does not conform to another"
            if headers
            else "no file has a header"
        )
        raise ValueError(f"at {path}, {reason}")
    header = [name or "" for name in headers[0].record]

    fits_header = F.size("record") <= len(header)
    extra_values = F.array_compact(F.slice("record", len(header) + 1, F.size("record")))
    width_check = F.when(fits_header | (F.size(extra_values) == 0), True).otherwise(
        _raise_record_error("has more values than the header")
    )
    names = _deduplicate_column_names(header, position_column)
    columns = [
        F.expr(f"get(record, {index})").alias(
            name, metadata={_ORIGINAL_NAME_KEY: original_name}
        )
        for index, (name, original_name) in enumerate(zip(names, header))
    ]
    position_cols = (
        [] if position_column is None else [F.col("position").alias(position_column)]
    )
    df = (
        records_df.where("NOT is_header")
        .where(width_check)
        .select(*columns, *position_cols)
    )
    return nullify_missing_values(df, names, missing_markers)


def read_cells(
    spark: SparkSession, path: str, blanked: Collection[int] = ()
) -> DataFrame:
    """Read records with ``read_records``, dropping empty lines and splitting each ``record`` into an array of cells.

    An unterminated quoted field raises an error, since the end of that row cannot be determined. In data rows,
    cells at the indexes in ``blanked`` are set to null to avoid staging them.
    """

    def nullify_blanked_cell(cell: Column, index: Column) -> Column:
        return F.when(F.col("is_header") | ~index.isin(*blanked), cell)

    def parse_cells(text: Column) -> Column:
        cells = F.when(
            text != "",
            F.coalesce(
                split_fields_lenient(text),
                _raise_record_error("opens a quoted field that is not closed"),
            ),
        )
        return F.transform(cells, nullify_blanked_cell) if blanked else cells

    return read_records(spark, path, parse_cells).where("record IS NOT NULL")


def get_original_header(df: DataFrame) -> list[str]:
    """Return the original header name of each column from ``read_csv``, and the current name of any other column."""
    return [field.metadata.get(_ORIGINAL_NAME_KEY, field.name) for field in df.schema]


def nullify_missing_values(
    df: DataFrame, columns: Sequence[str], markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers with null in the given string columns."""
    nullify_missing = missing_to_null(markers)
    return (
        df.withColumns({name: nullify_missing(F.col(quoted(name))) for name in columns})
        if markers
        else df
    )


def write_csv(df: DataFrame, folder: str) -> str:
    """Export ``df`` as UTF-8 CSV with a header in every file, and return the output path.

    The export atomically supersedes any earlier one in ``folder``. Nulls and empty strings are both
    written as an empty field, which is quoted only where the line would otherwise be empty.
    """
    empty_value = ""
    if len(df.columns) == 1:
        empty_value, (name,) = '""', df.columns
        df = df.toDF("only").selectExpr("coalesce(string(only), '')").toDF(name)
    writer = df.write.format("csv").options(**_WRITE_OPTIONS, emptyValue=empty_value)
    return commits.write_commit(df.sparkSession, writer, folder)


def read_export(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the latest export in ``folder``, as string columns unless a ``schema`` is given.

    ``columns`` selects a subset of columns. With a schema, unselected columns are also pruned before staging.
    """
    fields = [] if schema is None else to_struct_type(schema).fields
    pruned_indexes = [
        index
        for index, field in enumerate(fields)
        if columns is not None and field.name not in columns
    ]
    df = read_csv(
        spark, commits.latest(spark, folder), missing_markers=(), blanked=pruned_indexes
    )
    if schema is not None:
        column_fields = zip(df.columns, fields, strict=True)
        df = df.select(
            *(
                F.col(quoted(name)).cast(field.dataType).alias(field.name)
                for name, field in column_fields
            )
        )
    return df if columns is None else df.select(*map(quoted, columns))


def _deduplicate_column_names(
    header: Sequence[str], reserved_name: str | None
) -> list[str]:
    names = []
    used_names = {"", (reserved_name or "").lower()}
    for position, name in enumerate(header, 1):
        while name.lower() in used_names:
            name = f"{name} ({position})".lstrip()
        names.append(name)
        used_names.add(name.lower())
    return names


def _raise_record_error(reason: str) -> Column:
    """Return an expression that fails the job with the record's file and line number, without exposing its content."""
    return F.raise_error(
        F.format_string(f"line %d of %s {reason}", "position.line", "file_name")
    )
