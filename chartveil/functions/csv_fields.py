"""Column expressions for splitting CSV records and fields and validating their types.

Spark's ``from_csv`` repairs stray quotes and ``cast`` accepts partial dates. Loads must reject both, so the
accepted formats are defined explicitly here. Files that are only masked are parsed leniently: a quote is special
only at the start of a field, so ``5ft 10"`` is an ordinary value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartveil.schemas import Field

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'{_QUOTED_FIELD}|[^",\r\n]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_UNQUOTED_RECORD = r'\A[^"\r\n]*+\z'

_LENIENT_FIELD = rf'(?:{_QUOTED_FIELD}|(?!"))[^,\r]*+'
_LENIENT_RECORD = rf"{_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+"
_QUOTES_CLOSED = rf"\A{_LENIENT_FIELD}(?:[,\r]{_LENIENT_FIELD})*+\z"
_STRICTLY_QUOTED_FIELD = rf'(?:{_QUOTED_FIELD}|(?!")[^,\r]*+)'
_QUOTES_STRICTLY_CLOSED = (
    rf"\A{_STRICTLY_QUOTED_FIELD}(?:[,\r]{_STRICTLY_QUOTED_FIELD})*+\z"
)

_TYPE_PATTERNS = {
    "bigint": r"\A *[+-]?[0-9]+ *\z",
    "date": r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z",
}
_TYPE_ERROR_CODES = {"bigint": "bad_integer", "date": "bad_date"}


def split_record(record: Column) -> Column:
    """Split a record into fields, returning null if its quoting is malformed.

    An unquoted empty field becomes null and a quoted one becomes an empty string. Values are otherwise unchanged.
    """
    raw_fields = F.when(record.rlike(_UNQUOTED_RECORD), F.split(record, ",")).when(
        record.rlike(_RECORD),
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")),
    )
    return F.transform(raw_fields, _unquote)


def split_fields_lenient(record: Column) -> Column:
    """Split a record into fields, returning null if a quoted field is unterminated.

    Empty fields become null, and fields with stray quotes are kept verbatim.
    """
    raw_fields = F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_QUOTES_CLOSED),
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_LENIENT_FIELD}),")
        ),
    )

    def parse_field(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD}\z")
        return (
            F.when(field.isin("", '""'), None)
            .when(is_quoted, _unquote(field))
            .otherwise(field)
        )

    return F.transform(raw_fields, parse_field)


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether the line ends inside a quoted field, given whether it starts inside one."""
    text = F.concat(F.lit('"'), line) if starts_inside else line
    return F.when(line.contains('"'), ~text.rlike(_QUOTES_CLOSED)).otherwise(
        starts_inside
    )


def split_records(lines: Column) -> Column:
    """Split a line, or several lines spanned by quoted fields, into records without line terminators.

    A bare CR also terminates a record, so one line can contain several. Multiline records are accepted only if
    every quoted field ends with its closing quote. Otherwise the lines were merged by a stray quote, and each is
    returned as a separate record.
    """
    text = F.when(
        lines.endswith("\r"), F.substring(lines, 1, F.length(lines) - 1)
    ).otherwise(lines)
    is_well_formed = F.when(
        text.contains("\n"), text.rlike(_QUOTES_STRICTLY_CLOSED)
    ).otherwise(text.rlike(_QUOTES_CLOSED))
    return (
        F.when(~text.contains("\r") & ~text.contains("\n"), F.array(text))
        .when(
            is_well_formed,
            F.regexp_extract_all(
                F.concat(text, F.lit("\r")), F.lit(rf"({_LENIENT_RECORD})\r")
            ),
        )
        .otherwise(F.split(text, r"\r\n?|\n"))
    )


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def cast_field(text: Column, field: Field) -> Column:
    """Cast ``text`` to the field's declared type, returning null for invalid values."""
    if field.type == "string":
        return text
    return F.when(text.rlike(_TYPE_PATTERNS[field.type]), text.try_cast(field.type))


def field_error_code(text: Column, field: Field) -> Column:
    """Return ``too_long``, ``bad_integer`` or ``bad_date``, or null if the value is valid. Nulls are always valid."""
    if field.type != "string":
        return F.when(
            F.isnotnull(text) & F.isnull(cast_field(text, field)),
            _TYPE_ERROR_CODES[field.type],
        )
    too_long = (
        F.lit(False) if field.max_length is None else F.length(text) > field.max_length
    )
    return F.when(too_long, "too_long")
