"""Resolve a single masking action for each column and apply it to a table."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.functions import masks
from chartveil.functions.text import (
    as_text,
    case_when,
    normalize_text,
    quoted,
    case_by_key,
    bind_once,
)
from chartveil.functions.tokens import token_sha256, token_short
from chartveil.operators.detection import has_category
from chartveil.operators.table_scan import take_first_rows
from chartveil.rules import AUDIT, FULL, GENERALIZE, HIGH, ID_CATEGORIES, validate_mode

# Actions that leave a column unchanged: it was not flagged, or the mode has no mask for its category.
NO_ACTION = "none"
PASSTHROUGH = "passthrough"
TOKEN_ACTIONS = ("token_full", "token_short")

# Masking function for each remaining action, called with the text and mode columns.
_MASK_FUNCTIONS: dict[str, Callable[[Column, Column], Column]] = {
    "redact": lambda text, mode: masks.redact(text),
    "year": lambda text, mode: masks.year_from_text(
        text, _by_mode(mode, masks.UNKNOWN_YEAR, masks.REDACTED)
    ),
    "mask_ssn": lambda text, mode: masks.mask_ssn(text),
    "mask_phone": lambda text, mode: masks.mask_phone(text),
    "initial": lambda text, mode: masks.name_initial(text),
    "zip_prefix": lambda text, mode: masks.zip_prefix(normalize_text(text)),
    "keep_city": lambda text, mode: normalize_text(text),
    "token_full": lambda text, mode: token_sha256(normalize_text(text)),
    "token_short": lambda text, mode: token_short(normalize_text(text)),
}


def mode_used(requested_mode: Column) -> Column:
    """Return the effective masking mode. A null or unknown mode falls back to the strictest one."""
    return F.when(requested_mode.isin(AUDIT, GENERALIZE), requested_mode).otherwise(
        FULL
    )


def resolve_actions(findings: DataFrame) -> DataFrame:
    """Add each column's ``mask_action`` to ``findings``, which must include ``mask_mode``.

    A column with several categories gets the first matching action in the precedence list, regardless of the
    order of its categories.
    """
    mode = F.col("mask_mode")
    geo_action = F.when(
        masks.is_city_column(F.col("column_name")), "keep_city"
    ).otherwise("redact")
    precedence = [
        (~F.col("flagged") | mode.eqNullSafe(AUDIT), NO_ACTION),
        (has_category("SSN"), "mask_ssn"),
        (has_category("Phone/Fax"), "mask_phone"),
        (has_category("Date"), "year"),
        (has_category("Name"), _by_mode(mode, "initial", "redact")),
        (has_category("ZIP"), "zip_prefix"),
        (has_category("Geographic"), _by_mode(mode, geo_action, "redact")),
        (has_category(*ID_CATEGORIES), _by_mode(mode, "token_short", "token_full")),
        (F.col("confidence") == HIGH, _by_mode(mode, PASSTHROUGH, "redact")),
    ]
    return findings.withColumn(
        "mask_action", case_when(precedence).otherwise(PASSTHROUGH)
    )


def apply_action(text: Column, action: Column, mode: Column) -> Column:
    """Mask ``text`` using a per-row ``action``, as needed when masking data with many schemas in one job."""
    masked = case_by_key(
        action, {name: mask_fn(text, mode) for name, mask_fn in _MASK_FUNCTIONS.items()}
    )
    return F.when(action.isin(NO_ACTION, PASSTHROUGH), text).otherwise(masked)


def mask_table(
    df: DataFrame,
    findings: DataFrame,
    mode: str = FULL,
    unscanned: Collection[str] = (),
) -> DataFrame:
    """Mask a batch or streaming DataFrame using its findings, preserving column names, column order and all rows.

    Actions are resolved once per column, so the result is a single projection with no shuffle. Masked columns
    become strings; all others keep their type and values. Every column must have a finding or be listed in
    ``unscanned``, so that a column missed by the scan is never silently left unmasked.
    """
    mode_col = F.lit(validate_mode(mode))
    actions = resolve_actions(findings.withColumn("mask_mode", mode_col)).select(
        "column_name", "mask_action"
    )
    action_by_column = dict(actions.collect())
    unknown_columns = sorted(set(action_by_column) - set(df.columns))
    if unknown_columns:
        raise ValueError(
            f"the findings belong to another table; it has no columns {unknown_columns}"
        )
    unclassified_columns = sorted(
        set(df.columns) - set(action_by_column) - set(unscanned)
    )
    if unclassified_columns:
        raise ValueError(
            f"the findings say nothing about the columns {unclassified_columns}"
        )
    mask_exprs = {
        field.name: _MASK_FUNCTIONS[action_by_column[field.name]](
            as_text(field), mode_col
        )
        for field in df.schema
        if action_by_column.get(field.name) in _MASK_FUNCTIONS
    }
    if mask_exprs and _exceeds_codegen_limit(
        len(df.columns), [action_by_column[name] for name in mask_exprs]
    ):
        # A lambda in the projection disables whole-stage codegen, so Spark generates several short methods instead.
        first_column = next(iter(mask_exprs))
        mask_exprs[first_column] = bind_once(
            mask_exprs[first_column], lambda value: value
        )
    return df.withColumns(mask_exprs)


def preview_table(
    df: DataFrame, findings: DataFrame, order_by: str, row_count: int = 5
) -> DataFrame:
    """Preview the raw and masked values of the first ``row_count`` rows, ordered by the unique key ``order_by``.

    Only columns with findings are included. Returns one row per cell with ``row_key``, ``column_no``,
    ``column_name``, ``value_before``, ``value_generalize`` and ``value_full``.
    """
    cells = (
        F.struct(
            F.lit(field.name).alias("column_name"), as_text(field).alias("value_before")
        )
        for field in df.schema
        if field.name != order_by
    )
    row_key = F.col(quoted(order_by)).alias("row_key")
    preview = take_first_rows(df, order_by, row_count).select(
        row_key, F.inline(F.array(*cells))
    )
    modes = (GENERALIZE, FULL)
    for mode in modes:
        findings = resolve_actions(
            findings.withColumn("mask_mode", F.lit(mode))
        ).withColumnRenamed("mask_action", mode)
    masked = (
        apply_action(F.col("value_before"), F.col(mode), F.lit(mode)).alias(
            f"value_{mode}"
        )
        for mode in modes
    )
    return preview.join(findings, "column_name").select(
        "row_key", "column_no", "column_name", "value_before", *masked
    )


def _exceeds_codegen_limit(column_count: int, actions: list[str]) -> bool:
    """Return whether the single method Spark generates for a projection could exceed 8000 bytes of bytecode.

    The JVM does not JIT-compile methods that large, which makes masking five times slower. Each column takes up
    to 150 bytes, and each mask other than redaction up to 1000 more.
    """
    return 150 * column_count + 1000 * (len(actions) - actions.count("redact")) > 8000


def _by_mode(mode: Column, generalize_value: Column | str, full_value: str) -> Column:
    return F.when(mode == GENERALIZE, generalize_value).otherwise(full_value)
