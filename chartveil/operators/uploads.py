"""Scan and mask a landing zone of CSV files that each have their own schema.

The files are stored as rows in two tables, so a single Spark plan handles a million schemas without a job per file.
No step processes a whole file in one task because the data is skewed: one upload may hold a third of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.functions.patterns import match_pattern_categories
from chartveil.functions.text import MISSING_MARKERS, missing_to_null, normalize_text
from chartveil.operators.actions import TOKEN_ACTIONS, apply_action, resolve_actions
from chartveil.operators.detection import (
    FINDING_DDL,
    classify_columns,
    count_matches,
    take_first_values,
    sample_values,
)
from chartveil.operators.skew import lookup
from chartveil.rules import DEFAULT_RULES, RuleSet
from chartveil.sources.scratch import materialize
from chartveil.sources.tables import union_all

UPLOAD_COLUMN_KEY = ("upload_id", "column_no")
UPLOAD_FINDINGS_DDL = f"upload_id bigint, column_no int, column_name string, mask_mode string, {FINDING_DDL}"


@dataclass(frozen=True)
class Uploads:
    """A set of uploaded files.

    ``headers`` has one row per file, with ``upload_id``, ``column_names`` and the requested ``mask_mode``.
    ``rows`` has ``upload_id``, ``row_no`` and ``cells``; a row may be shorter or longer than its header.
    """

    headers: DataFrame
    rows: DataFrame
    missing_markers: Sequence[str] = MISSING_MARKERS
    staged_sample: tuple[int, DataFrame] | None = None

    def of(self, headers: DataFrame) -> Uploads:
        """Return a copy restricted to the uploads in ``headers``."""
        return replace(self, headers=headers)

    def where(self, condition: Column) -> Uploads:
        """Filter the uploads by a ``condition`` on ``upload_id``, which is also pushed down to the row scan."""
        return replace(
            self, headers=self.headers.where(condition), rows=self.rows.where(condition)
        )

    def columns(self) -> DataFrame:
        return explode_headers(self.headers)

    def values(self) -> DataFrame:
        """Return one row per non-missing cell, with its content in ``value``.

        Headers are not joined, so the result includes cells beyond the header width and rows of unknown uploads.
        These are dropped when a per-column aggregate is joined to ``columns``, which is much cheaper.
        """
        cells = _explode_with_position(
            self.rows, ["upload_id", "row_no"], F.col("cells"), "value"
        )
        return cells.where(
            F.isnotnull(missing_to_null(self.missing_markers)(F.col("value")))
        )

    def within_headers(self) -> Uploads:
        """Truncate rows to their header width and drop rows of unknown uploads."""
        widths = self.headers.select("upload_id", F.size("column_names").alias("width"))
        rows = self._rows_with(widths).select(
            "upload_id", "row_no", F.slice("cells", 1, "width").alias("cells")
        )
        return replace(self, rows=rows)

    def cells(self) -> DataFrame:
        """Return ``cell_value`` (null if missing) and ``stripped_value`` for each data row and header position."""
        rows = self._rows_with(self.headers.select("upload_id", "column_names"))
        value = missing_to_null(self.missing_markers)(
            F.try_element_at("cells", "column_no")
        )
        return (
            _explode_with_position(
                rows,
                ["upload_id", "row_no", "cells"],
                F.col("column_names"),
                "column_name",
            )
            .withColumn("cell_value", value)
            .withColumn("stripped_value", normalize_text(F.col("cell_value")))
            .drop("cells")
        )

    def with_row_counts(self) -> DataFrame:
        """Return the headers with each upload's ``row_count``."""
        counts = self.rows.groupBy("upload_id").agg(F.count("*").alias("row_count"))
        return self.headers.join(counts, "upload_id", "left").fillna(0, "row_count")

    def with_value_counts(self, columns: DataFrame) -> DataFrame:
        """Add ``value_count``, the number of non-missing cells per column, to ``columns``."""
        counts = (
            self.values()
            .groupBy(*UPLOAD_COLUMN_KEY)
            .agg(F.count("*").alias("value_count"))
        )
        return columns.join(counts, list(UPLOAD_COLUMN_KEY), "left").fillna(
            0, "value_count"
        )

    def pattern_matches(self, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
        """Return one row per cell and matching pattern ``category``. The cell value is omitted."""
        normalized = (
            self.within_headers()
            .values()
            .withColumn("value", normalize_text(F.col("value")))
        )
        category = F.explode(match_pattern_categories(F.col("value"), rules))
        return normalized.select(
            "upload_id", "row_no", "column_no", category.alias("category")
        )

    def sample(self, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
        """Return the sampled values that ``rules`` are evaluated against."""
        if (
            self.staged_sample is not None
            and self.staged_sample[0] == rules.sample_size
        ):
            return self.staged_sample[1]
        return sample_values(self.values(), UPLOAD_COLUMN_KEY, "row_no", rules)

    def sampled_once(self, rules: RuleSet = DEFAULT_RULES) -> Uploads:
        """Return a copy with the sample materialized, so that all scans with this sample size reuse it."""
        if rules.sample_size is None:
            return self
        return replace(
            self, staged_sample=(rules.sample_size, materialize(self.sample(rules)))
        )

    def evidence(self, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
        return count_matches(self.sample(rules), UPLOAD_COLUMN_KEY, rules)

    def findings(self, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
        """Return the findings for every header position, including those of uploads with no rows."""
        return classify_columns(
            self.columns(), self.evidence(rules), UPLOAD_COLUMN_KEY, rules
        )

    def masked(self, findings: DataFrame) -> Uploads:
        """Mask each upload according to its findings and the ``mask_mode`` in its header."""
        return self.masked_by(build_upload_layouts(self.headers, findings))

    def masked_by(self, layouts: DataFrame, in_order: bool = False) -> Uploads:
        """Mask the uploads using the per-column actions in ``layouts``.

        Output rows match the header width, with null for missing cells, and include a ``cells_changed`` count.
        ``in_order`` sorts each partition by upload and row, which is cheaper before masking than after it.
        """
        rows = self._rows_with(layouts.select("upload_id", "mask_mode", "layout"))
        if in_order:
            rows = rows.sortWithinPartitions("upload_id", "row_no")
        changed_count_expr = "size(filter(zip_with(before, after, (was, now) -> was <> now), differs -> differs))"
        masked_rows = self._before_and_after(rows).selectExpr(
            "upload_id",
            "row_no",
            "after AS cells",
            f"{changed_count_expr} AS cells_changed",
        )
        return Uploads(self.headers, masked_rows, missing_markers=())

    def preview(self, findings: DataFrame, row_count: int = 5) -> DataFrame:
        """Return the cells of each upload's first ``row_count`` rows, before and after masking."""
        preview_uploads = replace(
            self, rows=take_first_values(self.rows, ["upload_id"], "row_no", row_count)
        )
        rows = self._before_and_after(
            preview_uploads._rows_with(
                build_upload_layouts(self.headers, findings, "column_name")
            )
        )
        zipped_cells = F.arrays_zip(
            F.col("layout.column_name").alias("column_name"),
            F.col("before").alias("value_before"),
            F.col("after").alias("value_after"),
        )
        return (
            _explode_with_position(rows, ["upload_id", "row_no"], zipped_cells, "cell")
            .select("*", "cell.*")
            .drop("cell")
        )

    def tokenized_identifiers(self, findings: DataFrame) -> DataFrame:
        """Return the distinct ``upload_id`` and normalized ``identifier`` pairs for values that masking tokenizes."""
        actions = resolve_actions(with_current_mask_mode(self.headers, findings))
        tokenized_columns = actions.where(F.col("mask_action").isin(*TOKEN_ACTIONS))
        positions = tokenized_columns.groupBy("upload_id").agg(
            F.collect_list("column_no").alias("positions")
        )
        cells = self._rows_with(positions).select(
            "upload_id", "cells", F.explode("positions").alias("column_no")
        )
        value = missing_to_null(self.missing_markers)(
            F.try_element_at("cells", "column_no")
        )
        return (
            cells.where(F.isnotnull(value))
            .select("upload_id", normalize_text(value).alias("identifier"))
            .distinct()
        )

    def _before_and_after(self, rows: DataFrame) -> DataFrame:
        """Add ``before`` and ``after`` arrays with the original and masked value for each column in ``layout``."""
        cells = F.col("cells")
        mode = F.col("mask_mode")
        nullify_missing = missing_to_null(self.missing_markers)
        before = F.transform(
            "layout", lambda _, index: nullify_missing(F.get(cells, index))
        )
        after = F.zip_with(
            "before",
            "layout",
            lambda text, column: apply_action(text, column.mask_action, mode),
        )
        return rows.withColumn("before", before).withColumn("after", after)

    def _rows_with(self, lookup_df: DataFrame) -> DataFrame:
        return lookup(
            self.rows, lookup_df, "upload_id", spread_by="row_no", how="inner"
        )


def explode_headers(headers: DataFrame) -> DataFrame:
    """Return one row per header position. Duplicate and null names remain separate columns."""
    return _explode_with_position(
        headers, ["upload_id", "mask_mode"], F.col("column_names"), "column_name"
    )


def with_current_mask_mode(headers: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the findings for ``headers``, replacing the scan-time ``mask_mode`` with the header's current one."""
    return findings.drop("mask_mode").join(
        headers.select("upload_id", "mask_mode"), "upload_id"
    )


def build_upload_layouts(
    headers: DataFrame, findings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return ``mask_mode`` and a ``layout`` array of column actions for each upload with findings or no columns."""
    column_actions = resolve_actions(with_current_mask_mode(headers, findings)).select(
        "upload_id",
        "mask_mode",
        F.struct("column_no", "mask_action", *extra_columns).alias("column"),
    )
    empty_headers = headers.where("size(column_names) = 0").select(
        "upload_id", "mask_mode"
    )
    layout = F.sort_array(F.collect_list("column"))
    # Actions are applied by position, so a gap would apply the wrong mask to every later column.
    has_gap = F.max("column.column_no") != F.count("column")
    gap_error = F.raise_error(
        F.format_string(
            "the findings of upload %d do not cover each column once", "upload_id"
        )
    )
    grouped = union_all([column_actions, empty_headers]).groupBy(
        "upload_id", "mask_mode"
    )
    return grouped.agg(F.when(has_gap, gap_error).otherwise(layout).alias("layout"))


def explode_cells(
    rows: DataFrame, output_column: str, *extra_columns: str
) -> DataFrame:
    """Explode ``cells`` into one row per cell, including nulls, with the value in ``output_column``."""
    return _explode_with_position(
        rows, ["upload_id", "row_no", *extra_columns], F.col("cells"), output_column
    )


def _explode_with_position(
    df: DataFrame, keep_columns: Sequence[str], array: Column, output_column: str
) -> DataFrame:
    """Explode ``array`` into one row per element, with its 1-based position as ``column_no``.

    Uses ``posexplode_outer`` because Spark adds an empty-array filter for ``posexplode``, which would evaluate
    a derived array twice.
    """
    exploded = df.select(
        *keep_columns, F.posexplode_outer(array).alias("index", output_column)
    ).where("index IS NOT NULL")
    return exploded.selectExpr(*keep_columns, "index + 1 AS column_no", output_column)
