"""Mask streaming intake forms using precomputed findings, and monitor for identifiers those findings missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartveil.functions.text import quoted
from chartveil.operators.actions import mask_table
from chartveil.operators.detection import count_matches, explode_pattern_matches
from chartveil.operators.table_scan import unpivot_text_values
from chartveil.rules import DEFAULT_RULES, FULL, RuleSet
from chartveil.sources.csv import nullify_missing_values
from chartveil.sources.store import StoredTable
from chartveil.streaming.sinks import build_foreach_batch_writer

_COUNTS_DDL = """
    submitted_day date, column_name string, category string, value_count bigint, match_count bigint, alert boolean
"""


class FormMasking:
    """Appends masked forms to a Parquet directory. The job is stateless and does not shuffle.

    The output contains only ``form_no`` and the columns that have a finding. Findings are never recomputed, so
    each column is masked consistently across micro-batches.
    """

    def __init__(self, findings: DataFrame, folder: str, mode: str = FULL) -> None:
        self._findings = findings
        self._columns = [
            name
            for _, name in sorted(findings.select("column_no", "column_name").collect())
        ]
        self._folder = folder
        self._mode = mode

    def __call__(self, forms_df: DataFrame) -> DataStreamWriter:
        cleaned_df = nullify_missing_values(
            forms_df.select("form_no", *self._columns), self._columns
        )
        writer = mask_table(
            cleaned_df, self._findings, self._mode, unscanned=["form_no"]
        ).writeStream.format("parquet")
        return writer.options(
            path=f"{self._folder}/masked",
            checkpointLocation=f"{self._folder}/checkpoint",
        )

    def read(self) -> DataFrame:
        """Read the masked forms from all committed micro-batches."""
        schema = ", ".join(
            ["form_no bigint", *(f"{quoted(name)} string" for name in self._columns)]
        )
        return self._findings.sparkSession.read.schema(schema).parquet(
            f"{self._folder}/masked"
        )


class PatternMonitor:
    """Counts daily pattern matches per column and alerts when an unflagged column reaches the match threshold.

    There is no watermark, because a form counts toward its submission date however late it arrives. The state
    still stays small: one row of counters per day and column.
    """

    def __init__(
        self, findings: DataFrame, folder: str, rules: RuleSet = DEFAULT_RULES
    ) -> None:
        key_columns = ["submitted_day", "column_name", "category"]
        self.counts = StoredTable(
            findings.sparkSession, f"{folder}/daily_counts", _COUNTS_DDL, key_columns
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._flagged = dict(findings.select("column_name", "flagged").collect())
        self._rules = rules

    def __call__(self, forms_df: DataFrame) -> DataStreamWriter:
        dated_df = forms_df.where("submitted_at IS NOT NULL").withColumn(
            "submitted_day", F.to_date("submitted_at")
        )
        is_unflagged = F.col("column_name").isin(
            [name for name, flagged in self._flagged.items() if not flagged]
        )
        group_keys = ["submitted_day", "column_name"]
        values_df = unpivot_text_values(
            dated_df, ["submitted_day"], sorted(self._flagged)
        )
        daily_counts_df = (
            explode_pattern_matches(
                count_matches(values_df, group_keys, self._rules),
                group_keys,
                self._rules,
            )
            .where("match_count > 0")
            .withColumns(
                {
                    "value_count": F.col("sample_size"),
                    "alert": is_unflagged & F.col("hit"),
                }
            )
        )
        return build_foreach_batch_writer(
            daily_counts_df, self._checkpoint, self.counts.merge, self.counts
        ).outputMode("update")
