"""Incrementally update each upload's score as its rows arrive, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartveil.functions.patterns import matches
from chartveil.functions.text import normalize_text
from chartveil.operators.detection import classify_columns, take_first_values
from chartveil.operators.scoring import score_datasets
from chartveil.operators.skew import RowFilter, narrowed
from chartveil.operators.uploads import UPLOAD_COLUMN_KEY, Uploads, explode_headers
from chartveil.rules import DEFAULT_RULES, RuleSet
from chartveil.sources.store import StoredTable
from chartveil.streaming.sinks import build_foreach_batch_writer

_SCORES_DDL = "upload_id bigint, row_count bigint, high_count int, medium_count int, score int, grade string"
_SAMPLES_DDL = """
    upload_id bigint, column_no int, sample array<struct<row_no: bigint, matched: array<int>>>,
    sample_size int, match_counts array<int>
"""


class UploadScores:
    """Upserts ``scores`` after each micro-batch for the uploads in that batch.

    The state for each column is a sample: its lowest row numbers and the patterns matched by the values in
    those rows. The sample is bounded in size, stores no cell values, and lets a late-arriving row with a lower
    row number evict an existing entry.
    """

    def __init__(
        self, headers: DataFrame, folder: str, rules: RuleSet = DEFAULT_RULES
    ) -> None:
        if rules.sample_size is None:
            raise ValueError("the rules need a sample size")
        self.scores = StoredTable(
            headers.sparkSession, f"{folder}/scores", _SCORES_DDL, ["upload_id"]
        )
        self._samples = StoredTable(
            headers.sparkSession, f"{folder}/samples", _SAMPLES_DDL, UPLOAD_COLUMN_KEY
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._headers = headers
        self._rules = rules

    def __call__(self, rows: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(
            rows, self._checkpoint, self._update, self.scores
        )

    def _update(self, batch_df: DataFrame, label: str) -> None:
        upload_filter = narrowed(batch_df.select("upload_id"))
        self._samples.merge(self._resample(batch_df, upload_filter), label)
        self.scores.merge(self._rescore(batch_df, upload_filter), label)

    def _resample(self, batch_df: DataFrame, upload_filter: RowFilter) -> DataFrame:
        """Return the updated sample and match counts for each column that has values in this batch."""
        sample_size = self._rules.sample_size
        value = F.col("value")
        patterns = list(enumerate(self._rules.patterns.values()))
        matched_indices = F.array_compact(
            F.array(
                *(F.when(matches(value, pattern), index) for index, pattern in patterns)
            )
        )
        new_entries_df = (
            take_first_values(
                Uploads(self._headers, batch_df).values(),
                UPLOAD_COLUMN_KEY,
                "row_no",
                sample_size,
            )
            .withColumn("value", normalize_text(value))
            .select(
                *UPLOAD_COLUMN_KEY,
                F.struct(
                    "row_no", matched_indices.cast("array<int>").alias("matched")
                ).alias("entry"),
            )
            .groupBy(*UPLOAD_COLUMN_KEY)
            .agg(F.collect_list("entry").alias("arrived"))
        )
        match_counts = F.array(
            *(
                F.expr(
                    f"size(filter(sample, entry -> array_contains(entry.matched, {index})))"
                )
                for index, _ in patterns
            )
        )
        return (
            new_entries_df.join(
                self._samples.read(upload_filter), list(UPLOAD_COLUMN_KEY), "left"
            )
            .withColumn(
                "sample",
                F.expr(
                    f"slice(sort_array(concat(arrived, coalesce(sample, array()))), 1, {sample_size})"
                ),
            )
            .withColumns(
                {"sample_size": F.size("sample"), "match_counts": match_counts}
            )
        )

    def _rescore(self, batch_df: DataFrame, upload_filter: RowFilter) -> DataFrame:
        """Return the updated row count and score for each upload in this batch that has a header."""
        row_counts_df = (
            batch_df.groupBy("upload_id")
            .count()
            .join(upload_filter(self._headers), "upload_id")
            .join(
                self.scores.read(upload_filter).select("upload_id", "row_count"),
                "upload_id",
                "left",
            )
            .withColumn("row_count", F.expr("count + zeroifnull(row_count)"))
        )
        findings_df = classify_columns(
            explode_headers(row_counts_df),
            self._samples.read(upload_filter),
            UPLOAD_COLUMN_KEY,
            self._rules,
        )
        return score_datasets(row_counts_df, findings_df, "upload_id")
