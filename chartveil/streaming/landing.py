"""Streaming validation of CSV landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartveil.operators.landing import (
    MALFORMED,
    validate_lines,
    get_distinct_data_lines,
)
from chartveil.schemas import LANDING_LINES_DDL
from chartveil.sources import files
from chartveil.sources.store import StoredTable
from chartveil.streaming.sinks import build_foreach_batch_writer

_FILE_KEY = ("file_name", "target_table")
_COUNT_CONDITIONS = {
    "line_count": "true",
    "valid_count": "reason IS NULL",
    "invalid_count": f"reason <> '{MALFORMED}'",
    "malformed_count": f"reason = '{MALFORMED}'",
}


class LandingValidation:
    """Routes valid lines to ``staging`` and rejected lines to ``quarantine``, and counts both per file.

    Key checks are left to the load job, which reads ``staging``. A line can be redelivered at any time, so the
    deduplication state retains every ``line_id``; run the job with the RocksDB state store.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        files.make_private_folder(spark, folder)
        self.staging = StoredTable(spark, f"{folder}/staging", LANDING_LINES_DDL)
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", f"{LANDING_LINES_DDL}, reason string"
        )
        column_defs = [f"{name} string" for name in _FILE_KEY] + [
            f"{name} bigint" for name in _COUNT_CONDITIONS
        ]
        self._batch_counts = StoredTable(
            spark, f"{folder}/counts", ", ".join(column_defs)
        )
        self._checkpoint = f"{folder}/checkpoint"

    def __call__(self, lines_df: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(
            validate_lines(get_distinct_data_lines(lines_df)),
            self._checkpoint,
            self._route,
            self._batch_counts,
        )

    def counts(self) -> DataFrame:
        """Return the cumulative total, valid, invalid and malformed line counts per file."""
        return (
            self._batch_counts.read()
            .groupBy(*_FILE_KEY)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_CONDITIONS))
        )

    def _route(self, batch_df: DataFrame, label: str) -> None:
        batch_df.persist()
        try:
            self.staging.append(batch_df.where("reason IS NULL"), label)
            self.quarantine.append(batch_df.where("reason IS NOT NULL"), label)
            count_exprs = (
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            )
            self._batch_counts.append(
                batch_df.groupBy(*_FILE_KEY).agg(*count_exprs), label
            )
        finally:
            batch_df.unpersist()
