"""De-identify a table or CSV file for sharing: detect, mask, export and report.

Each run writes three output subdirectories: ``data`` (masked CSV), ``findings`` (Parquet) and ``report`` (JSON).
A review writes only the last two. The input is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.text import MISSING_MARKERS, quoted
from chartveil.jobs.together import map_concurrently
from chartveil.operators.actions import mask_table, preview_table
from chartveil.operators.detection import FINDING_DDL
from chartveil.operators.reports import build_compliance_reports
from chartveil.operators.table_scan import Dataset, scan_datasets
from chartveil.rules import AUDIT, DEFAULT_RULES, FULL, RuleSet, validate_mode
from chartveil.sources import commits
from chartveil.sources.csv import (
    get_original_header,
    nullify_missing_values,
    read_csv,
    write_csv,
)
from chartveil.sources.store import StoredTable
from chartveil.sources.tables import create_local_df

_FILE_POSITION = "_file_position"


@dataclass(frozen=True)
class DeidentificationResult:
    """Outputs of a run: the ``masked`` rows, the path of their CSV export, the findings and the report."""

    masked: DataFrame
    data_path: str
    findings: DataFrame
    report: DataFrame


class ScannedCsv:
    """A CSV file with a header, or a directory of files with the same schema, parsed once along with its ``findings``.

    Values are sampled in file order unless ``row_key`` names an integer column to order by. That column is
    preserved and not scanned. Pass reviewed or previously saved ``findings`` to skip the scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        *,
        row_key: str | None = None,
        rules: RuleSet = DEFAULT_RULES,
        findings: DataFrame | None = None,
        name: str | None = None,
    ) -> None:
        order_col = row_key or _FILE_POSITION
        df = read_csv(spark, source, (), position_column=None if row_key else order_col)
        self._header = get_original_header(df if row_key else df.drop(order_col))
        if row_key:
            key = F.col(quoted(row_key))
            invalid_key_error = F.raise_error(
                F.lit(f"the row key {row_key!r} is not an integer in every row")
            )
            df = df.withColumn(
                row_key, F.coalesce(key.try_cast("bigint"), invalid_key_error)
            )
        dataset = Dataset(
            name or source.rstrip("/").rpartition("/")[2],
            df,
            order_col,
            [order_col],
            MISSING_MARKERS,
        )
        self.findings = (
            scan_datasets([dataset], rules) if findings is None else findings
        )
        string_columns = [column for column in df.columns if column != order_col]
        self._dataset = replace(
            dataset, rows=nullify_missing_values(df, string_columns)
        )

    def preview(self, row_count: int = 5) -> DataFrame:
        """Return the cells of the first rows, before masking and in each masking mode. See ``preview_table``."""
        return preview_table(
            self._dataset.rows, self.findings, self._dataset.order_by, row_count
        )

    def review(self, output_dir: str) -> DataFrame:
        """Write the findings and an audit report without exporting the data, and return the report."""
        name = self._dataset.name
        findings = self.findings.withColumn("table_name", F.lit(name))
        save_findings(findings, output_dir)
        return write_reports(
            _build_report(name, self._dataset.rows.count(), findings, AUDIT),
            f"{output_dir}/report",
        )

    def release(self, output_dir: str, mode: str = FULL) -> DeidentificationResult:
        """Write the masked copy with the original header. Without a row key, rows are written in file order."""
        return release(self._dataset, self.findings, output_dir, mode, self._header)


def deidentify_csv(
    spark: SparkSession, source: str, output_dir: str, mode: str = FULL, **options
) -> DeidentificationResult:
    """De-identify a CSV file in one call. ``options`` are passed to ``ScannedCsv``."""
    validate_mode(mode)
    return ScannedCsv(spark, source, **options).release(output_dir, mode)


def deidentify_tables(
    datasets: Sequence[Dataset],
    output_dir: str,
    mode: str = FULL,
    rules: RuleSet = DEFAULT_RULES,
) -> dict[str, DeidentificationResult]:
    """De-identify each table using its own findings and write it to a subdirectory named after the table."""
    validate_mode(mode)
    findings = scan_datasets(datasets, rules)

    def deidentify_dataset(dataset: Dataset) -> tuple[str, DeidentificationResult]:
        table_findings = findings.where(F.col("table_name") == dataset.name)
        return dataset.name, release(
            dataset, table_findings, f"{output_dir}/{dataset.name}", mode
        )

    return dict(map_concurrently(findings.sparkSession, deidentify_dataset, datasets))


def release(
    dataset: Dataset,
    findings: DataFrame,
    output_dir: str,
    mode: str = FULL,
    header: Sequence[str] | None = None,
) -> DeidentificationResult:
    """Mask a dataset using ``findings`` and write the data, findings and report.

    The report is written last, so it doubles as a success marker for the other outputs.
    """
    name = dataset.name
    df = dataset.rows
    spark = dataset.rows.sparkSession
    findings = findings.withColumn("table_name", F.lit(name))
    masked = mask_table(df, findings, mode, dataset.unscanned)
    if dataset.order_by == _FILE_POSITION:
        masked = masked.orderBy(_FILE_POSITION).drop(_FILE_POSITION)
    steps = (
        lambda: write_csv(
            masked.toDF(*header) if header else masked, f"{output_dir}/data"
        ),
        lambda: _build_report(name, df.count(), findings, mode),
        lambda: save_findings(findings, output_dir),
    )
    data_path, report, _ = map_concurrently(spark, lambda step: step(), steps)
    return DeidentificationResult(
        masked, data_path, findings, write_reports(report, f"{output_dir}/report")
    )


def _build_report(
    name: str, row_count: int, findings: DataFrame, mode: str
) -> DataFrame:
    schema = (
        "table_name string, dataset_name string, row_count bigint, mask_mode string"
    )
    metadata_df = create_local_df(
        findings.sparkSession, [(name, name, row_count, mode)], schema
    )
    return build_compliance_reports(
        metadata_df, findings.withColumn("mask_mode", F.lit(mode)), "table_name"
    )


def save_findings(findings: DataFrame, output_dir: str) -> None:
    """Save a table's findings under ``output_dir``. There is only one row per column, so a single file is written."""
    findings_table(findings.sparkSession, output_dir).replace(findings.coalesce(1))


def findings_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the findings table under ``output_dir``, for review or reuse on new data."""
    schema = f"table_name string, column_no int, column_name string, {FINDING_DDL}"
    return StoredTable(spark, f"{output_dir}/findings", schema)


def write_reports(reports: DataFrame, output_dir: str) -> DataFrame:
    """Write reports as JSON Lines, overwriting previous ones, and return the written reports."""
    path = commits.write_commit(
        reports.sparkSession, reports.write.format("json"), output_dir
    )
    return reports.sparkSession.read.json(path, schema=reports.schema)
