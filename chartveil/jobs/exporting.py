"""Export related tables as CSV, with one subdirectory per table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartveil.jobs.together import map_concurrently
from chartveil.sources.csv import write_csv
from chartveil.sources.synthetic import SyntheticRegister


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, str]:
    """Export each table to a subdirectory named after it, and return the output paths by table name."""
    return dict(
        zip(
            tables,
            map_concurrently(
                spark,
                lambda name: write_csv(tables[name], f"{output_dir}/{name}"),
                tables,
            ),
        )
    )


def export_synthetic_register(
    spark: SparkSession,
    output_dir: str,
    count: int,
    seed: int = 42,
    as_of: date | None = None,
) -> dict[str, str]:
    """Export ``count`` synthetic patients with their medical records and insurance."""
    return export_tables(
        spark,
        SyntheticRegister(spark, count, seed, as_of or date.today()).tables(),
        output_dir,
    )
