"""PHI detection for tables with a known schema.

Findings have one row per column, regardless of table size. They are computed once and returned as a small
local DataFrame, so that scoring, masking and reporting do not rescan the table.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from chartveil.functions.text import as_text, missing_to_null, quoted
from chartveil.operators.detection import classify_columns, count_matches, sample_values
from chartveil.operators.skew import parallelism
from chartveil.rules import DEFAULT_RULES, RuleSet
from chartveil.sources.tables import create_local_df, union_all

TABLE_COLUMN_KEY = ("table_name", "column_no")

# The first pass over a table reads this many rows per required sample value.
_LEADING_ROWS_PER_VALUE = 10


@dataclass(frozen=True)
class Dataset:
    """A table to scan.

    ``order_by`` is a unique key that defines the sampling order. Without it, storage order is used and the
    findings may depend on the file layout. ``unscanned`` columns get no finding and are therefore not masked.
    Strings matching one of the ``missing_markers`` are treated as null.
    """

    name: str
    rows: DataFrame
    order_by: str | None = None
    unscanned: Collection[str] = ()
    missing_markers: Sequence[str] = ()

    @cached_property
    def fields(self) -> dict[int, StructField]:
        """The fields to scan, keyed by 1-based ``column_no``."""
        return dict(
            enumerate(
                (
                    field
                    for field in self.rows.schema
                    if field.name not in self.unscanned
                ),
                1,
            )
        )


def scan_table(
    df: DataFrame, order_by: str | None = None, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return the findings for every column of a single table."""
    return scan_datasets([Dataset("table", df, order_by)], rules)


def scan_datasets(
    datasets: Sequence[Dataset], rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return the findings for every column of several tables, keyed by ``table_name`` and ``column_no``.

    A first pass over each table's leading rows fills the sample for most columns. A second pass scans the
    full table, pruned to the remaining sparse columns. All tables share these two jobs.
    """
    if not datasets or len({dataset.name for dataset in datasets}) < len(datasets):
        raise ValueError("give at least one dataset, and give each its own name")
    spark = datasets[0].rows.sparkSession

    match_count_dfs, fully_sampled_columns = [], set()
    if rules.sample_size is not None:
        first_pass_counts = union_all(
            _count_sample_matches(
                dataset,
                dataset.fields,
                rules,
                rules.sample_size * _LEADING_ROWS_PER_VALUE,
            )
            for dataset in datasets
        )
        full_samples = first_pass_counts.where(
            F.col("sample_size") == rules.sample_size
        ).collect()
        match_count_dfs.append(
            create_local_df(spark, full_samples, first_pass_counts.schema)
        )
        fully_sampled_columns = {
            (row.table_name, row.column_no) for row in full_samples
        }
    for dataset in datasets:
        sparse_fields = {
            column_no: field
            for column_no, field in dataset.fields.items()
            if (dataset.name, column_no) not in fully_sampled_columns
        }
        if sparse_fields or not match_count_dfs:
            match_count_dfs.append(_count_sample_matches(dataset, sparse_fields, rules))

    columns = create_local_df(
        spark,
        [
            (dataset.name, column_no, field.name)
            for dataset in datasets
            for column_no, field in dataset.fields.items()
        ],
        "table_name string, column_no int, column_name string",
    )
    findings = classify_columns(
        columns, union_all(match_count_dfs), TABLE_COLUMN_KEY, rules
    )
    return create_local_df(spark, findings.collect(), findings.schema)


def unpivot_text_values(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot the string ``columns`` into ``column_name`` and ``value`` rows, dropping missing values."""
    values = df.unpivot(
        list(id_columns), [quoted(name) for name in columns], "column_name", "value"
    )
    return values.where(F.isnotnull(missing_to_null()(F.col("value"))))


def take_first_rows(df: DataFrame, order_by: str, count: int) -> DataFrame:
    """Return the ``count`` rows with the lowest values of the unique key ``order_by``.

    Coalescing to a fixed number of partitions keeps the final merge independent of table size. For an integer
    key, the cutoff is computed from the key alone and pushed down to the scan, so the other columns are only
    read where needed.
    """
    key = F.col(quoted(order_by))
    first_rows = df.coalesce(parallelism(df.sparkSession)).orderBy(key).limit(count)
    if isinstance(df.schema[order_by].dataType, IntegralType):
        return df.where(key <= first_rows.select(F.max(key)).scalar())
    return first_rows


def _count_sample_matches(
    dataset: Dataset,
    fields: Mapping[int, StructField],
    rules: RuleSet,
    row_limit: int | None = None,
) -> DataFrame:
    position = (
        F.col(quoted(dataset.order_by))
        if dataset.order_by
        else F.struct(F.monotonically_increasing_id())
    )
    df = dataset.rows.withColumn("_position", position)
    if row_limit is not None:
        df = take_first_rows(df, "_position", row_limit)
    string_values = F.array(*map(as_text, fields.values())).cast("array<string>")
    values = df.select(
        "_position", F.posexplode(string_values).alias("index", "value")
    ).where(F.isnotnull(missing_to_null(dataset.missing_markers)(F.col("value"))))
    return count_matches(
        sample_values(values, ["index"], "_position", rules), ["index"], rules
    ).select(
        F.lit(dataset.name).alias("table_name"),
        F.get(F.lit(list(fields)).cast("array<int>"), "index").alias("column_no"),
        "sample_size",
        "match_counts",
    )
