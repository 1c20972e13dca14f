"""Detect PHI columns from their names and value patterns.

The operators take values in long format, one row per non-missing ``value``, so that a single job can scan any
number of columns from any number of datasets. ``column_key`` lists the fields that identify a column.

The output is the findings, one row per column: ``phi_types`` and ``methods`` (arrays), ``confidence`` and
``flagged``. Scores, masks and reports are all derived from findings, which may be stored or edited first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartveil.functions.patterns import match_keyword_categories, matches
from chartveil.functions.text import matching_labels, normalize_text
from chartveil.operators.skew import parallelism
from chartveil.rules import HIGH, LOW, MEDIUM, RuleSet

FINDING_DDL = (
    "phi_types array<string>, methods array<string>, confidence string, flagged boolean"
)
FINDING_COLUMNS = ("phi_types", "methods", "confidence", "flagged")

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_SMALL_SAMPLE_SIZE = 1000


def take_first_values(
    values: DataFrame, column_key: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` values of each column, numbered by ``sample_no``.

    Spark applies the window group limit before the shuffle, so each task sends at most ``limit`` values per column.
    That optimization only applies up to a session threshold, which this function raises if needed. Large samples
    are first limited within several buckets, so that no single task receives ``limit`` values from every other task.
    """

    def limit_per_group(df: DataFrame, *extra_keys: Column) -> DataFrame:
        sample_no = F.row_number().over(
            Window.partitionBy(*column_key, *extra_keys).orderBy(order_by)
        )
        return df.withColumn("sample_no", sample_no).where(F.col("sample_no") <= limit)

    spark = values.sparkSession
    if limit > int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        spark.conf.set(_WINDOW_GROUP_LIMIT_CONF, limit)
    if limit > _SMALL_SAMPLE_SIZE:
        values = limit_per_group(values, F.spark_partition_id() % parallelism(spark))
    return limit_per_group(values)


def sample_values(
    values: DataFrame, column_key: Sequence[str], order_by: str, rules: RuleSet
) -> DataFrame:
    """Return the first ``rules.sample_size`` values of each column, or all values if no sample size is set."""
    return (
        values
        if rules.sample_size is None
        else take_first_values(values, column_key, order_by, rules.sample_size)
    )


def count_matches(
    values: DataFrame, column_key: Sequence[str], rules: RuleSet
) -> DataFrame:
    """Count the values (``sample_size``) and per-pattern matches (``match_counts``) of each non-empty column."""
    normalized = values.select(
        *column_key, normalize_text(F.col("value")).alias("value")
    )
    value = F.col("value")
    counts = F.array(
        *(F.count_if(matches(value, pattern)) for pattern in rules.patterns.values())
    )
    return normalized.groupBy(*column_key).agg(
        F.count("*").alias("sample_size"),
        counts.cast("array<bigint>").alias("match_counts"),
    )


def explode_pattern_matches(
    match_stats: DataFrame, column_key: Sequence[str], rules: RuleSet
) -> DataFrame:
    """Explode match counts into one row per column and pattern, with a ``match_rate`` and a ``hit`` flag."""
    counts = F.coalesce("match_counts", F.array_repeat(F.lit(0), len(rules.patterns)))
    entries = F.explode(F.map_from_arrays(F.lit(list(rules.patterns)), counts)).alias(
        "category", "match_count"
    )
    return (
        match_stats.select(
            *column_key, F.zeroifnull("sample_size").alias("sample_size"), entries
        )
        .select(*column_key, "category", "sample_size", "match_count")
        .withColumn("match_rate", F.try_divide("match_count", "sample_size"))
        .withColumn("hit", F.col("match_count") >= _min_required_matches(rules))
    )


def compute_pattern_hits(
    columns: DataFrame,
    match_stats: DataFrame,
    column_key: Sequence[str],
    rules: RuleSet,
) -> DataFrame:
    """Apply ``explode_pattern_matches`` to all ``columns``, including those with no values."""
    return explode_pattern_matches(
        columns.join(match_stats, list(column_key), "left"), column_key, rules
    )


def classify_columns(
    columns: DataFrame,
    match_stats: DataFrame,
    column_key: Sequence[str],
    rules: RuleSet,
) -> DataFrame:
    """Add findings and ``sample_size`` to ``columns``, which must include ``column_name``.

    Confidence is High when both the name and the values indicate an identifier, even of different categories,
    and Medium when only one does. A column missing from ``match_stats`` is classified by name alone.
    """
    counts = F.col("match_counts")
    min_matches = _min_required_matches(rules)
    hits = matching_labels(
        {
            category: F.get(counts, i) >= min_matches
            for i, category in enumerate(rules.patterns)
        }
    )
    name_matches = columns.withColumn(
        "_by_name", match_keyword_categories(F.col("column_name"), rules)
    )
    value_matches = match_stats.select(
        *column_key, "sample_size", hits.alias("_by_value")
    )

    value_categories = F.coalesce("_by_value", F.array())
    name_hit = F.size("_by_name") > 0
    value_hit = F.size(value_categories) > 0
    findings = {
        "sample_size": F.coalesce("sample_size", F.lit(0)),
        "phi_types": F.array_union("_by_name", value_categories),
        "methods": matching_labels({"keyword": name_hit, "regex": value_hit}),
        "confidence": F.when(name_hit & value_hit, HIGH)
        .when(name_hit | value_hit, MEDIUM)
        .otherwise(LOW),
        "flagged": name_hit | value_hit,
    }
    return (
        name_matches.join(value_matches, list(column_key), "left")
        .withColumns(findings)
        .drop("_by_name", "_by_value")
    )


def _min_required_matches(rules: RuleSet) -> Column:
    """Return the match count required for a hit. It is at least one, so an empty sample never hits."""
    return F.greatest(F.col("sample_size") * rules.threshold, F.lit(1.0))


def flag_baseline_differences(
    findings: DataFrame, baseline: DataFrame, column_key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col`` to ``findings``, true where the categories or confidence differ from ``baseline``."""
    classification = F.struct("phi_types", "confidence")
    joined = findings.join(
        baseline.select(*column_key, classification.alias("_baseline")),
        list(column_key),
        "left",
    )
    return joined.withColumn(
        flag_col, ~classification.eqNullSafe(F.col("_baseline"))
    ).drop("_baseline")


def split_findings(findings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split findings into flagged and unflagged columns."""
    return findings.where("flagged"), findings.where("NOT flagged")


def has_category(*categories: str) -> Column:
    """Return a predicate that is true when a finding has any of ``categories``."""
    if len(categories) == 1:
        return F.array_contains("phi_types", categories[0])
    return F.arrays_overlap("phi_types", F.lit(list(categories)))


def flatten_findings(findings: DataFrame) -> DataFrame:
    """Convert ``phi_types`` and ``methods`` to comma-separated strings for display and flat-file export."""
    return findings.withColumns(
        {name: F.array_join(name, ", ") for name in ("phi_types", "methods")}
    )
