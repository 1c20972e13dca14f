"""Approximate profiling with sketches and samples, for cases where exact results would shuffle every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions.draws import RowRandom
from chartveil.functions.periods import period_year
from chartveil.functions.text import normalize_text
from chartveil.functions.tokens import token_sha256
from chartveil.operators.detection import count_matches, compute_pattern_hits
from chartveil.operators.skew import parallelism
from chartveil.operators.table_scan import unpivot_text_values
from chartveil.operators.uploads import UPLOAD_COLUMN_KEY, Uploads
from chartveil.rules import DEFAULT_RULES, RuleSet
from chartveil.sources.tables import create_local_df

# HyperLogLog with 2^13 buckets: at most 8 kB per sketch, and a standard error of 1.2%.
SKETCH_BITS = 13

# By Hoeffding's inequality, this sample size gives an error above 0.03 with probability at most 1 in 30 million.
RATE_SAMPLE_SIZE = 10_000


def estimate_column_cardinality(uploads: Uploads, findings: DataFrame) -> DataFrame:
    """Return each upload column's exact ``value_count`` and approximate count of distinct normalized values."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(normalize_text(F.col("value"))), SKETCH_BITS)
    counts = (
        uploads.values()
        .groupBy(*UPLOAD_COLUMN_KEY)
        .agg(
            F.count("*").alias("value_count"),
            F.hll_sketch_estimate(sketch).alias("estimate"),
        )
    )
    column_stats = findings.join(counts, list(UPLOAD_COLUMN_KEY), "left").fillna(
        0, ["value_count", "estimate"]
    )
    return column_stats.selectExpr(
        *UPLOAD_COLUMN_KEY,
        "flagged",
        "value_count",
        "least(estimate, value_count) AS distinct_estimate",
    )


def estimate_match_rates(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    rules: RuleSet = DEFAULT_RULES,
    sample_size: int = RATE_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Estimate each text column's match rate per pattern from a uniform sample of about ``sample_size`` values.

    Values are counted first so that sparse columns get as large a sample as dense ones; the per-column counts
    are broadcast. Sampling is based on a hash of the unique ``key``, which makes the estimates deterministic.
    """
    values = unpivot_text_values(df, [key], columns)
    totals = dict(values.groupBy("column_name").count().collect())
    total_rows = [(name, totals.get(name, 1)) for name in columns]
    totals_df = create_local_df(
        df.sparkSession, total_rows, "column_name string, total bigint"
    )
    is_sampled = (
        RowRandom(seed, key).integer(F.col("column_name"), 1, F.col("total"))
        <= sample_size
    )
    match_stats = count_matches(
        values.join(F.broadcast(totals_df), "column_name").where(is_sampled),
        ["column_name"],
        rules,
    )
    return compute_pattern_hits(
        totals_df, match_stats, ["column_name"], rules
    ).selectExpr(
        "column_name",
        "category",
        "match_rate AS rate_estimate",
        "sample_size AS values_examined",
    )


def medication_sketches(masked_records: DataFrame) -> DataFrame:
    """Compute the ``record_count`` and a mergeable HLL ``sketch`` of patients per medication and year."""
    valid_records = masked_records.where(
        "patient_token IS NOT NULL AND medication IS NOT NULL AND admissions_period IS NOT NULL"
    )
    return valid_records.groupBy(
        "medication", period_year(F.col("admissions_period")).alias("admission_year")
    ).agg(
        F.count("*").alias("record_count"),
        F.hll_sketch_agg("patient_token", SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct patients per medication, both by year and across all years (null year)."""
    grouped = sketches.groupingSets(
        [["medication", "admission_year"], ["medication"]],
        "medication",
        "admission_year",
    )
    return grouped.agg(
        F.sum("record_count").alias("record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patient_estimate"),
    )


def find_frequent_tokens(identifiers: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the tokens of the heavy hitters in each identifier column.

    Every value in more than ``min_share`` of its column's rows is included, and none in fewer than half that.
    A single pass builds a fixed number of frequent-items sketches. The count error is below a tenth of
    ``min_share``, so a threshold halfway between the two bounds satisfies both. Only values above the threshold
    are hashed.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("value"),
        F.lit(round(2 / min_share)),
        F.lit(round(40 / min_share)),
    )
    return (
        identifiers.coalesce(parallelism(identifiers.sparkSession))
        .groupBy("id_column")
        .agg(F.count("*").alias("total"), top_k.alias("top"))
        .select("id_column", "total", F.inline("top"))
        .where(F.col("count") > F.col("total") * (0.75 * min_share))
        .select(
            "id_column",
            token_sha256(F.col("item")).alias("token"),
            F.col("count").alias("count_estimate"),
        )
    )
