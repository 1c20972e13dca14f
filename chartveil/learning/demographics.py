"""Synthetic patients that follow the demographics of the masked patients table, for use as realistic test data.

The model is two frequency tables, birth year by gender and state by ZIP region, assumed to be independent
of each other. A sampled row combines one entry from each, so it does not represent any particular patient.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.functions.draws import RowRandom
from chartveil.operators.numbering import add_running_total
from chartveil.operators.skew import parallelism

FACTORS = {"person": ("birth_year", "gender"), "place": ("state", "zip_region")}

# Enough range join blocks to keep a large cluster busy, even when a frequency table has few entries.
_MIN_BLOCKS = 20_000


def learn_distribution(masked_patients: DataFrame) -> dict[str, DataFrame]:
    """Build a frequency table per factor, counting ``patients`` per combination of values. Tokens are not retained."""
    return {
        factor: masked_patients.groupBy(*columns).agg(F.count("*").alias("patients"))
        for factor, columns in FACTORS.items()
    }


def sample_patients(
    distribution: Mapping[str, DataFrame], num_rows: int | None = None, seed: int = 42
) -> DataFrame:
    """Sample ``num_rows`` independent rows numbered by ``synthetic_id``; defaults to the source patient count.

    The output is deterministic for a given seed and distribution.
    """
    table_stats = {
        factor: freq_df.selectExpr("count(*)", "sum(patients)").first()
        for factor, freq_df in distribution.items()
    }
    population = max(num_patients or 0 for _, num_patients in table_stats.values())
    if num_rows and not population:
        raise ValueError("nothing can be drawn from an empty register")
    spark = distribution["person"].sparkSession
    last_id = population if num_rows is None else num_rows
    df = spark.range(1, last_id + 1, numPartitions=parallelism(spark)).toDF(
        "synthetic_id"
    )
    for factor, (num_entries, _) in table_stats.items():
        random_index = RowRandom(seed, "synthetic_id").integer(
            factor, 1, max(population, 1)
        )
        block_size = population // max(num_entries, _MIN_BLOCKS) + 1
        df = _lookup_by_cumulative_count(
            df, random_index, distribution[factor], FACTORS[factor], block_size
        )
    return df


def _lookup_by_cumulative_count(
    df: DataFrame,
    random_index: Column,
    freq_df: DataFrame,
    columns: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Add the ``columns`` of the ``freq_df`` entry whose cumulative count range contains each row's ``random_index``.

    Each entry covers a range as long as its count. The range join runs as an equi-join on fixed-size index
    blocks: rows are spread evenly over the blocks even if one entry dominates, and a block holds about two entries.
    """
    ranges = (
        add_running_total(freq_df, columns, F.col("patients"), "last")
        .withColumn("first", F.expr("last - patients + 1"))
        .withColumn(
            "block",
            F.expr(f"explode(sequence(first DIV {block_size}, last DIV {block_size}))"),
        )
    )
    samples = df.withColumn("ticket", random_index).withColumn(
        "block", F.expr(f"ticket DIV {block_size}")
    )
    return (
        samples.join(ranges, "block")
        .where("ticket BETWEEN first AND last")
        .select(*df.columns, *columns)
    )
