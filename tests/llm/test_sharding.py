from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from chartveil.llm import sharding
from chartveil.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from chartveil.sources.tables import create_local_df
from tests.helpers import get_query_plan, collect_sorted_rows, settings
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_multiset,
)

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("width", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_adjacent_steps(spark, width, bits):
    names = [f"x{axis}" for axis in range(width)]
    grid = create_local_df(
        spark,
        product(range(1 << bits), repeat=width),
        ", ".join(f"{name} int" for name in names),
    )
    cells = collect_sorted_rows(
        grid.select(hilbert_index([F.col(name) for name in names], bits), *names)
    )
    assert [cell[0] for cell in cells] == list(range(1 << bits * width))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(cells)
    )


@pytest.mark.parametrize("count", [0, 3, 503])
def test_shards_are_balanced_contiguous_hilbert_ranges(spark, tmp_path, count):
    rng = random.Random(count)
    rows = [
        (
            doc_id,
            *map(
                rng.choice,
                (EDGE_CASE_TEXTS, ["en", "de", None], ["a", None], [1, None, 70]),
            ),
        )
        for doc_id in range(count)
    ]
    rows += (
        [(None, "x" * 500_000, None, None, None), *rows[:1] * (count // 3)]
        if count
        else []
    )
    extra_columns = {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, "slot")}
    documents = create_local_df(spark, rows, DOCUMENTS_DDL).withColumns(extra_columns)
    written_df = write_shards(assign_shards(documents, 7), str(tmp_path / "shards"))

    assert collect_multiset(written_df, *documents.columns[:5], "key") == Counter(
        (*row, "key") for row in rows
    )
    positions = collect_sorted_rows(written_df, "shard", "slot", "curve_index")
    sizes = [sum(position[0] == shard for position in positions) for shard in range(7)]
    assert max(sizes) - min(sizes) <= 1
    assert [position[:2] for position in positions] == [
        (shard, slot) for shard in range(7) for slot in range(sizes[shard])
    ]
    assert all(prev[2] <= curr[2] for prev, curr in pairwise(positions))


def test_filter_on_any_dimension_prunes_most_shards_regardless_of_partitioning(spark):
    grid = spark.range(64 * 64).selectExpr(
        "id AS doc_id", "'t' AS text", "exp(id % 64) AS x", "string(id DIV 64) AS y"
    )
    sharded_df = assign_shards(grid, 16, ["x", "y"], bits=4)
    shard_bounds = compute_shard_bounds(sharded_df, ["x", "y"]).collect()
    assert (
        sum(bounds.lowest.x <= 5000 <= bounds.highest.x for bounds in shard_bounds) == 4
    )
    assert (
        sum(bounds.lowest.y <= "42" <= bounds.highest.y for bounds in shard_bounds) == 4
    )
    assert not any(
        keyword in get_query_plan(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    assert get_query_plan(sharded_df, "simple").count("Exchange") == 1
    with settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert collect_multiset(
            assign_shards(grid.repartition(3), 16, ["x", "y"], bits=4)
        ) == collect_multiset(sharded_df)


def test_large_corpus_is_sorted_across_more_partitions_even_within_one_cell(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "RUN_BYTES", 50_000)
    documents = spark.range(2000).selectExpr(
        "id AS doc_id", "repeat('t', 936) AS text", "'en' AS lang"
    )
    assignments = (
        assign_shards(documents, 4, ["lang"])
        .select("shard", "slot", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in assignments) == list(product(range(4), range(500)))
    assert max(Counter(row[2] for row in assignments).values()) <= 52
