"""Compare skew-resistant operators with naive reference implementations and check the plans of key queries."""

from __future__ import annotations

import re
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from chartveil.functions.tokens import token_md5
from chartveil.jobs.publishing import migrate_release
from chartveil.operators.components import connected_components, build_edges_by_key
from chartveil.operators.detection import take_first_values
from chartveil.operators.numbering import assign_serial, add_running_total
from chartveil.operators.views import nullify_orphan_keys, view_medical_records
from chartveil.plans.catalog import discover_queries
from chartveil.sources.tables import create_local_df
from tests.helpers import get_query_plan, collect_sorted_rows, work_done


def get_largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows share one hot key and another third have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(4000).selectExpr("id AS key", "id * 2 AS value")


def test_serials_and_running_totals_follow_key_order_across_partitions(
    spark, many_partitions
):
    rng = Random(5)
    keys = [rng.randrange(-(2**63), 2**63) for _ in range(700)] + list(
        range(2**60, 2**60 + 300)
    )
    df = create_local_df(
        spark, [(key, key % 5) for key in keys], "key bigint, amount int"
    )
    keys.sort()
    assert collect_sorted_rows(
        assign_serial(df, ["key"], "serial", start=41), "serial", "key"
    ) == list(enumerate(keys, 41))
    totals_df = add_running_total(df, ["key"], F.col("amount"), "total")
    assert collect_sorted_rows(totals_df, "key", "total") == list(
        zip(keys, accumulate(key % 5 for key in keys))
    )
    assert "SinglePartition" not in get_query_plan(totals_df)


def brute_force_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = Random(6)
    nodes = rng.sample(range(-5000, 5000), 900)
    edges = [
        *pairwise(nodes[:300]),
        *((nodes[300], spoke) for spoke in nodes[300:600]),
        *((rng.choice(nodes[600:]), rng.choice(nodes[600:])) for _ in range(170)),
    ]
    components_df = connected_components(
        create_local_df(spark, zip(nodes), "id bigint"),
        "id",
        create_local_df(spark, edges + edges[:50], "a bigint, b bigint"),
    )
    assert collect_sorted_rows(components_df) == brute_force_connected_components(
        nodes, edges
    )


def test_edge_count_is_linear_in_rows_sharing_a_key(spark):
    nodes_df = spark.range(2000).selectExpr(
        "id", "if(id < 1500, 'common', NULL) AS key"
    )
    assert collect_sorted_rows(build_edges_by_key(nodes_df, "id", ["key"])) == [
        (0, node) for node in range(1, 1500)
    ]


@pytest.mark.parametrize(
    ("name", "limit"),
    [
        ("detect_columns", 50),
        ("preview", 5),
        ("riskiest_uploads", 3),
        ("top_medications", 3),
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name, limit):
    assert f"row_number(), {limit}, Partial" in get_query_plan(
        discover_queries()[name](spark, small_dir)
    )


def test_large_sample_limit_is_applied_before_shuffle(spark):
    values_df = spark.range(0, 30_000, 1, 3).selectExpr(
        "-id AS position", "id % 2 AS column"
    )
    sample_df = take_first_values(values_df, ["column"], "position", 5000)
    assert (
        "row_number(), 5000, Partial"
        in get_query_plan(sample_df, "simple").rpartition("Exchange")[2]
    )
    assert collect_sorted_rows(sample_df, "position", "sample_no") == [
        (i - 29_999, i // 2 + 1) for i in range(10_000)
    ]


def test_medical_records_view_prunes_patients_scan_to_join_key(spark, small_dir):
    assert "ReadSchema: struct<patient_id:bigint>" in get_query_plan(
        discover_queries()["view_medical_records"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "name", ["view_patients", "apply_policy", "keyword_hits", "synth_insurance"]
)
def test_row_level_queries_do_not_shuffle(spark, small_dir, name):
    assert "Exchange" not in get_query_plan(discover_queries()[name](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["read_csv", "check_column_types", "check_primary_key"]
)
def test_landing_lines_are_parsed_once(spark, small_dir, name):
    assert (
        get_query_plan(discover_queries()[name](spark, small_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize("repeated", [0, 10])
def test_nullify_orphan_keys_matches_left_join_without_broadcast(
    facts, dimension, no_broadcast, repeated
):
    parent_df = dimension.union(dimension.where(F.col("key") < repeated))
    expected_df = facts.join(parent_df, "key", "left").selectExpr(
        "id", "if(value IS NULL, NULL, key)"
    )
    assert collect_sorted_rows(
        nullify_orphan_keys(facts, parent_df, "key", "id")
    ) == collect_sorted_rows(expected_df)


def test_migration_shuffles_ids_instead_of_tokens(spark, tmp_path, no_broadcast):
    record_count = 20_000
    patients_df = spark.range(3000).toDF("patient_id")
    records_df = spark.range(record_count).selectExpr(
        "id AS record_id",
        "if(id % 5 = 0, 7, id % 3100) AS patient_id",
        "date'2024-01-01' AS admissions_date",
        *(f"'text' AS {name}" for name in ("diagnosis", "medication", "pcp_name")),
    )
    with work_done(spark) as metrics:
        release_df = view_medical_records(records_df, patients_df, token_md5)
        source_dfs = records_df.where("record_id >= 10"), patients_df.where(
            "patient_id >= 5"
        )
        migrated_df = migrate_release(release_df, *source_dfs, str(tmp_path))
    expected_df = records_df.selectExpr(
        "md5(string(record_id))",
        "if(record_id >= 10, sha2(string(record_id), 256), NULL)",
        "if(patient_id BETWEEN 5 AND 2999, sha2(string(patient_id), 256), NULL)",
        "patient_id < 5",
    )
    assert collect_sorted_rows(
        migrated_df, "old_record_token", "record_token", "patient_token", "untranslated"
    ) == collect_sorted_rows(expected_df)
    assert metrics.shuffled_bytes + metrics.written_bytes < 220 * record_count
