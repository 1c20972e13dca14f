from __future__ import annotations

import math

import pytest

from chartveil.sources import files
from chartveil.sources.commits import COMPACTION, list_superseded_paths
from chartveil.sources.store import StoredTable
from chartveil.sources.tables import create_local_df
from tests.helpers import collect_sorted_rows

SCHEMA = "key int, value string"


def create_changes_df(spark, *rows):
    return create_local_df(spark, rows, f"{SCHEMA}, deleted boolean")


def content(table: StoredTable) -> list[tuple]:
    """Return the table's sorted rows, asserting that its catalog view SQL returns the same rows."""
    rows = collect_sorted_rows(table.read())
    assert collect_sorted_rows(table.spark.sql(table.as_sql())) == rows
    return rows


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert content(table) == []
    for key, label in ((1, "first"), (2, "second"), (3, "first")):
        table.append(create_changes_df(spark, (key, label, None)), label)
    assert content(table) == [(1, "first"), (2, "second")]
    with pytest.raises(ValueError, match="label"):
        table.append(create_changes_df(spark), "../elsewhere")


def test_write_without_success_marker_is_ignored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(create_changes_df(spark, (1, "kept", None)))
    uncommitted_writer = create_changes_df(spark, (2, "half", None)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(str(tmp_path / "00000002-0abc-whole"))
    assert content(table) == [(1, "kept")]


@pytest.mark.parametrize("max_merges", [1, 32])
def test_merge_upserts_and_deletes_with_or_without_compaction(
    spark, tmp_path, max_merges
):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], max_merges)
    table.replace(
        create_changes_df(spark, (1, "a", None), (2, "b", None), (3, "c", None))
    )
    snapshot_df = table.read()
    table.merge(
        create_changes_df(spark, (1, None, False), (2, None, True), (4, "d", False)),
        "one",
    )
    assert content(table) == [(1, None), (3, "c"), (4, "d")]
    table.merge(create_changes_df(spark, (4, None, True), (3, "C", False)), "two")
    table.append(create_changes_df(spark, (2, "again", None)))
    table.merge(create_changes_df(spark, (1, "repeated batch", False)), "one")
    assert content(table) == [(1, None), (2, "again"), (3, "C")]
    assert len(table.commits()) == min(max_merges, 3) + 1
    table.compact()
    assert content(table) == [(1, None), (2, "again"), (3, "C")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]


def test_retention_keeps_latest_label_for_restart(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], max_merges=1)
    for label in ("one", "two"):
        table.merge(create_changes_df(spark, (1, label, False)), label)
    assert [commit.kind for commit in table.commits()] == [COMPACTION]
    assert [
        path.rpartition("-")[2] for path in list_superseded_paths(spark, str(tmp_path))
    ] == ["one"]


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.merge])
def test_batch_write_cost_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, write
):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], 4, 4)
    listings = []
    original_glob = files.glob
    monkeypatch.setattr(
        files,
        "glob",
        lambda *args: listings.append(original_glob(*args)) or listings[-1],
    )
    for batch_id in range(100):
        write(
            table, create_changes_df(spark, (batch_id, "x", False)), f"batch_{batch_id}"
        )
        assert len(table.commits()) <= 4
        if batch_id + 1 == 30:
            assert spark.read.parquet(f"{tmp_path}/*").count() < 4 * 30
    write(table, create_changes_df(spark, (-1, "repeated", False)), "batch_0")
    assert max(map(len, listings)) == 1
    assert spark.read.parquet(f"{tmp_path}/*").count() < 100 * math.log2(100)
    assert content(StoredTable(spark, str(tmp_path), SCHEMA, ["key"])) == [
        (batch_id, "x") for batch_id in range(100)
    ]
