"""Tests for the masked upload archive and the token crosswalk. All identifiers are fictitious."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chartveil.jobs.crosswalk import TokenCrosswalk
from chartveil.jobs.uploads import UploadArchive
from tests.helpers import (
    SimulatedFailure,
    list_files_recursive,
    collect_sorted_rows,
    sha256,
    stop,
    make_uploads,
    work_done,
)

EXPECTED_MASKED_ROWS = [
    (1, 1, [sha256("A-1"), "REDACTED"]),
    (1, 2, [sha256("A-2"), None]),
    (2, 1, ["A***", sha256("A-1")[:8], "B***"]),
    (4, 1, ["900-12-3456"]),
]


@pytest.fixture
def uploads(spark):
    return make_uploads(
        spark,
        (None, ["mrn", "name"], [["A-1", "Ada", "beyond the header"], [" A-2", "NA"]]),
        ("generalize", ["name", "mrn", "name"], [["ada", "A-1\t", "bo"]]),
        ("full", ["ssn"], []),
        ("audit", ["ssn"], [["900-12-3456"]]),
    )


def test_interrupted_run_resumes_without_reprocessing_or_duplicates(
    spark, tmp_path, uploads, monkeypatch
):
    archive = UploadArchive(spark, str(tmp_path))
    archive.scan(uploads)
    archive.mask(uploads, waves=4, stop_after=1)
    assert collect_sorted_rows(archive.manifest.read(), "upload_id") == [(1,)]

    monkeypatch.setattr(archive.manifest, "append", stop)
    with pytest.raises(SimulatedFailure):
        archive.mask(uploads)
    assert (
        collect_sorted_rows(archive.rows(), "upload_id", "row_no", "cells")
        == EXPECTED_MASKED_ROWS[:2]
    )

    archive = UploadArchive(spark, str(tmp_path))
    archive.mask(uploads)
    assert (
        collect_sorted_rows(archive.rows(), "upload_id", "row_no", "cells")
        == EXPECTED_MASKED_ROWS
    )
    assert collect_sorted_rows(
        archive.manifest.read(),
        "upload_id",
        "mode_used",
        "rows_written",
        "cells_changed",
        "run_no",
    ) == [
        (1, "full", 2, 3, 1),
        (2, "generalize", 1, 3, 2),
        (3, "full", 0, 0, 2),
        (4, "audit", 1, 0, 2),
    ]

    files_before = list_files_recursive(tmp_path)
    archive.scan(uploads)
    archive.mask(uploads)
    assert list_files_recursive(tmp_path) == files_before


def test_upload_can_be_fetched_only_after_scan_and_mask(spark, tmp_path, uploads):
    archive = UploadArchive(spark, str(tmp_path))
    archive.scan(uploads.where(F.col("upload_id") == 1))
    archive.mask(uploads)
    with pytest.raises(KeyError):
        archive.fetch(2)

    archive.scan(uploads)
    archive.mask(uploads)
    fetched_df = archive.fetch(2)
    assert (fetched_df.columns, [list(row) for row in fetched_df.collect()]) == (
        ["name", "mrn", "name"],
        [EXPECTED_MASKED_ROWS[2][2]],
    )


def test_header_mask_mode_overrides_mode_of_previous_scan_or_run(
    spark, tmp_path, uploads
):
    archive = UploadArchive(spark, str(tmp_path))
    audit_uploads = uploads.of(uploads.headers.withColumn("mask_mode", F.lit("audit")))
    archive.scan(audit_uploads)
    archive.mask(audit_uploads.where(F.col("upload_id").isin(1, 4)))
    archive.mask(uploads)
    assert (
        collect_sorted_rows(archive.rows(), "upload_id", "row_no", "cells")
        == EXPECTED_MASKED_ROWS
    )
    assert collect_sorted_rows(
        archive.manifest.read(), "upload_id", "mode_used", "run_no"
    ) == [(1, "full", 2), (2, "generalize", 2), (3, "full", 2), (4, "audit", 1)]
    report = archive.reports().where("upload_id = 1").first()
    assert [column.mask_action for column in report.actions.columns] == [
        "token_full",
        "redact",
    ]


def test_review_reprocesses_only_affected_uploads(spark, tmp_path, uploads):
    archive = UploadArchive(spark, str(tmp_path))
    archive.scan(uploads)
    archive.mask(uploads)
    verdicts_sql = (
        "VALUES (1, 2, 'none'), (2, 1, 'Name') AS (upload_id, column_no, category)"
    )
    archive.apply_reviews(
        spark.sql(f"SELECT *, 1 AS review_id, now() AS reviewed_at FROM {verdicts_sql}")
    )
    assert collect_sorted_rows(archive.reports(), "upload_id") == [(2,), (3,), (4,)]

    archive.mask(uploads)
    expected_cells = [sha256("A-1"), "Ada"]
    assert collect_sorted_rows(archive.rows(), "upload_id", "row_no", "cells") == [
        (1, 1, expected_cells),
        *EXPECTED_MASKED_ROWS[1:],
    ]
    assert list(archive.fetch(1).first()) == expected_cells
    assert collect_sorted_rows(
        archive.manifest.read().where("run_no = 2"), "upload_id"
    ) == [(1,)]


def test_small_batch_does_not_shuffle_existing_crosswalk(
    spark, warehouse, uploads, no_broadcast
):
    crosswalk = TokenCrosswalk(warehouse)
    large_batch = make_uploads(
        spark, ("full", ["mrn"], [[f"B-{n}"] for n in range(2000)])
    )
    crosswalk.merge(large_batch, large_batch.findings())
    with work_done(spark) as metrics:
        crosswalk.merge(uploads, uploads.findings())
    assert 0 < metrics.shuffled_rows < 300 and crosswalk.read().count() == 2002


def test_incomplete_findings_raise_instead_of_misaligning_masks(uploads):
    with pytest.raises(Exception, match="do not cover each column"):
        uploads.masked(uploads.findings().where("column_no > 1")).rows.collect()


def test_crosswalk_merge_is_idempotent_for_overlapping_and_repeated_batches(
    warehouse, uploads
):
    crosswalk = TokenCrosswalk(warehouse)
    findings_df = uploads.findings()
    for upload_ids in ([2], [1, 2, 3, 4], [2]):
        in_batch = F.col("upload_id").isin(upload_ids)
        crosswalk.merge(uploads.where(in_batch), findings_df.where(in_batch))
    assert collect_sorted_rows(
        warehouse.raw.read("token_crosswalk"),
        "raw_identifier",
        "token",
        "upload_count",
        "first_upload_id",
    ) == [
        ("A-1", sha256("A-1"), 2, 1),
        ("A-2", sha256("A-2"), 1, 1),
    ]
