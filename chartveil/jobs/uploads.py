"""Resumable masking of landed uploads into an archive, in batches (waves) that are committed one at a time."""

from __future__ import annotations

from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.operators.actions import mode_used
from chartveil.operators.reports import build_compliance_reports
from chartveil.operators.reviews import build_corrected_findings, get_latest_verdicts
from chartveil.operators.skew import lookup
from chartveil.operators.uploads import (
    UPLOAD_COLUMN_KEY,
    UPLOAD_FINDINGS_DDL,
    Uploads,
    with_current_mask_mode,
    build_upload_layouts,
)
from chartveil.rules import DEFAULT_RULES, RuleSet
from chartveil.schemas import UPLOAD_ROWS_DDL
from chartveil.sources import commits, files
from chartveil.sources.scratch import materialize
from chartveil.sources.store import StoredTable

_ROWS_DDL = f"{UPLOAD_ROWS_DDL}, cells_changed int, wave string"
_MANIFEST_DDL = """
    upload_id bigint, file_name string, column_names array<string>, mask_mode string, mode_used string,
    rows_written bigint, cells_changed bigint, run_no int, wave string, treatment string
"""


class UploadArchive:
    """Storage for masked uploads, the findings used to mask them, and a manifest of completed uploads.

    Each wave writes its rows first and its manifest entries last, under the same commit label. Reads return only
    rows from the wave that the manifest lists for an upload, so partial output of an interrupted run is never visible.

    An entry's ``treatment`` is a hash of the mask mode and actions applied to its rows. An upload counts as
    complete while that hash is current. When it is remasked, its earlier rows are hidden from reads but remain
    in the data files: share the output of ``fetch``, not the folder.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.findings = StoredTable(
            spark, f"{folder}/findings", UPLOAD_FINDINGS_DDL, UPLOAD_COLUMN_KEY
        )
        self.manifest = StoredTable(
            spark, f"{folder}/manifest", _MANIFEST_DDL, ["upload_id"]
        )
        self._rows = StoredTable(spark, f"{folder}/rows", _ROWS_DDL, max_appends=None)

    def scan(self, uploads: Uploads, rules: RuleSet = DEFAULT_RULES) -> None:
        """Scan the uploads that have no findings yet and store the results."""
        if not self.findings.commits():
            self.findings.replace(uploads.findings(rules))
            return
        unscanned = uploads.headers.where("size(column_names) > 0").join(
            self.findings.read(), "upload_id", "left_anti"
        )
        if not unscanned.isEmpty():
            self.findings.append(uploads.of(unscanned).within_headers().findings(rules))

    def apply_reviews(self, reviews: DataFrame) -> None:
        """Merge data steward verdicts into the findings. The next ``mask`` also applies them to completed uploads."""
        self.findings.merge(
            build_corrected_findings(self.findings.read(), get_latest_verdicts(reviews))
        )

    def mask(
        self, uploads: Uploads, waves: int = 1, stop_after: int | None = None
    ) -> None:
        """Mask the scanned uploads that are not in the manifest yet, or whose mode or actions have changed.

        The uploads are split into ``waves`` ID ranges, and each is committed before the next starts.
        ``stop_after`` ends the run after that many waves, for example to fit a maintenance window.
        """
        completed = self.manifest.read()
        planned = self._with_treatment(uploads.headers).join(
            completed.selectExpr(
                "upload_id", "treatment AS earlier_treatment", "true AS is_listed"
            ),
            "upload_id",
            "left",
        )
        pending = uploads.of(
            materialize(planned.where("treatment IS DISTINCT FROM earlier_treatment"))
        )
        last_run_no = (
            completed.agg(F.max("run_no")).first()[0]
            if self.manifest.commits()
            else None
        )
        for wave_filter in build_id_range_filters(pending.headers, waves)[:stop_after]:
            self._finish(pending.where(wave_filter), (last_run_no or 0) + 1)

    def rows(self) -> DataFrame:
        """Return the masked rows of all completed uploads."""
        history = self.manifest.history()
        df = self._rows.read_labelled({commit.label for commit in history})
        if any(commit.kind == commits.MERGE for commit in history):
            current_waves = self.manifest.read().select("upload_id", "wave")
            df = lookup(
                df,
                current_waves,
                current_waves.columns,
                spread_by="row_no",
                how="left_semi",
            )
        return df.drop("wave")

    def reports(self) -> DataFrame:
        """Build a compliance report for every completed upload, reading only the manifest and the findings.

        An upload whose actions were changed by a review is omitted until it is remasked.
        """
        entries = self.manifest.read().withColumnRenamed("treatment", "applied")
        completed = self._with_treatment(entries).where("treatment = applied")
        datasets = completed.withColumnsRenamed(
            {"file_name": "dataset_name", "rows_written": "row_count"}
        )
        return build_compliance_reports(
            datasets,
            with_current_mask_mode(completed, self.findings.read()),
            "upload_id",
        )

    def fetch(self, upload_id: int) -> DataFrame:
        """Return one masked upload with its original column names and row order, skipping other uploads' data."""
        upload_filter = F.col("upload_id") == upload_id
        entry = self.manifest.read().where(upload_filter).first()
        if entry is None:
            raise KeyError(f"upload {upload_id} has not been masked")
        cells = F.col("cells")
        columns = (
            cells[index].alias(name or "")
            for index, name in enumerate(entry.column_names)
        )
        return (
            self._rows.read_labelled([entry.wave])
            .where(upload_filter)
            .orderBy("row_no")
            .select(*columns)
        )

    def _with_treatment(self, headers: DataFrame) -> DataFrame:
        """Return the ``headers`` that can be masked, with the ``layout`` and ``treatment`` that currently apply."""
        treatment_hash = F.sha2(
            F.to_json(F.struct("mask_mode", "layout.mask_action")), 256
        )
        layouts = build_upload_layouts(headers, self.findings.read()).drop("mask_mode")
        return headers.join(layouts, "upload_id").withColumn(
            "treatment", treatment_hash
        )

    def _finish(self, uploads: Uploads, run_no: int) -> None:
        wave_id = uuid4().hex
        # Restrict access to the folder, because uploads in audit mode are stored unmasked.
        files.make_private_folder(self._rows.spark, self._rows.folder)
        self._rows.append(
            uploads.masked_by(uploads.headers, in_order=True).rows.withColumn(
                "wave", F.lit(wave_id)
            ),
            wave_id,
        )
        write_stats = (
            self._rows.read_labelled([wave_id])
            .groupBy("upload_id")
            .agg(
                F.count("*").alias("rows_written"),
                F.sum("cells_changed").alias("cells_changed"),
            )
        )
        entries = (
            uploads.headers.join(write_stats, "upload_id", "left")
            .fillna(0, ["rows_written", "cells_changed"])
            .withColumns(
                {
                    "mode_used": mode_used(F.col("mask_mode")),
                    "run_no": F.lit(run_no),
                    "wave": F.lit(wave_id),
                }
            )
        )
        all_new = run_no == 1 or uploads.headers.where("is_listed").isEmpty()
        (self.manifest.append if all_new else self.manifest.merge)(entries, wave_id)


def build_id_range_filters(headers: DataFrame, num_ranges: int) -> list[Column]:
    """Return predicates that split the uploads into about ``num_ranges`` ID ranges, or none if there are no uploads.

    Unlike hash buckets, range predicates let each scan skip the files and row groups of the other ranges.
    """
    if num_ranges < 1:
        raise ValueError("the uploads cannot be cut into fewer than one range")
    if num_ranges == 1:
        return [] if headers.isEmpty() else [F.lit(True)]
    quantiles = [(i + 1) / num_ranges for i in range(num_ranges)]
    boundaries, max_id = headers.agg(
        F.percentile_approx("upload_id", quantiles), F.max("upload_id")
    ).first()
    if max_id is None:
        return []
    upload_id = F.col("upload_id")
    return [
        (
            (upload_id <= upper)
            if lower is None
            else (upload_id > lower) & (upload_id <= upper)
        )
        for lower, upper in pairwise([None, *sorted({*boundaries[:-1], max_id})])
    ]
