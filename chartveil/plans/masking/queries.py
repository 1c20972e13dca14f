"""Queries that mask the uploads or preview the effect of masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.jobs.crosswalk import TokenCrosswalk
from chartveil.jobs.uploads import UploadArchive, build_id_range_filters
from chartveil.operators import actions
from chartveil.operators.uploads import UPLOAD_COLUMN_KEY, explode_cells
from chartveil.plans.inputs import Inputs, resolve_output_dir


def resolve_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a single mask action for each upload column without modifying any data."""
    return actions.resolve_actions(Inputs(spark, data_dir).uploads().findings()).select(
        *UPLOAD_COLUMN_KEY, "mask_action"
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each upload before and after masking, for manual review."""
    uploads = Inputs(spark, data_dir).uploads()
    return uploads.preview(uploads.findings())


def deidentify_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan and mask all landed uploads into an archive, and return the archived cells."""
    uploads = Inputs(spark, data_dir).uploads()
    archive = UploadArchive(spark, resolve_output_dir(spark, output_dir))
    archive.scan(uploads)
    archive.mask(uploads)
    return explode_cells(archive.rows(), "masked_value")


def resume_upload_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt a masking run halfway, resume it in a second run, and return the manifest."""
    uploads = Inputs(spark, data_dir).uploads()
    output_path = resolve_output_dir(spark, output_dir)
    interrupted_archive = UploadArchive(spark, output_path)
    interrupted_archive.scan(uploads)
    interrupted_archive.mask(uploads, waves=2, stop_after=1)
    resumed_archive = UploadArchive(spark, output_path)
    resumed_archive.mask(uploads)
    return resumed_archive.manifest.read().select(
        "upload_id", "mode_used", "rows_written", "cells_changed", "run_no"
    )


def token_crosswalk_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the uploads in ``batches`` batches into the restricted token-to-identifier crosswalk, and return it."""
    inputs = Inputs(spark, data_dir)
    crosswalk = TokenCrosswalk(inputs.warehouse(output_dir))
    for batch_filter in build_id_range_filters(inputs["uploads"], batches):
        batch = inputs.uploads().where(batch_filter)
        crosswalk.merge(batch, batch.findings())
    return crosswalk.read()
