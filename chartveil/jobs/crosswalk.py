"""Restricted crosswalk table that maps issued tokens back to identifiers for authorized lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions.tokens import shorten_token, token_sha256
from chartveil.operators.skew import lookup, narrowed
from chartveil.operators.uploads import Uploads
from chartveil.sources.scratch import materialize
from chartveil.sources.store import StoredTable
from chartveil.sources.zones import Warehouse

RELATION = "token_crosswalk"

_CROSSWALK_DDL = "token string, short_token string, raw_identifier string, upload_count bigint, first_upload_id bigint"
_OCCURRENCES_DDL = "identifier string, upload_id bigint, uploaded_at timestamp_ntz"


class TokenCrosswalk:
    """Raw-zone table with one row per tokenized identifier.

    A companion occurrences table holds one row per identifier and upload. Counts are recomputed from it rather
    than incremented, so merges are idempotent: batches may overlap, arrive out of order or be retried. Only
    occurrences of the current batch's identifiers are shuffled.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._zone = warehouse.raw
        self._table = StoredTable(
            warehouse.spark, self._zone.path(RELATION), _CROSSWALK_DDL, ["token"]
        )
        self._sightings = StoredTable(
            warehouse.spark, self._zone.path("token_sightings"), _OCCURRENCES_DDL
        )

    def merge(self, uploads: Uploads, findings: DataFrame) -> None:
        """Upsert the identifiers that are tokenized when ``uploads`` are masked using ``findings``."""
        upload_times = uploads.headers.select("upload_id", "uploaded_at")
        batch = materialize(uploads.tokenized_identifiers(findings))
        filter_to_batch = narrowed(batch.select("identifier"))
        new_occurrences = batch.join(
            filter_to_batch(self._sightings.read()),
            ["identifier", "upload_id"],
            "left_anti",
        )
        self._sightings.append(
            lookup(new_occurrences, upload_times, "upload_id", spread_by="identifier")
        )

        first_upload = F.min_by("upload_id", F.struct("uploaded_at", "upload_id"))
        entries = (
            filter_to_batch(self._sightings.read())
            .groupBy("identifier")
            .agg(
                F.count("*").alias("upload_count"),
                first_upload.alias("first_upload_id"),
            )
            .join(batch.select("identifier").distinct(), "identifier")
            .withColumn("token", token_sha256(F.col("identifier")))
            .withColumns(
                {
                    "short_token": shorten_token(F.col("token")),
                    "raw_identifier": F.col("identifier"),
                }
            )
        )
        self._table.merge(entries)
        self._zone.expose(RELATION, self._table)

    def read(self) -> DataFrame:
        return self._table.read()
