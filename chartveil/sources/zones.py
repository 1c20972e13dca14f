"""The raw and analytics zones: two catalog schemas, each backed by its own directory.

Masked tables are materialized in the analytics directory, because a view over the raw tables would require
read access to the raw files. The raw directory is restricted to its owner before any data is written to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chartveil.functions.text import quoted
from chartveil.schemas import LANDING_LINES_DDL, TableSpec
from chartveil.sources import files
from chartveil.sources.store import StoredTable


@dataclass(frozen=True)
class Zone:
    spark: SparkSession
    name: str
    folder: str
    is_private: bool = False

    def path(self, name: str) -> str:
        """Return the storage path for ``name``. For a private zone, first ensure its directory is owner-only."""
        if self.is_private:
            files.make_private_folder(self.spark, self.folder)
        return f"{self.folder}/{name}"

    def expose(
        self, relation: str, table: StoredTable, columns: Sequence[str] | None = None
    ) -> None:
        """Atomically create or replace the view ``<zone>.<relation>`` over the table's current snapshot."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.name)} LOCATION {{folder}}",
            folder=self.folder,
        )
        select_list = ", ".join(map(quoted, columns or table.schema.names))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._qualified(relation)} AS SELECT {select_list} FROM ({table.as_sql()})"
        )

    def read(self, relation: str) -> DataFrame:
        return self.spark.table(self._qualified(relation))

    def relations(self) -> list[str]:
        """List the tables and views in this zone's catalog schema, excluding temporary views."""
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def stored_names(self) -> list[str]:
        """List the entries in this zone's directory, whether or not they are registered in the catalog."""
        return [
            path.rpartition("/")[2]
            for path in files.glob(self.spark, f"{self.folder}/*")
        ]

    def _qualified(self, relation: str) -> str:
        return f"{quoted(self.name)}.{quoted(relation)}"


class Warehouse:
    """The raw and analytics zones under a shared ``root`` directory."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_name: str = "raw_data",
        analytics_name: str = "analytics",
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.raw = Zone(spark, raw_name, f"{self.root}/{raw_name}", is_private=True)
        self.analytics = Zone(spark, analytics_name, f"{self.root}/{analytics_name}")

    def raw_table(self, spec: TableSpec) -> StoredTable:
        """Return a raw table with its declared schema plus ``line_id``, the row's source landing line, if any."""
        return StoredTable(
            self.spark,
            self.raw.path(spec.name),
            f"{spec.ddl}, line_id bigint",
            [spec.key],
        )

    def raw_rows(self, spec: TableSpec) -> DataFrame:
        return self.raw_table(spec).read().select(*spec.columns)

    def landed_lines(self) -> StoredTable:
        """Return the landing table, which holds every record of every CSV file submitted for loading."""
        return StoredTable(self.spark, self.raw.path("landed_lines"), LANDING_LINES_DDL)

    def applied_changes(self) -> StoredTable:
        """Return the table of each patient's latest applied change and the ``line_id`` of the row it replaced."""
        schema = "patient_id bigint, changed_at timestamp_ntz, change_id bigint, line_id bigint"
        return StoredTable(
            self.spark, self.raw.path("applied_changes"), schema, ["patient_id"]
        )

    def quarantine(self, spec: TableSpec) -> StoredTable:
        """Return the table of rejected lines for ``spec``. They contain identifiers, so they stay in the raw zone."""
        path = self.raw.path(f"quarantine/{spec.name}")
        return StoredTable(
            self.spark, path, f"{LANDING_LINES_DDL}, reason string", ["line_id"]
        )
