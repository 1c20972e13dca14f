"""Input tables of a data directory, and the derived views shared across query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartveil.jobs.loading import overwrite_raw_table
from chartveil.jobs.together import map_concurrently
from chartveil.operators import views
from chartveil.operators.token_audits import union_identifier_values
from chartveil.operators.uploads import Uploads
from chartveil.schemas import TableSpec
from chartveil.sources.scratch import temporary_folder
from chartveil.sources.tables import read_table
from chartveil.sources.zones import Warehouse


class Inputs:
    """Lazy accessor for the tables in ``data_dir``. Each DataFrame is created on first access and then reused."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._data_dir, name)
        return self._opened[name]

    def uploads(self) -> Uploads:
        return Uploads(self["uploads"], self["upload_rows"])

    def identifiers(self, *columns: str) -> DataFrame:
        """Union the values of ``columns``, each given as ``table.column``, in the form used for tokenization."""
        column_refs = {name: name.split(".") for name in columns}
        return union_identifier_values(
            {
                name: self[table].select(column)
                for name, (table, column) in column_refs.items()
            }
        )

    def masked_patients(self) -> DataFrame:
        return views.view_patients(self["patients"])

    def masked_records(self) -> DataFrame:
        return views.view_medical_records(self["medical_records"], self["patients"])

    def masked_insurance(self) -> DataFrame:
        return views.build_insurance_view(self["insurance"], self["patients"])

    def warehouse(self, output_dir: str | None, *tables: TableSpec) -> Warehouse:
        """Return the warehouse in ``output_dir``, seeding its raw zone with any of ``tables`` that are missing."""
        warehouse = Warehouse(self._spark, resolve_output_dir(self._spark, output_dir))
        missing_tables = [
            table for table in tables if not warehouse.raw_table(table).commits()
        ]
        map_concurrently(
            self._spark,
            lambda table: overwrite_raw_table(warehouse, table, self[table.name]),
            missing_tables,
        )
        return warehouse


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or temporary_folder(spark, "output")
