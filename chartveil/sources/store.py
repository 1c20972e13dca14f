"""Parquet tables with atomic overwrite, append and merge operations."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from chartveil.functions.text import quoted
from chartveil.operators.skew import RowFilter, all_rows
from chartveil.sources import commits
from chartveil.sources.commits import APPEND, COMPACTION, MERGE, OVERWRITE, Commit
from chartveil.sources.scratch import DENSE
from chartveil.sources.tables import to_struct_type, create_local_df, union_all

DELETED = "deleted"
_NOT_DELETED_FILTER = f"{DELETED} IS NOT TRUE"


class StoredTable:
    """A Parquet table with a declared schema. It reads as empty until the first write.

    A table with a ``key`` also supports merges, using merge-on-read: only changed rows are written, and readers
    apply them to the base data. Once ``max_merges`` or ``max_appends`` is exceeded, the latest commits are compacted
    into one, so readers open few commits and write cost scales with the changes. Set ``max_appends`` to None to
    keep appends readable by label.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        max_merges: int = 16,
        max_appends: int | None = 16,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = to_struct_type(schema).toNullable()
        self.key = list(key)
        self.max_merges = max_merges
        self.max_appends = max_appends
        self._known: list[Commit] = []
        self._change_schema = StructType(
            [*self.schema, StructField(DELETED, BooleanType())]
        )

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, self.schema, OVERWRITE)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` unless ``label`` has already been committed. Their keys must not already exist."""
        self._write(rows, self.schema, APPEND, label)
        base_commits, delta_commits = self._layers()
        if delta_commits:
            self._fold_merges(delta_commits)
        elif to_compact := _select_commits_to_compact(
            [commit for commit in base_commits if commit.kind == APPEND],
            self.max_appends,
        ):
            self._write(
                self._read(to_compact, self.schema),
                self.schema,
                APPEND,
                first=to_compact[0].first,
            )

    def merge(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Upsert ``changes_df``, which must have one row per non-null key. Rows with ``deleted`` true are deletes."""
        if not self.key:
            raise ValueError(f"{self.folder} has no key to merge on")
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        self._write(changes_df, self._change_schema, MERGE, label)
        self._fold_merges(self._layers()[1])

    def compact(self) -> None:
        """Rewrite the full table, so that reads need no join and no active file contains deleted rows."""
        self.replace(self.read())

    def history(self) -> list[Commit]:
        """Return all completed commits, scanning only those added since the last call."""
        cached = self._known
        self._known = cached = cached + commits.list_completed_commits(
            self.spark, self.folder, cached[-1].number if cached else 0
        )
        return cached

    def commits(self) -> list[Commit]:
        return commits.get_active_commits(self.history())

    def has_label(self, label: str) -> bool:
        return any(commit.label == label for commit in self.history())

    def read(self, key_filter: RowFilter = all_rows) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame.

        ``key_filter`` filters rows by key and is applied before any shuffle.
        """
        base_commits, delta_commits = self._layers()
        base_df = key_filter(self._read(base_commits, self.schema))
        if not delta_commits:
            return base_df
        unchanged_df = base_df.join(
            key_filter(self._read(delta_commits, self.schema)), self.key, "left_anti"
        )
        upserted_df = self._newest(delta_commits, key_filter).where(_NOT_DELETED_FILTER)
        return unchanged_df.select(*self.schema.names).union(
            upserted_df.select(*self.schema.names)
        )

    def read_labelled(self, labels: Collection[str]) -> DataFrame:
        """Read only the rows that were appended under one of ``labels``."""
        return self._read(
            [commit for commit in self.commits() if commit.label in labels], self.schema
        )

    def as_sql(self) -> str:
        """Return a SQL query for the same snapshot as ``read``, suitable for defining a catalog view."""
        base_commits, delta_commits = self._layers()
        columns_sql = _format_column_list(self.schema.names)
        key_sql = _format_column_list(self.key)
        base_sql = f"SELECT {columns_sql} FROM {self._source(base_commits)}"
        if not delta_commits:
            return base_sql
        versions_sql = " UNION ALL ".join(
            f"SELECT {columns_sql}, {'false' if commit.kind == APPEND else DELETED} AS {DELETED}, {commit.number} AS _version "
            f"FROM {self._source([commit])}"
            for commit in delta_commits
        )
        latest_sql = f"SELECT {key_sql}, {', '.join(self._newest_values())} FROM ({versions_sql}) GROUP BY {key_sql}"
        return (
            f"{base_sql} LEFT ANTI JOIN {self._source(delta_commits)} USING ({key_sql}) "
            f"UNION ALL SELECT {columns_sql} FROM ({latest_sql}) WHERE {_NOT_DELETED_FILTER}"
        )

    def _layers(self) -> tuple[list[Commit], list[Commit]]:
        """Split active commits into base commits (before the first merge, with disjoint keys) and delta commits."""
        active_commits = self.commits()
        base_commits = commits.get_commits_before_merge(active_commits)
        return base_commits, active_commits[len(base_commits) :]

    def _newest(
        self, delta_commits: Sequence[Commit], key_filter: RowFilter = all_rows
    ) -> DataFrame:
        """Return the latest version of each key in ``delta_commits``, including tombstones."""
        if len(delta_commits) == 1:
            return key_filter(self._read(delta_commits, self._change_schema))
        versions_df = union_all(
            self._read([commit], self._change_schema).withColumn(
                "_version", F.lit(commit.number)
            )
            for commit in delta_commits
        )
        return (
            key_filter(versions_df)
            .groupBy(*self.key)
            .agg(*map(F.expr, self._newest_values()))
        )

    def _newest_values(self) -> list[str]:
        """Return SQL aggregates that select a key's latest version, one per column to allow column pruning."""
        value_columns = (
            quoted(name) for name in self._change_schema.names if name not in self.key
        )
        return [f"max_by({name}, _version) AS {name}" for name in value_columns]

    def _read(self, source_commits: Sequence[Commit], schema: StructType) -> DataFrame:
        if not source_commits:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(commit.path for commit in source_commits)
        )

    def _source(self, source_commits: Sequence[Commit]) -> str:
        if not source_commits:
            null_columns = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                for field in self.schema
            )
            return f"(SELECT {', '.join(null_columns)} LIMIT 0)"
        commit_names = ",".join(
            commit.path.rpartition("/")[2] for commit in source_commits
        )
        return "parquet." + quoted(f"{self.folder}/{{{commit_names}}}")

    def _fold_merges(self, delta_commits: Sequence[Commit]) -> None:
        if to_compact := _select_commits_to_compact(delta_commits, self.max_merges):
            self._write(
                self._newest(to_compact),
                self._change_schema,
                COMPACTION,
                first=to_compact[0].first,
            )

    def _write(
        self,
        rows: DataFrame,
        schema: StructType,
        kind: str,
        label: str | None = None,
        first: int | None = None,
    ) -> None:
        writer = (
            rows.select(*schema.names)
            .to(schema)
            .write.format("parquet")
            .options(**DENSE)
        )
        commits.write_commit(
            self.spark,
            writer,
            self.folder,
            kind,
            label,
            first=first,
            history=self.history(),
        )


def save_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and return the stored result."""
    table = StoredTable(rows.sparkSession, folder, rows.schema)
    table.replace(rows)
    return table.read()


def open_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a table written by ``save_table``."""
    return spark.read.parquet(commits.latest(spark, folder))


def _select_commits_to_compact(
    candidates: Sequence[Commit], max_commits: int | None
) -> Sequence[Commit]:
    """Select the trailing commits to compact, or none if ``candidates`` does not exceed ``max_commits``.

    Starts with the last two and extends backwards while the preceding commit covers no more writes than those
    already selected. A large compacted commit is therefore not rewritten until as many writes have accumulated
    after it, which limits write amplification.
    """
    if max_commits is None or len(candidates) <= max_commits:
        return []
    start = len(candidates) - 2
    while (
        start > 0
        and candidates[start - 1].number - candidates[start - 1].first
        <= candidates[-1].number - candidates[start].first
    ):
        start -= 1
    return candidates[start:]


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))
