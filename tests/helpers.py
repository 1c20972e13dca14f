from __future__ import annotations

import csv
import hashlib
import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.operators.uploads import Uploads
from chartveil.schemas import LANDING_LINES_DDL, UPLOAD_ROWS_DDL
from chartveil.sources.tables import to_struct_type, create_local_df

HEADERS_DDL = """
    upload_id bigint, file_name string, department string, mask_mode string,
    uploaded_at timestamp_ntz, column_names array<string>
"""


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _row_multiset(actual)
    expected_rows = _row_multiset(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})


def _row_multiset(table: pa.Table) -> Counter:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(f"{value:.9f}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns (all by default) as tuples, sorted by Spark with nulls first."""
    selected_df = df.select(*columns) if columns else df
    aliases = [f"c{index}" for index in range(len(selected_df.columns))]
    return [
        tuple(row)
        for row in selected_df.toDF(*aliases)
        .coalesce(1)
        .sortWithinPartitions(*aliases)
        .collect()
    ]


def make_sparse_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from partial rows, filling omitted columns with null."""
    struct_type = to_struct_type(schema)
    return create_local_df(
        spark,
        [[row.get(name) for name in struct_type.names] for row in rows],
        struct_type,
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply ``column_fn`` to each of ``values`` in Spark and collect the results."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def make_uploads(
    spark: SparkSession, *files: tuple[str | None, Sequence, Sequence[Sequence]]
) -> Uploads:
    """Create uploads from ``(mode, header, rows)`` tuples, with IDs starting at 1."""
    headers = [
        (
            upload_id,
            f"file{upload_id}.csv",
            None,
            mode,
            datetime(2024, 12, 31) + timedelta(upload_id),
            header,
        )
        for upload_id, (mode, header, _) in enumerate(files, 1)
    ]
    rows = [
        (upload_id, *row)
        for upload_id, (_, _, file_rows) in enumerate(files, 1)
        for row in enumerate(file_rows, 1)
    ]
    return Uploads(
        create_local_df(spark, headers, HEADERS_DDL),
        create_local_df(spark, rows, UPLOAD_ROWS_DDL),
    )


def make_landing_lines(
    spark: SparkSession, target_table: str, lines_by_id: Mapping[int, str | None]
) -> DataFrame:
    """Create landing data lines for ``target_table`` from a mapping of ``line_id`` to text."""
    return create_local_df(
        spark,
        [
            (line_id, "sent.csv", target_table, line_id + 1, text)
            for line_id, text in lines_by_id.items()
        ],
        LANDING_LINES_DDL,
    )


def read_csv_files(folder: str) -> list[list[list[str]]]:
    """Parse each CSV file in ``folder`` with Python's ``csv`` module and return the records per file."""
    csv.field_size_limit(1 << 30)
    paths = sorted(Path(folder.removeprefix("file:")).glob("*.csv"))
    return [
        list(csv.reader(io.StringIO(path.read_bytes().decode("utf-8"), newline="")))
        for path in paths
    ]


def list_files_recursive(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*") if path.is_file()}


def sha256(value: object) -> str:
    return hashlib.sha256(str(value).encode()).hexdigest()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@dataclass
class JobMetrics:
    most_tasks: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    largest_shuffle_bytes: int = 0
    written_bytes: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect metrics for the Spark stages run inside the block. The yielded object is populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage() -> int:
        job_group = uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "marks a point in time")
        spark.range(0, 1, 1, 1).collect()
        jvm_context.clearJobGroup()
        jvm_context.listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(*tracker.getJobIdsForGroup(job_group)).stageIds[0]

    first_stage_id = run_marker_stage() + 1
    yield metrics
    for stage_id in range(first_stage_id, run_marker_stage()):
        # Skipped stages may already have been evicted from the status store.
        with suppress(Py4JJavaError):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.most_tasks = max(metrics.most_tasks, stage.numCompleteTasks())
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.largest_shuffle_bytes = max(
                metrics.largest_shuffle_bytes, stage.shuffleWriteBytes()
            )
            metrics.written_bytes += stage.outputBytes()


class SimulatedFailure(Exception):
    """Raised to simulate a job crashing partway through an operation."""


def stop(*_args, **_kwargs):
    raise SimulatedFailure
