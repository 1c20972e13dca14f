"""Run streaming jobs to completion, either over the currently available data or as a backfill of a static table."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartveil.sources import commits, files
from chartveil.sources.tables import to_struct_type

StreamJob = Callable[[DataFrame], DataStreamWriter]


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Start a query from its checkpoint, process all available data, and block until it terminates."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    spark: SparkSession,
    path: str,
    schema: str,
    hash_columns: Sequence[str],
    job: StreamJob,
    staging_dir: str,
    num_batches: int = 3,
) -> None:
    """Run ``job`` on the Parquet files at ``path`` that no earlier call with this ``staging_dir`` has ingested.

    Their rows are split into ``num_batches`` as in ``replay``, regardless of the file count. The job thus keeps
    one source for the lifetime of its checkpoint, even as the table grows. To stream files in place, use
    ``run_until_caught_up``.
    """
    files.make_private_folder(spark, staging_dir)
    manifest_paths = (
        f"{staging_dir}/sources/{commit.label}"
        for commit in commits.list_completed_commits(spark, f"{staging_dir}/waiting")
    )
    ingested_files = {
        name
        for manifest_path in manifest_paths
        for name in json.loads(files.read_bytes(spark, manifest_path))
    }
    df = spark.read.parquet(path)
    file_path = F.col("_metadata.file_path")
    if new_files := sorted(
        {name for (name,) in df.select(file_path).distinct().collect()} - ingested_files
    ):
        # The manifest takes effect only once the commit with the same label completes.
        label = uuid4().hex
        files.write_bytes(
            spark, f"{staging_dir}/sources/{label}", json.dumps(new_files).encode()
        )
        _stage_batches(
            df.where(file_path.isin(new_files)),
            schema,
            hash_columns,
            staging_dir,
            num_batches,
            label,
        )
    _process_staged_batches(spark, schema, job, staging_dir)


def replay(
    df: DataFrame,
    schema: str,
    hash_columns: Sequence[str],
    job: StreamJob,
    staging_dir: str,
    num_batches: int = 3,
) -> None:
    """Replay ``df`` through ``job`` as a file stream with the given ``schema``, via the private ``staging_dir``.

    Rows are hash-partitioned on ``hash_columns`` into ``num_batches``, so they arrive out of order. The job
    stops after each batch and restarts from its checkpoint for the next, as a scheduled job would.
    Rerunning with the same ``staging_dir`` resumes the replay without delivering any batch twice.
    """
    files.make_private_folder(df.sparkSession, staging_dir)
    _stage_batches(df, schema, hash_columns, staging_dir, num_batches, label="dealt")
    _process_staged_batches(df.sparkSession, schema, job, staging_dir)


def _stage_batches(
    df: DataFrame,
    schema: str,
    hash_columns: Sequence[str],
    staging_dir: str,
    num_batches: int,
    label: str,
) -> None:
    struct_type = to_struct_type(schema)
    batch_index = F.pmod(F.xxhash64(*hash_columns), F.lit(num_batches))
    writer = (
        df.select(*struct_type.names)
        .to(struct_type)
        .withColumn("delivery", batch_index)
        .write.partitionBy("delivery")
    )
    commits.write_commit(
        df.sparkSession,
        writer.format("parquet"),
        f"{staging_dir}/waiting",
        commits.APPEND,
        label,
    )


def _process_staged_batches(
    spark: SparkSession, schema: str, job: StreamJob, staging_dir: str
) -> None:
    input_dir = f"{staging_dir}/arrived"
    files.make_folder(spark, input_dir)
    writer = job(
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    pending_batches = {
        batch_path: f"{input_dir}/{commit.number}-{batch_path.rpartition('=')[2]}"
        for commit in commits.list_completed_commits(spark, f"{staging_dir}/waiting")
        for batch_path in files.glob(spark, f"{commit.path}/delivery=*")
    }
    with _one_partition_per_core(spark):
        for batch_path, target_path in pending_batches.items():
            files.move(spark, batch_path, target_path)
            run_until_caught_up(writer)
        if not pending_batches:
            run_until_caught_up(writer)


@contextmanager
def _one_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core instead of the default 200, unless explicitly configured.

    A streaming query cannot coalesce its state store partitions, and each writes several files per micro-batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
