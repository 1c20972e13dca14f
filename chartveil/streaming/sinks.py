"""Exactly-once streaming writes to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chartveil.sources.store import StoredTable


def build_foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, str], None],
    final_table: StoredTable,
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch and its commit label.

    After a failure, Spark retries the last batch under the same label. Stored tables commit each label only
    once, which makes the retry idempotent, so a checkpoint and its tables must be kept or reset together.
    ``final_table`` is the last table that ``write_batch`` commits to.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch_{batch_id}"
        if final_table.has_label(label):
            # The batch is already committed, but Spark must still evaluate it to update the state store.
            batch_df.write.format("noop").mode("append").save()
        write_batch(batch_df, label)

    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)
