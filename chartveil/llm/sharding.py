"""Shard documents along a Hilbert curve over their metadata columns, using only built-in Spark functions.

Rows that are close on the curve are close in every dimension, so a filter on any dimension can skip most files.

Cell boundaries and partition boundaries (balanced by byte size along the curve) are computed on a narrow
projection of the table. The full documents are shuffled once, with one curve range per task. A skewed cell that
holds a large share of the rows is split across as many partitions as needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartveil.functions.text import quoted
from chartveil.jobs.together import map_concurrently
from chartveil.llm.tasks import ROW_BYTES, stage
from chartveil.operators.numbering import add_running_total
from chartveil.operators.skew import parallelism

DIMENSIONS = ("lang", "source", "n_chars")
# The sort key is the curve index followed by this many bits of the doc_id hash, which break ties within a cell.
TIEBREAK_BITS = 24
# Approximate upper bound on the text sorted per task, so a larger corpus gets more partitions, not larger ones.
RUN_BYTES = 1 << 30


def assign_shards(
    documents: DataFrame,
    shard_count: int,
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` to ``documents``, replacing any existing columns of those names.

    Each dimension, of any sortable type, is bucketed into ``2 ** bits`` quantile cells. Shards are contiguous
    ranges of the curve whose row counts differ by at most one. ``slot`` is the 0-based row number within a shard.

    Nulls sort first in every dimension. Rows within a cell are ordered by ID hash, then by ID and text, and
    duplicate rows each get their own slot. If there are fewer rows than shards, some shards are empty.
    """
    if (
        shard_count < 1
        or not 1 <= bits * len(dimensions) <= 63 - TIEBREAK_BITS
        or bits > 12
    ):
        raise ValueError(
            f"there must be a shard, and 1 to {63 - TIEBREAK_BITS} bits in all, at most 12 per dimension"
        )
    spark = documents.sparkSession
    aliases = [f"dimension_{i}" for i in range(len(dimensions))]
    rows_df = documents.select(
        F.struct("*").alias("row"),
        *(
            F.col(quoted(dimension)).alias(name)
            for dimension, name in zip(dimensions, aliases)
        ),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - TIEBREAK_BITS).alias("tie"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).alias("bytes"),
    )
    narrow_df = stage(rows_df.drop("row"))
    boundaries = map_concurrently(
        spark,
        lambda name: _quantile_boundaries(narrow_df, name, 1 << bits, F.lit(1)),
        aliases,
    )
    curve_index = hilbert_index(
        [_bucketize(F.col(name), splits) for name, splits in zip(aliases, boundaries)],
        bits,
    )
    sort_key = F.shiftleft(curve_index, TIEBREAK_BITS) + F.col("tie")

    keys_df = stage(narrow_df.select(sort_key.alias("key"), "bytes"))
    total_bytes = keys_df.agg(F.sum("bytes")).first()[0] or 0
    partition_count = max(parallelism(spark), math.ceil(total_bytes / RUN_BYTES))
    partition_id = _bucketize(
        F.col("key"),
        _quantile_boundaries(keys_df, "key", partition_count, F.col("bytes")),
    )
    row_counts = dict(keys_df.groupBy(partition_id).count().collect())
    *row_offsets, total_rows = accumulate(
        (row_counts.get(i, 0) for i in range(partition_count)), initial=0
    )

    partition_offset = F.lit(row_offsets).cast("array<long>")[F.col("run")]
    curve_window = Window.partitionBy("run").orderBy("key", "row.doc_id", "row.text")
    numbered_df = (
        rows_df.select("row", sort_key.alias("key"))
        .withColumn("run", partition_id)
        .repartitionById(partition_count, "run")
        .withColumn("place", partition_offset + F.row_number().over(curve_window) - 1)
        .withColumn("shard", F.expr(f"place * {shard_count} DIV {max(total_rows, 1)}"))
    )
    new_columns = {
        "curve_index": F.shiftright("key", TIEBREAK_BITS),
        "shard": F.col("shard").cast("int"),
        "slot": F.expr(
            f"place - (shard * {total_rows} + {shard_count - 1}) DIV {shard_count}"
        ),
    }
    input_columns = (
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in new_columns
    )
    return numbered_df.select(
        *input_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new ``folder`` and read it back.

    Each file holds one contiguous range of the curve, sorted by slot.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def compute_shard_bounds(
    sharded_df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return data-skipping statistics per shard: the ``rows`` count and min/max structs ``lowest`` and ``highest``."""
    mins, maxes = (
        F.struct(*(agg(quoted(name)).alias(name) for name in dimensions))
        for agg in (F.min, F.max)
    )
    return sharded_df.groupBy("shard").agg(
        F.count("*").alias("rows"), mins.alias("lowest"), maxes.alias("highest")
    )


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a cell whose coordinates are below ``2 ** bits``.

    Follows Hamilton, "Compact Hilbert indices" (2006). At each level, starting from the most significant, one bit
    of each coordinate selects a corner of the current hypercube. Relative to the curve's entry point, that corner
    is the Gray code of the next index digit, which in turn determines how the curve enters the sub-cube.
    """
    num_dims = len(cells)

    def rotate_right(value: Column, by: Column) -> Column:
        rotated = _shift_right(value, by).bitwiseOR(
            F.call_function("shiftleft", value, num_dims - by)
        )
        return rotated.bitwiseAND((1 << num_dims) - 1)

    def process_level(state: Column, level: Column) -> Column:
        corner = sum(
            F.shiftleft(_shift_right(state.cells[axis], level).bitwiseAND(1), axis)
            for axis in range(num_dims)
        )
        gray_code = rotate_right(corner.bitwiseXOR(state.entry), state.turn)
        shifts = F.lit([1 << power for power in range(num_dims.bit_length())])
        return F.aggregate(
            shifts,
            gray_code,
            lambda acc, by: acc.bitwiseXOR(_shift_right(acc, by)),
            make_updater(state),
        )

    def make_updater(state: Column):
        def update_state(digit: Column) -> Column:
            even = F.greatest(digit - 1, F.lit(0)).bitwiseAND(-2)
            entry = rotate_right(
                even.bitwiseXOR(F.shiftright(even, 1)), num_dims - state.turn
            )
            # The axis along which the curve crosses a cube is the number of trailing ones of the nearest odd digit.
            axis = F.when(digit == 0, 0).otherwise(
                F.bit_count((even + 1).bitwiseXOR(even + 2)) - 1
            )
            index = F.shiftleft(state["index"], num_dims) + digit
            return _curve_state(
                state.cells,
                index,
                state.entry.bitwiseXOR(entry),
                (state.turn + axis + 1) % num_dims,
            )

        return update_state

    zero = F.lit(0).cast("long")
    initial_state = _curve_state(
        F.array(*cells).cast("array<long>"), zero, zero, F.lit(1 % num_dims)
    )
    return F.aggregate(
        F.lit(list(reversed(range(bits)))),
        initial_state,
        process_level,
        lambda state: state["index"],
    )


def _curve_state(
    cells: Column, index: Column, entry: Column, rotation: Column
) -> Column:
    return F.struct(
        cells.alias("cells"),
        index.alias("index"),
        entry.alias("entry"),
        rotation.alias("turn"),
    )


def _shift_right(value: Column, by: Column) -> Column:
    return F.call_function("shiftright", value, by)


def _quantile_boundaries(
    rows: DataFrame, column: str, parts: int, weight: Column
) -> Column:
    """Return an array of boundaries that split ``column`` into ``parts`` buckets of roughly equal ``weight``.

    The array holds the minimum of every bucket except the first. A value is assigned to the bucket containing the
    midpoint of its weight, and an empty bucket repeats the next boundary. The sums are exact and distributed; only
    one value per bucket is collected to the driver.
    """
    weights_df = (
        rows.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.sum(weight).alias("weight"))
    )
    cumulative_df = add_running_total(weights_df, [column], F.col("weight"), "so_far")
    total_weight = cumulative_df.agg(F.sum("weight")).first()[0] or 1
    bucket = F.floor((F.col("so_far") - F.col("weight") / 2) / total_weight * parts)
    boundaries = []
    for bucket_id, min_value in sorted(
        cumulative_df.groupBy(bucket).agg(F.min(column)).collect()
    ):
        boundaries += [min_value] * (bucket_id - len(boundaries))
    return F.lit(boundaries).cast(
        f"array<{rows.schema[column].dataType.simpleString()}>"
    )


def _bucketize(value: Column, boundaries: Column) -> Column:
    """Count the sorted ``boundaries`` that are at most ``value``, using binary search. Null maps to 0."""
    highest_bit = F.floor(F.log2(F.size(boundaries) + 1)).cast("int")

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(boundaries, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
