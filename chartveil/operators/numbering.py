"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, and each partition is processed independently and then offset by the totals of
the preceding partitions. The partitioned data is materialized first because recomputing it after an
executor loss could change the range boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartveil.sources.scratch import materialize

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
_POSITION_BITS = 33


def assign_serial(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start``, ordered by the unique key ``order_by``."""
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), output_col: position})
    )
    return partitioned.withColumn(
        output_col, _partition_offset(partitioned, F.lit(1)) + F.col(output_col) + start
    ).drop("_range")


def add_running_total(
    df: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer ``amount``, ordered by the unique key ``order_by``."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_col,
        _partition_offset(partitioned, amount) + F.sum(amount).over(running_window),
    ).drop("_range")


def _partition_offset(partitioned: DataFrame, amount: Column) -> Column:
    """Return the sum of ``amount`` over preceding partitions. Collects one total per partition to the driver."""
    totals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(index) or 0 for index in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
