"""Deterministic pseudorandom values derived from a seed and a row key.

Values are hash-based because ``rand`` can change with partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartveil.functions.text import case_when


class RowRandom:
    """Per-row random value generator keyed by ``key_columns``. Each ``label`` gives an independent draw."""

    def __init__(self, seed: int, *key_columns: str) -> None:
        self._seed = seed
        self._identity = key_columns

    def integer(self, label: Column | str, low: int, high: Column | int) -> Column:
        """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
        row_hash = F.xxhash64(F.lit(str(self._seed)), F.lit(label), *self._identity)
        return F.pmod(row_hash, F.lit(high - low + 1)) + low

    def choice(self, label: str, values: Sequence[str]) -> Column:
        return F.element_at(
            F.lit(list(values)), self.integer(label, 1, len(values)).cast("int")
        )

    def weighted_choice(self, label: str, weights: Mapping[str, int]) -> Column:
        draw = self.integer(label, 1, sum(weights.values()))
        return case_when(
            (draw <= threshold, value)
            for value, threshold in zip(weights, accumulate(weights.values()))
        )

    def day(self, label: str, start: Column | date, end: Column | date) -> Column:
        """Return a uniformly distributed date between ``start`` and ``end``, inclusive."""
        offset = self.integer(label, 0, F.datediff(F.lit(end), F.lit(start)))
        return F.date_add(F.lit(start), offset.cast("int"))
