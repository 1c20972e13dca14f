"""Bloom filter that drops non-matching rows before a shuffle join, for key sets too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions.text import quoted
from chartveil.operators.skew import is_small

# Allocate one 64-bit word per KEYS_PER_WORD keys, capped so that the filter can still be broadcast.
KEYS_PER_WORD = 6
MAX_WORDS = 1 << 20


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose ``key`` may be in the materialized table ``keys_df``.

    A Bloom filter has false positives, so an exact join must follow. The false positive rate is about 2% and
    rises once the filter reaches ``MAX_WORDS``. A small ``df`` is returned unchanged.
    """
    if is_small(df):
        return df
    key_hash = f"xxhash64({quoted(key)})"
    word_index = F.expr(
        f"pmod(shiftright({key_hash}, 18), {min(keys_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)})"
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    # Equal keys only produce the same hash if they have the same data type.
    cast_keys = keys_df.select(
        F.col(quoted(key)).try_cast(df.schema[key].dataType).alias(key)
    )
    bloom_filter = cast_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(bloom_filter), may_match, "left_semi")
