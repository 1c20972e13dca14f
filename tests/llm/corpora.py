"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.llm.texts import TextBatch
from chartveil.sources.tables import create_local_df

Rows = Sequence[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "É é ß İ     日本語 🙂",
    "a\x00b \x1c c",
    "-" * 300,
    "A b " * 200,
)
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "bucket",
    "row",
    "found",
    "digest",
    "size",
    "count",
    "key",
    "run",
    "kept",
    "score",
    "a.b",
)


def make_documents(
    spark: SparkSession, rows: Rows, num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame of ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_texts(values: Iterable[str | bytes | None]) -> TextBatch:
    return TextBatch.of(pa.array(list(values), pa.binary()))


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def edited(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word replacements, deletions or duplications to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = (
            rng.choice([[f"new{rng.randrange(50)}"], [], [words[index]] * 2])
            or words[:1]
        )
    return " ".join(words)


def assign_random_ids(
    texts: Iterable[str | None], seed: int = 0
) -> list[tuple[int, str | None]]:
    """Pair each text with a unique random ID, including negative and very large values."""
    texts = list(texts)
    ids = random.Random(seed).sample(range(-len(texts), len(texts)), len(texts))
    return [
        (doc_id * 10**12 if doc_id % 5 == 0 else doc_id, text)
        for doc_id, text in zip(ids, texts)
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, converting nested arrays and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, (df.select(*columns) if columns else df).collect()))
