"""Document quality scoring with a byte-level convolutional network (``byte_network``).

The model is trained on a bounded sample of the labelled documents. Inference covers every byte of every document
and runs within each partition, without a shuffle. The text is the only input feature.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.llm.arrays import lengths_to_offsets, pack
from chartveil.llm.blocks import entry_offsets, unpack
from chartveil.llm.byte_network import CHUNK_BYTES, ByteConvNet, chunk_texts, fit
from chartveil.llm.tasks import id_and_text, text_function
from chartveil.llm.texts import TextBatch

QUALITY_THRESHOLD = 0.7


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_chunks_per_example: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> ByteConvNet:
    """Train a quality classifier on ``labels`` (``doc_id``, and ``quality`` 0 or 1).

    Samples the ``max_examples`` labelled documents with the lowest id hashes. Each contributes at most
    ``max_chunks_per_example`` chunks, spread across its full length, so the defaults collect at most 33 MB.

    Labels with a null id, an invalid quality or no matching document are ignored. Conflicting labels are averaged,
    and only one text is used per duplicate id. If there are no labels, the model scores every text 0.5.
    """
    rows = id_and_text(documents)
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("double").alias("quality")
    ).where("quality IN (0, 1)")
    sample = (
        valid_labels.join(rows, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_examples)
    )

    def sample_chunks(texts: TextBatch) -> pa.Array:
        chunks, counts = chunk_texts(texts, max_chunks_per_example)
        return pack(chunks.ravel(), lengths_to_offsets(counts) * CHUNK_BYTES)

    sample_chunks_udf = text_function(rows.sparkSession, sample_chunks, "binary")
    labelled = rows.join(F.broadcast(sample), "doc_id").withColumn(
        "chunks", sample_chunks_udf("text")
    )
    examples = (
        labelled.groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    chunks = unpack(examples["chunks"], np.uint16).reshape(-1, CHUNK_BYTES)
    counts = np.diff(entry_offsets(examples["chunks"], np.uint16)) // CHUNK_BYTES
    return fit(
        chunks, counts, examples["label"].to_numpy().astype(np.float32), steps, seed
    )


def score_quality(documents: DataFrame, model: ByteConvNet) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of good quality rounded to six decimal places.

    A null text is treated as empty, and an empty text is scored as one chunk of padding. Texts are never truncated.
    Null and duplicate ids are passed through.
    """
    return documents.select("doc_id", _score(documents, model).alias("score"))


def drop_low_quality(
    documents: DataFrame, model: ByteConvNet, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter ``documents`` to rows with a quality score of at least ``min_score``."""
    return documents.where(_score(documents, model) >= min_score)


def _score(documents: DataFrame, model: ByteConvNet) -> Column:
    def score_batch(texts: TextBatch) -> pa.Array:
        return pa.array(model.probabilities(texts).round(6))

    return text_function(documents.sparkSession, score_batch, "double")(
        F.col("text").cast("string")
    )
