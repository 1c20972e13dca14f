"""Queries that run each corpus operator on the full tables in a data directory, with a summary row per document or page.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). See each operator's docstring for how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.llm.byte_network import ByteConvNet
from chartveil.llm.captures import (
    assemble_captures,
    metadata_field,
    pages_to_warc_records,
)
from chartveil.llm.decontamination import find_contamination
from chartveil.llm.exact_dedup import find_exact_duplicates
from chartveil.llm.jaccard_join import find_near_duplicates
from chartveil.llm.license_templates import PHRASES
from chartveil.llm.licenses import match_confidence, format_labels, scan_licenses
from chartveil.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from chartveil.llm.sharding import assign_shards, write_shards
from chartveil.llm.substring_dedup import remove_repeated_passages
from chartveil.llm.tokenization import Tokenizer, encode_documents
from chartveil.llm.warc import read_archives, write_archives
from chartveil.sources.tables import read_table

# Fold counts for the quality model and the language model. One fold is held out of training.
QUALITY_FOLDS, LANGUAGE_FOLDS = 4, 7


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per-document removal of passages of at least 50 bytes that also occur in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed", "start", "end").alias("n_removed"),
        _size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, both from the three base phrases and from all templates."""
    matches = F.col("matches")
    base_matches = F.col("base")
    phrase_matches = F.filter(
        matches,
        lambda match: match["template"].isin([phrase.name for phrase in PHRASES]),
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", phrase_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _size("base").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        match_confidence(matches).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, fit_quality_model(documents, data_dir)).select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = Tokenizer.load(spark, rank_file)
    return encode_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        packed=True,
        decode_again=True,
    ).select(
        "doc_id",
        F.expr("octet_length(ids) DIV 4 AS n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.85 on four-word shingles."""
    result = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return result.documents.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarize the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        _total_length("spans", "first_word", "end_word").alias("n_hit"),
        _size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def fit_quality_model(documents: DataFrame, data_dir: str) -> ByteConvNet:
    """Train a quality model on ``documents`` using the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_quality_model(documents, labels.where(~is_held_out(QUALITY_FOLDS)))


def is_held_out(num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` is 2. Rows with a null id are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def _size(array_col: str) -> Column:
    return F.size(array_col).cast("long")


def _total_length(spans_col: str, start_field: str, end_field: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span[end_field] - span[start_field],
    )
