"""Encode documents to token IDs and decode them again, producing the same output as tiktoken.

Text is pre-tokenized (``pieces``), and the distinct pieces in each batch of a few megabytes are BPE-encoded
together from their prefixes (``bpe``). The vocabulary is broadcast, so no shuffle is needed.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.llm.arrays import lengths_to_offsets, pack
from chartveil.llm.bpe import PieceEncoder, Vocabulary
from chartveil.llm.pieces import SPLIT_PATTERN, pretokenize
from chartveil.llm.tasks import even_slices, id_and_text, map_slices, supply_package
from chartveil.llm.texts import TextBatch
from chartveil.sources import files

RANK_FILE = "byte_bpe_50k.tiktoken"
IDS_DDL = "doc_id long, ids array<int>"
# Bytes of text encoded per batch. Larger batches have more duplicate pieces and prefixes to reuse.
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Tokenizer:
    vocabulary: Vocabulary
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        rank_file: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> Tokenizer:
        """Load a rank file from any cluster file system, defaulting to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        path = (
            rank_file
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{RANK_FILE}"
        )
        return cls(
            Vocabulary.from_lines(files.read_bytes(spark, path).decode().splitlines()),
            pattern,
        )

    def encode(self, texts: TextBatch) -> pa.ListArray:
        pieces, first_piece_indices = pretokenize(texts, self.pattern)
        dict_encoded = pc.dictionary_encode(pack(pieces.data, pieces.offsets))
        ids_by_piece = self._encoder.encode(TextBatch.of(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(first_piece_indices), ids_by_piece.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        tokens = self._spelled(ids.flatten())
        return pack(
            tokens.data,
            tokens.offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def around_edit(
        self, ids: list[int], start: int | None, end: int | None, replacement: bytes
    ) -> tuple[list[int], bytes, list[int]]:
        """Return the unchanged prefix IDs, the edited bytes to re-encode, and the unchanged suffix IDs.

        No piece spans a visible character followed by a space, so tokens beyond the nearest such boundary on
        either side of the edit are unaffected.
        """
        tokens = self._spelled(pa.array(ids, pa.int32()))
        data, offsets = tokens.data, tokens.offsets
        start, end = (
            len(data) if offset is None else offset for offset in (start, end)
        )
        if not 0 <= start <= end <= len(data):
            raise ValueError(
                f"cannot replace the bytes {start} to {end} of a text of {len(data)}"
            )
        bounds = offsets[1:-1]
        safe_splits = 1 + np.flatnonzero(
            (data[bounds] == 0x20)
            & (data[bounds - 1] > 0x20)
            & (data[bounds - 1] < 0x7F)
        )
        left = safe_splits[offsets[safe_splits] < start].max(initial=0)
        right = safe_splits[offsets[safe_splits] > end].min(initial=len(ids))
        edited = (
            data[offsets[left] : start].tobytes()
            + replacement
            + data[end : offsets[right]].tobytes()
        )
        return ids[:left], edited, ids[right:]

    def _spelled(self, ids: pa.Array) -> TextBatch:
        tokens = self._tokens_by_id.take(ids)
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        return TextBatch.of(tokens)

    @cached_property
    def _encoder(self) -> PieceEncoder:
        return PieceEncoder(self.vocabulary)

    @cached_property
    def _tokens_by_id(self) -> pa.Array:
        tokens = self.vocabulary.tokens
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def encode_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each document, returning its ``doc_id`` and the token ``ids`` of its full text.

    With ``packed``, the IDs are a single binary value of little-endian 32-bit integers instead of an array.
    ``decode_again`` adds the round-tripped bytes as ``decoded``, using half as many Python workers as a separate
    ``make_decode_udf`` step.

    Special tokens are encoded as ordinary text. Null or empty text yields no tokens, and invalid UTF-8 is replaced
    with U+FFFD. Runtime is linear in text length, even for text without spaces. Null and duplicate ``doc_id``
    values are passed through.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batch: pa.RecordBatch) -> pa.Table:
        ids = tokenizer_bc.value.encode(TextBatch.of(batch["text"]))
        ids_col = (
            pack(
                ids.values.to_numpy().astype("<u4"),
                ids.offsets.to_numpy().astype(np.int64),
            )
            if packed
            else ids
        )
        table = pa.table({"doc_id": batch["doc_id"], "ids": ids_col})
        return (
            table.append_column("decoded", tokenizer_bc.value.decode(ids))
            if decode_again
            else table
        )

    schema = ("doc_id long, ids binary" if packed else IDS_DDL) + (
        ", decoded binary" if decode_again else ""
    )
    return map_slices(
        id_and_text(documents).withColumn("text", F.make_valid_utf8("text")),
        encode,
        schema,
        BATCH_BYTES,
    )


def reencode_edited_documents(edits: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and the updated ``ids``, re-encoding only the words around each edit.

    The result is identical to a full re-encode. Each input row has the previous ``ids`` and the ``text`` that
    replaces the UTF-8 bytes from ``start`` to ``end``. A null offset means the end of the previous text, so two
    nulls append. Null ``ids`` or ``text`` are treated as empty. An offset that is out of range or inside a
    multi-byte character raises an error.
    """
    supply_package(edits.sparkSession)
    tokenizer_bc = edits.sparkSession.sparkContext.broadcast(tokenizer)

    def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in even_slices(batch["ids"].value_lengths())
        ):
            rows = zip(
                *(chunk[name].to_pylist() for name in ("ids", "start", "end")),
                TextBatch.of(chunk["text"]),
            )
            splits = [
                tokenizer_bc.value.around_edit(ids or [], *edit) for ids, *edit in rows
            ]
            span_ids = tokenizer_bc.value.encode(
                TextBatch.of(pa.array([span for _, span, _ in splits], pa.binary()))
            )
            ids = [
                prefix + span + suffix
                for (prefix, _, suffix), span in zip(splits, span_ids.to_pylist())
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": pa.array(ids, span_ids.type)}
            )

    return edits.selectExpr(
        "bigint(doc_id) AS doc_id", "ids", "start", "`end`", "text"
    ).mapInArrow(apply_edits, IDS_DDL)


def make_decode_udf(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[Column | str], Column]:
    """Build a UDF that decodes token ID arrays to bytes. Null yields empty bytes; an unknown ID raises an error."""
    supply_package(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                tokenizer_bc.value.decode(ids[part])
                for part in even_slices(ids.value_lengths())
            ]
        )

    return F.arrow_udf(decode, "binary")
