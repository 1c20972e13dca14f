"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering built on it.

Shingle frequencies are counted across the corpus and used to compute each document's ``prefix_signatures``. Exact
duplicates are collapsed to their minimum id. ``similarity_join`` then compares all pairs in each signature's posting
list (the documents that have the signature), splitting long lists into slices.

A cluster of n near duplicates has n * n / 2 edges. ``find_near_duplicates`` only needs the connected components, so
it first compares each posting list against one of its members, the hub. This connects a cluster with a few
comparisons per member. Only postings that remain in different components are then paired, since no other pair can
change the result.

Candidate pairs are always verified on the actual words rather than their hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.llm.arrays import to_list_array, to_struct_array
from chartveil.llm.blocks import BLOCK_BYTES, Block, Blocks
from chartveil.llm.prefix_signatures import (
    CLASS_LIMITS,
    SignatureScheme,
    shingle_hashes,
    extract_shingles,
)
from chartveil.llm.tasks import keep_documents, stage
from chartveil.llm.texts import TextBatch
from chartveil.operators.components import assign_component_ids
from chartveil.operators.skew import lookup

# Approximate number of postings per slice when generating candidate pairs for a signature.
SLICE_HOLDERS = 128
# Hub rounds continue while the remaining pairs per posting exceed this and the last round at least halved the pairs.
PAIRS_PER_HOLDER = 16

_SIGNATURES_DDL = "doc_id long, size long, digest binary, text string, signatures array<struct<signature: long, reach: long>>"
_LINK_COLUMNS = ("a", "b", "intersection", "union")


class NearDuplicateResult(NamedTuple):
    """Component assignments for every input row, and the verified edges between distinct texts.

    ``documents`` has ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and
    ``copy_of`` (the minimum id with the same words). ``links`` holds pairs ``a < b`` of ``copy_of`` ids, with the
    sizes of their shingle ``intersection`` and ``union``.
    """

    documents: DataFrame
    links: DataFrame


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = CLASS_LIMITS,
    block_bytes: int = BLOCK_BYTES,
) -> NearDuplicateResult:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text's shingle set is its distinct n-grams of
    ``shingle_words`` words, or a single shingle of all its words if it is shorter. Components are exact, but the
    returned links are only guaranteed to span each one. ``n_shingles`` counts distinct 64-bit hashes.
    ``class_limits`` and ``block_bytes`` only affect performance.

    A null text or one with no words has an empty set and matches nothing. Repeated rows are exact duplicates, and
    different texts with the same id share their links. A row with a null id matches nothing and has a null component.
    Texts are never truncated.
    """
    shingle_sets = _ShingleSets(
        documents, shingle_words, threshold, class_limits, block_bytes
    )
    edges, components = _find_spanning_edges(shingle_sets)
    return NearDuplicateResult(shingle_sets.documents_in(components), edges)


def similarity_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = CLASS_LIMITS,
    block_bytes: int = BLOCK_BYTES,
) -> NearDuplicateResult:
    """Like ``find_near_duplicates``, but return all links and each row's degree ``n_links``, counting duplicates."""
    shingle_sets = _ShingleSets(
        documents, shingle_words, threshold, class_limits, block_bytes
    )
    edges = shingle_sets.verified(
        _cross_group_candidates(
            stage(_find_cross_group_postings(shingle_sets.holders()))
        )
    )
    clustered = stage(shingle_sets.documents_in(assign_component_ids(edges)))

    duplicate_counts = clustered.where("n_shingles > 0").groupBy("copy_of").count()
    directed_edges = (
        edges.select("a", "b")
        .distinct()
        .selectExpr("stack(2, a, b, b, a) AS (node, copy_of)")
    )
    neighbor_counts = lookup(
        directed_edges, duplicate_counts, "copy_of", spread_by="node"
    ).select("node", "count")
    degrees = (
        duplicate_counts.union(neighbor_counts)
        .groupBy("copy_of")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    with_degrees = lookup(clustered, degrees, "copy_of", spread_by="doc_id")
    return NearDuplicateResult(
        with_degrees.select(
            *clustered.columns, F.zeroifnull("n_links").alias("n_links")
        ),
        edges,
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``documents``, keeping the minimum id of each near-duplicate cluster and all rows with a null id."""
    clustered = find_near_duplicates(documents, shingle_words, threshold).documents
    return keep_documents(
        documents, clustered.selectExpr("doc_id", "doc_id = component_id AS kept")
    )


class _ShingleSets:
    """The shingle sets and signatures of a corpus. Each distinct text that could have a match is a ``node``."""

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int,
        threshold: float,
        class_limits: Sequence[int],
        block_bytes: int,
    ) -> None:
        if not 0.001 <= threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold lies between 0.001 and 1, and a shingle has at least one word"
            )
        scheme = SignatureScheme(
            Fraction(threshold).limit_denominator(1_000_000),
            tuple(sorted(class_limits)),
        )
        blocks = Blocks(documents, block_bytes)
        self._shingle_words = shingle_words
        self._threshold = scheme.threshold
        self._block_count = blocks.count

        frequencies = blocks.tally(
            lambda texts: shingle_hashes(texts, shingle_words)[1]
        )
        signatures = blocks.map(
            lambda block: _compute_signatures(block, shingle_words, scheme),
            _SIGNATURES_DDL,
            frequencies=frequencies,
        )
        self._signed = stage(signatures)
        first_values = (
            F.first(name).alias(name) for name in ("size", "text", "signatures")
        )
        by_digest = self._signed.where("digest IS NOT NULL").groupBy("digest")
        self._nodes = stage(by_digest.agg(F.min("doc_id").alias("node"), *first_values))

    def holders(self) -> DataFrame:
        """Return one posting per node and ``signature``, with each node initially in its own component."""
        return self._nodes.select(
            "node", F.col("node").alias("group_id"), "size", F.inline("signatures")
        )

    def documents_in(self, components: DataFrame) -> DataFrame:
        """Build ``NearDuplicateResult.documents`` from the ``group_id`` of each linked ``node``."""
        node_components = _with_group_ids(self._nodes, components).select(
            "digest", "group_id", "node"
        )
        rows = self._signed.select("doc_id", "size", "digest")
        candidates = lookup(
            rows.where("digest IS NOT NULL"),
            node_components,
            "digest",
            spread_by="doc_id",
        ).drop("digest")
        singletons = rows.where("digest IS NULL").select(
            "doc_id", "size", "doc_id", "doc_id"
        )
        return candidates.union(singletons).toDF(
            "doc_id", "n_shingles", "component_id", "copy_of"
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the ``(host, guest)`` node pairs that meet the threshold, without shuffling two texts per pair.

        Hosts are the build side: they are hash-partitioned into blocks whose shingle sets a task holds in memory.
        Guests are the probe side: each is sent once to every block that contains one of its hosts, and is streamed.
        """
        block_assignments = (
            candidates.withColumn(
                "block", F.pmod(F.xxhash64("host"), F.lit(self._block_count))
            )
            .selectExpr(
                "block",
                "stack(2, host, false, NULL, guest, true, host) AS (node, is_guest, host)",
            )
            .groupBy("block", "node", "is_guest")
            .agg(F.collect_set("host").alias("hosts"))
        )
        sorted_rows = (
            block_assignments.join(
                self._nodes.select("node", "text").hint("merge"), "node"
            )
            .repartition("block")
            .sortWithinPartitions("block", "is_guest")
        )
        shingle_words = self._shingle_words
        threshold = self._threshold
        schema = ", ".join(f"`{name}` long" for name in _LINK_COLUMNS)
        return stage(
            sorted_rows.mapInArrow(
                lambda batches: _verify_candidates(batches, shingle_words, threshold),
                schema,
            )
        )


def _compute_signatures(
    block: Block, shingle_words: int, scheme: SignatureScheme
) -> pa.Table:
    """Compute each row's set size and signatures. Text and digest are null unless the row has an id and signatures."""
    num_rows = len(block.texts)
    rows, tokens = shingle_hashes(block.texts, shingle_words)
    signature_rows, signatures, max_match_sizes = scheme.sign(
        rows, tokens, block.totals("frequencies", tokens)
    )
    candidate_mask = (np.bincount(signature_rows, minlength=num_rows) > 0) & block.rows[
        "doc_id"
    ].is_valid().to_numpy()
    digests = [
        (
            hashlib.sha256(b" ".join(text.lower().split())).digest()
            if is_candidate
            else None
        )
        for text, is_candidate in zip(block.texts, candidate_mask)
    ]
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "size": np.bincount(rows, minlength=num_rows),
            "digest": pa.array(digests, pa.binary()),
            "text": pc.if_else(candidate_mask, block.rows["text"], None),
            "signatures": to_list_array(
                to_struct_array(
                    signature=signatures.view(np.int64), reach=max_match_sizes
                ),
                signature_rows,
                num_rows,
            ),
        }
    )


def _find_spanning_edges(shingle_sets: _ShingleSets) -> tuple[DataFrame, DataFrame]:
    """Return verified edges that span every component, and the ``group_id`` of each linked ``node``."""
    postings = shingle_sets.holders().withColumn("outside", F.lit(True))
    edges = None
    prev_num_pairs = math.inf
    while True:
        postings = stage(_assign_hubs(postings))
        hub_candidates = postings.where(
            "group_id <> hub.group_id AND size <= hub.reach AND hub.size <= reach"
        )
        new_edges = shingle_sets.verified(
            hub_candidates.selectExpr("node AS host", "hub.node AS guest")
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        components = assign_component_ids(edges)
        # Each hub has now been checked against its signature's entire posting list, so it can be dropped.
        postings = stage(
            _find_cross_group_postings(
                _with_group_ids(
                    postings.where("node <> hub.node").drop("hub", "group_id"),
                    components,
                )
            )
        )
        num_postings, num_pairs = postings.selectExpr(
            "count(*)", "coalesce(sum(if(outside, holders, 0)), 0)"
        ).first()
        if (
            num_pairs <= PAIRS_PER_HOLDER * num_postings
            or 2 * num_pairs > prev_num_pairs
        ):
            break
        postings = postings.drop("holders")
        prev_num_pairs = num_pairs

    if (
        num_pairs
        and not (
            new_edges := shingle_sets.verified(_cross_group_candidates(postings))
        ).isEmpty()
    ):
        edges = edges.union(new_edges)
        components = assign_component_ids(
            components.toDF("a", "b").union(new_edges.select("a", "b"))
        )
    return edges.distinct(), components


def _assign_hubs(postings: DataFrame) -> DataFrame:
    """Keep the postings that could match another with the same signature, and add that signature's ``hub``.

    The hub is chosen from outside the signature's largest component and has the fewest rare tokens, which makes it
    the most likely to match the other postings.
    """
    hub_priority = F.struct(
        "outside", F.col("reach") / F.col("size"), F.bitwise_not("node")
    )
    signature_stats = postings.groupBy("signature").agg(
        F.max_by(F.struct("node", "group_id", "size", "reach"), hub_priority).alias(
            "hub"
        ),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.count("*").alias("holders"),
    )
    joined = lookup(
        postings,
        signature_stats.where("holders > 1"),
        "signature",
        spread_by="node",
        how="inner",
    )
    return joined.where("size <= most_reach AND reach >= least_size").select(
        "signature", "node", "group_id", "size", "reach", "hub"
    )


def _find_cross_group_postings(postings: DataFrame) -> DataFrame:
    """Keep posting lists that span multiple components, adding their length and flagging rows outside the largest."""
    signature_stats = (
        postings.groupBy("signature", "group_id")
        .count()
        .groupBy("signature")
        .agg(
            F.max(F.struct("count", "group_id")).alias("largest"),
            F.sum("count").alias("holders"),
        )
        .where("holders > largest.count")
    )
    joined = lookup(
        postings, signature_stats, "signature", spread_by="node", how="inner"
    )
    return joined.withColumn(
        "outside", F.col("group_id") != F.col("largest.group_id")
    ).drop("largest")


def _cross_group_candidates(postings: DataFrame) -> DataFrame:
    """Pair each posting outside its signature's largest component (``guest``) with those in other components."""
    num_slices = F.ceil(F.col("holders") / SLICE_HOLDERS)
    build_side = postings.withColumn("slice", F.pmod(F.xxhash64("node"), num_slices))
    probe_side = postings.where("outside").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    return (
        build_side.alias("h")
        .join(probe_side.alias("g"), ["signature", "slice"])
        .where(
            "(NOT h.outside OR h.group_id < g.group_id) AND h.size <= g.reach AND g.size <= h.reach"
        )
        .groupBy(
            F.least("h.node", "g.node").alias("a"),
            F.greatest("h.node", "g.node").alias("b"),
        )
        .agg(F.min("h.node").alias("host"))
        .selectExpr("host", "if(host = a, b, a) AS guest")
    )


def _with_group_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "group_id", F.coalesce("group_id", "node")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    current_block = None
    build_sets = defaultdict(list)
    for batch in batches:
        edges = []
        columns = (batch[name].to_pylist() for name in ("block", "node", "hosts"))
        for block, node, build_nodes, text in zip(
            *columns, TextBatch.of(batch["text"])
        ):
            if block != current_block:
                current_block = block
                build_sets.clear()
            shingles = extract_shingles(text, shingle_words)
            if not build_nodes:
                build_sets[node].append(shingles)
            for build_node in build_nodes:
                for build_shingles in build_sets[build_node]:
                    intersection = len(shingles & build_shingles)
                    union = len(shingles) + len(build_shingles) - intersection
                    if (
                        intersection * threshold.denominator
                        >= union * threshold.numerator
                    ):
                        edges.append(
                            (
                                min(build_node, node),
                                max(build_node, node),
                                intersection,
                                union,
                            )
                        )
        yield pa.record_batch(
            dict(
                zip(
                    _LINK_COLUMNS,
                    np.array(edges, np.int64).reshape(-1, len(_LINK_COLUMNS)).T,
                )
            )
        )
