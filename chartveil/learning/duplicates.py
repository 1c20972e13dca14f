"""Unsupervised, typo-tolerant detection of duplicate patient records.

Implements the Fellegi-Sunter record linkage model. Record pairs are compared field by field. Agreement rates for
non-matches (u probabilities) are estimated from random pairs; those for matches (m probabilities) are learned by
expectation maximization. Twins at one address closely resemble a match, so the probabilities are meant for review.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartveil.operators.identity import normalize_phone, normalize_ssn
from chartveil.operators.screening import bloom_prefilter
from chartveil.operators.skew import lookup
from chartveil.sources.scratch import materialize
from chartveil.sources.tables import create_local_df

AGREEMENT_LEVELS = ("different", "close", "equal")
COMPARISONS = ("first_name", "last_name", "dob", "ssn", "contact")

# Records are compared if they share at least one blocking key. No two typos or changes break all the keys, and no
# key matches on household alone. Blocks on just a name or a birth date would grow with the table,
# so each key also includes a number, an address, or part of the other name. If that name is missing, it is
# treated as a distinct value.
BLOCKING_KEYS = (
    ("ssn",),
    ("first_name", "dob", "coalesce(left(last_name, 2), '')"),
    ("first_name", "dob", "coalesce(right(last_name, 2), '')"),
    ("last_name", "dob", "coalesce(left(first_name, 1), '')"),
    ("last_name", "dob", "coalesce(right(first_name, 2), '')"),
    ("dob", "left(ssn, 5)"),
    ("dob", "right(ssn, 4)"),
    ("phone", "dob"),
    ("address", "dob"),
    ("first_name", "phone"),
    ("first_name", "address"),
)
# To limit skew, the pairs of a large block are split across tasks in tiles of about this many records per side.
TILE_SIDE = 200

# Initial m (match) and u (non-match) probabilities, by agreement level.
_INITIAL_M_PROBS = (0.05, 0.05, 0.9)
_INITIAL_U_PROBS = (0.9, 0.05, 0.05)
_EM_ITERATIONS = 100


@dataclass(frozen=True)
class MatchModel:
    """The m (``same_person``) and u (``strangers``) probabilities by comparison and level, and the prior match odds."""

    same_person: Mapping[str, list[float]]
    strangers: Mapping[str, list[float]]
    prior_odds: float

    def probability(self) -> Column:
        """Return the match probability of a compared pair. A missing field contributes zero weight."""
        log_odds = F.lit(math.log(self.prior_odds))
        for name in COMPARISONS:
            weights = [
                math.log(m / u)
                for m, u in zip(self.same_person[name], self.strangers[name])
            ]
            log_odds += F.zeroifnull(F.get(F.lit(weights), name))
        return 1 / (1 + F.exp(-log_odds))

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, *level_probs, self.prior_odds)
            for name in COMPARISONS
            for level_probs in zip(
                AGREEMENT_LEVELS, self.same_person[name], self.strangers[name]
            )
        ]
        return create_local_df(
            spark,
            rows,
            "field string, level string, same_person double, strangers double, prior_odds double",
        )


def fit_and_score_matches(
    patients: DataFrame, threshold: float = 0.9
) -> tuple[MatchModel, DataFrame]:
    """Fit the model and return it along with pairs of patient IDs ``a < b`` and their ``match_probability``.

    Exact duplicates are compared only with the lowest ID in their group, which represents it. All other pairs
    that share a block are scored. Only pairs at or above ``threshold`` and each ID's best match are returned.
    """
    records = materialize(
        patients.select("patient_id", _normalize_match_fields().alias("details"))
    )
    population = records.count()
    deduped = records.groupBy("details").agg(
        F.min("patient_id").alias("first_id"), F.expr("count(*) > 1 AS repeated")
    )
    deduped = materialize(deduped.withColumn("row", F.monotonically_increasing_id()))

    duplicate_groups = (
        _with_blocking_keys(deduped.where("repeated"))
        .where("size(blocks) > 0")
        .select("details", "first_id")
    )
    exact_matches = lookup(
        bloom_prefilter(records, duplicate_groups, "details"),
        duplicate_groups,
        "details",
        spread_by="patient_id",
        how="inner",
    )
    exact_matches = materialize(exact_matches.where("first_id < patient_id"))
    exact_matches = exact_matches.selectExpr(
        "first_id AS a", "patient_id AS b", "details AS one", "details AS other"
    )
    candidates = exact_matches.union(_generate_candidate_pairs(deduped)).select(
        "a", "b", *_comparison_vector()
    )
    model = _fit_em(
        _count_agreement_patterns(candidates),
        _count_agreement_patterns(
            _sample_random_pairs(records, population).select(*_comparison_vector())
        ),
        population,
    )

    scored = candidates.select("a", "b", model.probability().alias("match_probability"))
    best_matches = select_best_matches(scored).selectExpr(
        "least(patient_id, best_match_id)",
        "greatest(patient_id, best_match_id)",
        "match_probability",
    )
    return model, materialize(
        scored.where(F.col("match_probability") >= threshold)
        .union(best_matches)
        .distinct()
    )


def select_best_matches(pairs: DataFrame) -> DataFrame:
    """Return the most likely ``best_match_id`` and its ``match_probability`` for each ``patient_id`` in ``pairs``."""
    symmetric_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (patient_id, other)", "match_probability"
    )
    return symmetric_pairs.groupBy("patient_id").agg(
        F.expr("min_by(other, struct(-match_probability, other)) AS best_match_id"),
        F.max("match_probability").alias("match_probability"),
    )


def _normalize_match_fields() -> Column:
    """Return a struct of the match fields, lowercased and without punctuation. Blanks and placeholders become null."""
    text_fields = (
        F.nullif(
            F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", ""), F.lit("")
        ).alias(name)
        for name in ("first_name", "last_name", "address")
    )
    return F.struct(
        *text_fields,
        F.date_format("dob", "yyyyMMdd").alias("dob"),
        normalize_ssn(F.col("ssn")).alias("ssn"),
        normalize_phone(F.col("phone")).alias("phone"),
    )


def _hash_blocking_key(values: tuple[str, ...]) -> Column:
    all_not_null = F.expr(" AND ".join(f"{value} IS NOT NULL" for value in values))
    return F.when(
        all_not_null, F.xxhash64(F.lit(",".join(values)), *map(F.expr, values))
    )


def _with_blocking_keys(rows: DataFrame) -> DataFrame:
    blocks = F.array_compact(
        F.array(*(_hash_blocking_key(fields) for fields in BLOCKING_KEYS))
    )
    return rows.select("*", "details.*").select(*rows.columns, blocks.alias("blocks"))


def _filter_shared_blocks(deduped: DataFrame) -> DataFrame:
    """Keep the records that share a block with another, listing those blocks and their sizes, sorted, in ``shared``.

    Most blocks hold a single record, so sizes are computed on row IDs alone and the details are joined back afterwards.
    """
    memberships = _with_blocking_keys(deduped).select(
        "row", F.explode("blocks").alias("block")
    )
    shared_memberships = memberships.withColumn(
        "size", F.count("*").over(Window.partitionBy("block"))
    ).where("size > 1")
    shared_blocks = materialize(
        shared_memberships.groupBy("row").agg(
            F.expr("sort_array(collect_list(struct(block, size))) AS shared")
        )
    )
    return materialize(
        bloom_prefilter(deduped, shared_blocks, "row")
        .join(shared_blocks, "row")
        .select("first_id", "details", "shared")
    )


def _generate_candidate_pairs(deduped: DataFrame) -> DataFrame:
    """Return IDs ``a < b`` and details ``one`` and ``other`` for each pair, emitted from its first shared block."""
    tiles_per_side = F.ceil(F.col("own.size") / TILE_SIDE)
    members = (
        _filter_shared_blocks(deduped)
        .select("*", F.posexplode("shared").alias("place", "own"))
        .withColumn("side", F.pmod(F.xxhash64("first_id", "details"), tiles_per_side))
        .withColumn("other_side", F.explode(F.sequence(F.lit(0), tiles_per_side - 1)))
        .selectExpr(
            "own.block",
            "least(side, other_side) AS tile_row",
            "greatest(side, other_side) AS tile_column",
            "struct(first_id, side, details, slice(shared.block, 1, place) AS earlier) AS member",
        )
    )
    tile_key = ["block", "tile_row", "tile_column"]
    return (
        members.repartition(*tile_key)
        .groupBy(*tile_key)
        .agg(F.collect_list("member").alias("members"))
        .withColumn("one", F.explode("members"))
        .withColumn("other", F.explode("members"))
        .where(
            "one.first_id < other.first_id AND (tile_row = tile_column OR one.side <> other.side)"
        )
        .where("NOT arrays_overlap(one.earlier, other.earlier)")
        .selectExpr(
            "one.first_id AS a",
            "other.first_id AS b",
            "one.details AS one",
            "other.details AS other",
        )
    )


def _comparison_vector() -> list[Column]:
    """Compare the structs ``one`` and ``other``, returning an index into ``AGREEMENT_LEVELS`` per comparison.

    Phone and address change together when people move, so they are combined into one ``contact`` comparison.
    """
    return [
        _agreement_level("first_name", slips=1).alias("first_name"),
        _agreement_level("last_name", slips=2).alias("last_name"),
        _agreement_level("dob", slips=2).alias("dob"),
        _agreement_level("ssn", slips=2).alias("ssn"),
        F.greatest(
            _agreement_level("phone", slips=2), _agreement_level("address", slips=1)
        ).alias("contact"),
    ]


def _agreement_level(field: str, slips: int) -> Column:
    left, right = f"one.{field}", f"other.{field}"
    return F.expr(
        f"if({left} = {right}, 2, int(levenshtein({left}, {right}, {slips}) > 0))"
    )


def _sample_random_pairs(records: DataFrame, population: int) -> DataFrame:
    """Sample presumed non-matching pairs by taking two records from each of many small hash buckets."""
    bucket = F.pmod(F.xxhash64("patient_id"), F.lit(population // 3 + 1))
    return (
        records.groupBy(bucket)
        .agg(
            F.min_by("details", "patient_id").alias("one"),
            F.max_by("details", "patient_id").alias("other"),
            F.count("*").alias("size"),
        )
        .where("size > 1")
    )


def _count_agreement_patterns(
    comparison_vectors: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the one-hot encoded agreement patterns and their pair counts. There are at most 4^5 patterns."""
    rows = comparison_vectors.groupBy(*COMPARISONS).count().fillna(-1).collect()
    pattern_counts = np.array(sorted(rows), dtype=float).reshape(
        -1, len(COMPARISONS) + 1
    )
    return (
        pattern_counts[:, :-1, None] == np.arange(len(AGREEMENT_LEVELS)),
        pattern_counts[:, -1],
    )


def _estimate_level_probs(
    patterns: np.ndarray, pair_counts: np.ndarray, pseudocounts: tuple[float, ...]
) -> np.ndarray:
    """Estimate the probability of each level per comparison. Additive smoothing keeps every probability above zero."""
    counts = np.tensordot(pair_counts, patterns, axes=1) + pseudocounts
    return counts / counts.sum(axis=1, keepdims=True)


def _fit_em(
    candidates: tuple[np.ndarray, np.ndarray],
    random_pairs: tuple[np.ndarray, np.ndarray],
    population: int,
) -> MatchModel:
    """Run expectation maximization over all record pairs, treating pairs that share no block as non-matches."""
    patterns, pair_counts = candidates
    total_pairs = max(population * (population - 1) / 2, 1)
    u_probs = _estimate_level_probs(*random_pairs, _INITIAL_U_PROBS)
    m_probs = np.tile(_INITIAL_M_PROBS, (len(COMPARISONS), 1))
    expected_matches = pair_counts / 2
    for _ in range(_EM_ITERATIONS):
        prior_odds = max(expected_matches.sum(), 1e-3) / total_pairs
        odds = prior_odds * np.exp(np.tensordot(patterns, np.log(m_probs / u_probs)))
        expected_matches = pair_counts * odds / (1 + odds)
        m_probs = _estimate_level_probs(patterns, expected_matches, _INITIAL_M_PROBS)
    return MatchModel(
        dict(zip(COMPARISONS, m_probs.tolist())),
        dict(zip(COMPARISONS, u_probs.tolist())),
        float(prior_odds),
    )
