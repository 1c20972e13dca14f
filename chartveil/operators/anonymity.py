"""Measure the re-identification risk of masked patients and generalize them to reach k-anonymity.

An equivalence class is the set of patients who share the same quasi-identifier values. The operators aggregate
to class counts first and work on those, so even a class holding a third of all patients is a single row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartveil.functions.masks import zip_prefix
from chartveil.functions.periods import floor_to_band
from chartveil.functions.text import normalize_text
from chartveil.functions.tokens import Tokenizer, token_sha256
from chartveil.operators.skew import lookup
from chartveil.sources.tables import create_local_df, union_all

QUASI_IDENTIFIERS = ("birth_year", "gender", "zip_region")
MIN_CLASS_SIZE = 5

# (birth-year band width, ZIP prefix length) pairs, from finest to coarsest.
GENERALIZATION_STEPS = ((1, 3), (5, 3), (10, 2), (20, 1), (20, 0))

AGE_TOP_CODE = 90
SMALL_POPULATION_THRESHOLD = 20_000
SUPPRESSED_ZIP = "000"


def compute_equivalence_classes(
    patients: DataFrame,
    records: DataFrame,
    quasi_ids: Sequence[str] = QUASI_IDENTIFIERS,
) -> DataFrame:
    """Compute the size (k-anonymity) and diagnosis diversity (l-diversity) of each class of masked patients."""
    members = patients.select("patient_token", *quasi_ids)
    diagnosed = records.where("patient_token IS NOT NULL AND diagnosis IS NOT NULL")
    diagnosis_counts = (
        lookup(
            diagnosed, members, "patient_token", spread_by="record_token", how="inner"
        )
        .groupBy(*quasi_ids, "diagnosis")
        .agg(F.count("*").alias("records"))
    )
    return (
        union_all([members.select(*quasi_ids), diagnosis_counts.drop("diagnosis")])
        .groupBy(*quasi_ids)
        .agg(
            F.count_if(F.isnull("records")).alias("patient_count"),
            F.coalesce(F.sum("records"), F.lit(0)).alias("record_count"),
            F.count("records").alias("diagnosis_count"),
            (F.max("records") / F.sum("records")).alias("top_diagnosis_share"),
        )
    )


def measure_uniqueness(
    masked_df: DataFrame, quasi_id_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the rows that are unique or in small classes under each named set of quasi-identifiers.

    ``mean_risk`` is the average probability of re-identifying a person within their equivalence class.
    """
    base_counts = masked_df.groupBy(
        *dict.fromkeys(name for names in quasi_id_sets.values() for name in names)
    ).count()
    class_size = F.col("size")
    return union_all(
        base_counts.groupBy(*quasi_ids)
        .agg(F.sum("count").alias("size"))
        .select(
            F.lit(label).alias("known_columns"),
            F.count("*").alias("class_count"),
            F.count_if(class_size == 1).alias("unique_patients"),
            _patients_in_small_classes(class_size),
            F.try_divide(F.count("*"), F.sum(class_size)).alias("mean_risk"),
        )
        for label, quasi_ids in quasi_id_sets.items()
    )


def search_generalization_levels(
    patients: DataFrame,
    band_widths: Sequence[int] = (1, 5, 10, 20, 40),
    zip_lengths: Sequence[int] = (3, 2, 1, 0),
    max_at_risk_percent: int = 5,
) -> DataFrame:
    """Evaluate every combination of birth-year band width and ZIP prefix length on the masked patients.

    A level is ``acceptable`` if at most ``max_at_risk_percent`` percent of patients remain in small classes, and
    also ``finest`` if no other acceptable level is at least as precise in both dimensions.
    """
    levels = list(product(band_widths, zip_lengths))
    levels_array = F.arrays_zip(
        F.lit([width for width, _ in levels]).alias("band_years"),
        F.lit([length for _, length in levels]).alias("zip_length"),
    )
    class_sizes = (
        patients.groupBy(*QUASI_IDENTIFIERS)
        .count()
        .select("*", F.inline(levels_array))
        .groupBy(
            "band_years",
            "zip_length",
            *_generalized(F.col("band_years"), F.col("zip_length")),
        )
        .agg(F.sum("count").alias("size"))
    )
    levels_df = create_local_df(
        patients.sparkSession, levels, "band_years int, zip_length int"
    )
    level_stats = (
        union_all([levels_df, class_sizes])
        .groupBy("band_years", "zip_length")
        .agg(
            F.count("size").alias("class_count"),
            _patients_in_small_classes(F.col("size")),
            F.sum("size").alias("total"),
        )
        .withColumn(
            "acceptable",
            F.col("patients_below_five") * 100
            <= F.zeroifnull("total") * max_at_risk_percent,
        )
    )
    # Only one row per level remains, so an unpartitioned window is cheap.
    passed = F.collect_list(
        F.expr("if(acceptable, struct(band_years, zip_length), NULL)")
    ).over(Window.partitionBy())
    finer_or_equal = F.expr(
        "filter(passed, other -> other.band_years <= band_years AND other.zip_length >= zip_length)"
    )
    return (
        level_stats.withColumn("passed", passed)
        .withColumn("finest", F.col("acceptable") & (F.size(finer_or_equal) == 1))
        .drop("total", "passed")
    )


def generalize_to_k_anonymity(
    patients: DataFrame,
    steps: Sequence[tuple[int, int]] = GENERALIZATION_STEPS,
    k: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Release each masked patient at the first step where their class has at least ``k`` unreleased patients.

    Patients who never reach ``k`` are suppressed and keep only their token. The steps run on class counts, so
    ``patients`` is scanned only twice: once to count and once to join each class's result back.
    """
    # Struct equality is null-safe, so classes with a null quasi-identifier still match in the join.
    class_key = F.struct(*QUASI_IDENTIFIERS).alias("class")
    classes = (
        patients.groupBy(*QUASI_IDENTIFIERS).count().withColumn("release", F.lit(None))
    )
    for step_no, (width, length) in enumerate(steps, 1):
        birth_from, gender, zip_part = _generalized(F.lit(width), F.lit(length))
        candidate = F.struct(
            F.lit(step_no).alias("release_round"),
            birth_from,
            F.lit(width).alias("band_years"),
            gender,
            zip_part,
        )
        unreleased_count = F.sum(F.expr("if(release IS NULL, count, 0)")).over(
            Window.partitionBy("offer")
        )
        classes = classes.withColumn("offer", candidate).withColumn(
            "release",
            F.coalesce("release", F.when(unreleased_count >= k, F.col("offer"))),
        )
    members = patients.select("patient_token", class_key)
    released = lookup(
        members,
        classes.select(class_key, "release"),
        "class",
        spread_by="patient_token",
    )
    return released.select("patient_token", "release.*")


def build_strict_release(
    patients: DataFrame,
    zip_areas: DataFrame,
    release_year: int,
    tokenizer: Tokenizer = token_sha256,
) -> DataFrame:
    """De-identify raw patients, top-coding ages and suppressing low-population ZIP prefixes.

    The output contains no initials or trailing digits of identifiers.
    """
    allowed_zips = zip_areas.where(
        F.col("population") > SMALL_POPULATION_THRESHOLD
    ).selectExpr("zip_prefix", "zip_prefix AS shown")
    with_zip_prefix = patients.withColumn(
        "zip_prefix", zip_prefix(normalize_text(F.col("zip")))
    )
    is_top_coded = release_year - F.year("dob") >= AGE_TOP_CODE
    return lookup(
        with_zip_prefix, allowed_zips, "zip_prefix", spread_by="patient_id"
    ).select(
        tokenizer(F.col("patient_id")).alias("patient_token"),
        F.when(~is_top_coded, F.year("dob")).alias("birth_year"),
        is_top_coded.alias("aged_90_plus"),
        "gender",
        "state",
        F.coalesce("shown", F.lit(SUPPRESSED_ZIP)).alias("zip_region"),
    )


def _generalized(
    band_years: Column, zip_length: Column
) -> tuple[Column, Column, Column]:
    """Generalize the quasi-identifiers to one level. At length 0 every ZIP, even null, becomes an empty string."""
    zip_part = F.when(zip_length == 0, "").otherwise(
        F.substring("zip_region", 1, zip_length)
    )
    return (
        floor_to_band(F.col("birth_year"), band_years).alias("birth_from"),
        F.col("gender"),
        zip_part.alias("zip_part"),
    )


def _patients_in_small_classes(class_size: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(class_size < MIN_CLASS_SIZE, class_size))).alias(
        "patients_below_five"
    )
