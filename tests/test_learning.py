"""Tests for the ML models, including their accuracy on held-out data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartveil.learning import column_classifier, duplicates
from chartveil.learning.column_classifier import ColumnClassifier, extract_column_terms
from chartveil.learning.demographics import sample_patients, learn_distribution
from chartveil.learning.duplicates import fit_and_score_matches
from chartveil.operators.identity import assign_person_ids
from chartveil.plans.inputs import Inputs
from chartveil.plans.learning import queries
from chartveil.plans.statements import statement
from chartveil.schemas import PATIENTS
from chartveil.sources.store import open_table
from chartveil.sources.synthetic import SyntheticRegister
from tests.helpers import (
    collect_sorted_rows,
    run_sql,
    make_sparse_df,
    make_uploads,
    work_done,
)

HELD_OUT_VERDICTS_SQL = """-- uses: upload_findings, verdicts
SELECT upload_id, column_no, verdict, coalesce(types[1], 'none') AS rule_category
FROM upload_findings JOIN verdicts USING (dataset, column_no) WHERE upload_id % 5 = 0
"""
OUTCOMES_SQL = """
SELECT sha256(patient_id::VARCHAR) AS patient_token, patient_id % 5 = 0 AS held_out,
       count(record_id) >= 5 AS frequent, coalesce(-year(dob), -9999) AS age_rank
FROM patients LEFT JOIN medical_records USING (patient_id) GROUP BY patient_id, dob
"""


@pytest.mark.parametrize(("verdict", "expected"), [("SSN", "SSN"), (None, "none")])
def test_classifier_handles_single_label_or_no_labels(
    spark, tmp_path, verdict, expected
):
    uploads = make_uploads(spark, ("full", ["a", None], [["x"]]))
    terms_df = extract_column_terms(uploads, uploads.findings())
    ColumnClassifier.train(
        terms_df.withColumn("verdict", F.lit(verdict)).dropna()
    ).save(spark, str(tmp_path))
    predictions_df = ColumnClassifier.load(spark, str(tmp_path)).predict(terms_df)
    assert (
        collect_sorted_rows(predictions_df, "predicted_category") == [(expected,)] * 2
    )


def test_classifier_supports_over_1000_categories(spark, monkeypatch):
    monkeypatch.setattr(column_classifier, "HASH_BUCKETS", 256)
    monkeypatch.setattr(column_classifier, "ITERATIONS", 3)
    terms_df = spark.range(0, 1100, 1, 1).selectExpr(
        "array('name' || id) AS name_terms",
        "array('value' || id) AS value_terms",
        "'category' || id AS verdict",
    )
    classifier = ColumnClassifier.train(terms_df)
    assert len(classifier.categories) == 1100
    assert (
        classifier.predict(terms_df).where("predicted_category = verdict").count()
        > 1000
    )


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)


def test_raw_and_masked_admission_models_match_age_baseline_auc(
    spark, medium_dir, tmp_path
):
    predictions = queries.learn_masked_utility(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    outcomes = run_sql(OUTCOMES_SQL, medium_dir).to_pandas()
    joined = outcomes.merge(predictions)
    assert len(joined) == len(outcomes) == len(predictions)
    test_set = joined[joined.held_out]
    baseline_auc, raw_auc, masked_auc = (
        compute_roc_auc(test_set[name], test_set.frequent)
        for name in ("age_rank", "raw_probability", "masked_probability")
    )
    assert min(raw_auc, masked_auc) > baseline_auc - 0.02
    report = open_table(spark, str(tmp_path / "utility")).first()
    assert tuple(report) == pytest.approx(
        (raw_auc, masked_auc, raw_auc - masked_auc), abs=1e-3
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_patient_models_return_one_row_per_patient_on_edge_case_data(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    patient_count = Inputs(spark, data_dir)["patients"].count()
    has_valid_probabilities = (
        "raw_probability BETWEEN 0 AND 1 AND masked_probability BETWEEN 0 AND 1"
    )
    assert (
        queries.learn_masked_utility(spark, data_dir)
        .where(has_valid_probabilities)
        .count()
        == patient_count
    )
    assert queries.learn_synthetic_patients(spark, data_dir).count() == patient_count
    assert (
        queries.learn_duplicate_patients(spark, data_dir)
        .where("person_id <= patient_id")
        .count()
        == patient_count
    )


def test_sampled_patients_match_source_distribution(spark, medium_dir, tmp_path):
    sampled_df = queries.learn_synthetic_patients(spark, medium_dir, str(tmp_path))
    sampled_rows = sampled_df.toArrow().to_pylist()
    source_rows = run_sql(statement("view_patients"), medium_dir).to_pylist()
    assert sorted(row["synthetic_id"] for row in sampled_rows) == list(
        range(1, len(source_rows) + 1)
    )
    for key_fn in (
        lambda row: (row["state"], row["zip_region"]),
        lambda row: (row["birth_year"] and row["birth_year"] // 10, row["gender"]),
    ):
        expected = Counter(map(key_fn, source_rows))
        actual = Counter(map(key_fn, sampled_rows))
        assert set(actual) <= set(expected)
        assert (actual - expected).total() / len(source_rows) <= (
            math.sqrt(len(expected)) + 3
        ) / (2 * math.sqrt(len(source_rows)))

    assert open_table(spark, str(tmp_path / "distribution/place")).columns == [
        "state",
        "zip_region",
        "patients",
    ]
    distribution = learn_distribution(
        Inputs(spark, medium_dir).masked_patients().repartition(5)
    )
    assert (
        collect_sorted_rows(sample_patients(distribution))
        == collect_sorted_rows(sampled_df)
        != collect_sorted_rows(sample_patients(distribution, seed=1))
    )


def generate_registrations(spark) -> tuple[list[dict], dict[int, int]]:
    """Return synthetic patients, including households and noisy duplicates, and each patient's true person ID."""
    rng = Random(8)
    patients = [
        row.asDict()
        for row in SyntheticRegister(spark, 3000, as_of=date(2025, 12, 31))
        .patients()
        .collect()
    ]
    for household_head, relative in zip(patients[:500], patients[500:1000]):
        relative.update(
            {name: household_head[name] for name in ("last_name", "address", "phone")}
        )
    person_id_by_patient = {row["patient_id"]: row["patient_id"] for row in patients}
    for duplicate_id, original in enumerate(rng.choices(patients, k=400), 10_000):
        corrupted_fields = {
            "first_name": original["first_name"][:-1],
            "last_name": original["last_name"].upper() + "e",
            "dob": original["dob"].replace(day=original["dob"].day % 28 + 1),
            "ssn": rng.choice([None, "000-00-0000", original["ssn"][:-1] + "0"]),
            "phone": "(555) 010-0001",
            "address": f"{duplicate_id} New Road",
        }
        patients.append(
            original
            | dict(rng.sample(list(corrupted_fields.items()), 2))
            | {"patient_id": duplicate_id}
        )
        person_id_by_patient[duplicate_id] = original["patient_id"]
    return patients, person_id_by_patient


def get_same_person_pairs(person_id_by_patient: dict[int, int]) -> set[tuple[int, int]]:
    groups = pd.Series(
        list(person_id_by_patient), index=list(person_id_by_patient.values())
    ).groupby(level=0)
    return {pair for _, members in groups for pair in combinations(sorted(members), 2)}


@pytest.mark.parametrize("tile_side", [1, 200])
def test_duplicates_match_when_only_shared_block_starts_with_non_match(
    spark, monkeypatch, tile_side
):
    monkeypatch.setattr(duplicates, "TILE_SIDE", tile_side)
    person = {
        "first_name": "Odalys",
        "last_name": "Quillon",
        "dob": date(1984, 3, 7),
        "ssn": "899-12-3456",
    }
    injected_rows = [
        {
            "patient_id": -3,
            "first_name": "Bo",
            "last_name": "Thornby",
            "dob": date(1950, 11, 22),
            "ssn": person["ssn"],
        },
        person | {"patient_id": -2},
        person | {"patient_id": -1, "first_name": "Odaly", "dob": date(1984, 3, 8)},
        *(person | {"patient_id": patient_id} for patient_id in range(20_000, 20_050)),
    ]
    patients_df = make_sparse_df(
        spark, PATIENTS.ddl, [*generate_registrations(spark)[0], *injected_rows]
    )
    _, pairs_df = fit_and_score_matches(patients_df)
    matches = collect_sorted_rows(
        pairs_df.where("(a < 0 OR b >= 20000) AND match_probability >= 0.9"), "a", "b"
    )
    assert matches == [
        (-2, duplicate_id) for duplicate_id in (-1, *range(20_000, 20_050))
    ]


def test_duplicates_with_one_missing_name_are_paired_despite_changed_identifiers(spark):
    # All patient data is fictitious.
    old_details = {
        "dob": date(1984, 3, 7),
        "ssn": "899-12-3456",
        "phone": "212-555-0101",
        "address": "4 Elm Row",
    }
    new_details = {
        "dob": date(1984, 3, 7),
        "ssn": "871-65-0912",
        "phone": "646-555-0177",
        "address": "91 Quarry Lane",
    }
    rows = [
        old_details | {"patient_id": 1, "first_name": "Odalys"},
        new_details | {"patient_id": 2, "first_name": "Odalys", "last_name": " "},
        {
            "patient_id": 3,
            "last_name": "Thornby",
            "dob": date(1950, 11, 22),
            "address": "7 Mill Way",
        },
        {
            "patient_id": 4,
            "last_name": "Thornby",
            "dob": date(1950, 11, 22),
            "address": "30 Ferry Road",
        },
        {"patient_id": 5, "dob": date(1950, 11, 22), "address": "2 Kiln Court"},
        {"patient_id": 6, "dob": date(1950, 11, 22), "address": "68 Orchard Street"},
    ]
    _, pairs_df = fit_and_score_matches(
        make_sparse_df(spark, PATIENTS.ddl, rows), threshold=0
    )
    assert collect_sorted_rows(pairs_df, "a", "b") == [(1, 2), (3, 4)]


def test_matches_noisy_duplicates_without_merging_households(spark):
    rows, person_id_by_patient = generate_registrations(spark)
    patients_df = make_sparse_df(spark, PATIENTS.ddl, rows)
    model, pairs_df = fit_and_score_matches(patients_df)
    resolved_df = assign_person_ids(
        patients_df, pairs_df.where("match_probability >= 0.9")
    )
    predicted_pairs = get_same_person_pairs(
        dict(collect_sorted_rows(resolved_df, "patient_id", "person_id"))
    )
    true_pairs = get_same_person_pairs(person_id_by_patient)
    assert len(predicted_pairs & true_pairs) / len(true_pairs) > 0.97
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) > 0.97
    assert model.same_person["first_name"][1] == pytest.approx(1 / 3, abs=0.08)


def test_patient_attributes_are_not_shuffled_for_singleton_blocks(spark, request):
    rows, _ = generate_registrations(spark)
    patients_df = make_sparse_df(spark, PATIENTS.ddl, rows)
    expected_model, expected_df = fit_and_score_matches(patients_df)
    request.getfixturevalue("no_broadcast")
    with work_done(spark) as metrics:
        model, pairs_df = fit_and_score_matches(patients_df)
    assert (model, collect_sorted_rows(pairs_df)) == (
        expected_model,
        collect_sorted_rows(expected_df),
    )
    assert metrics.shuffled_bytes < 1200 * len(rows)
