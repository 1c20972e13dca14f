from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest

from chartveil.plans.synthetic import queries
from chartveil.schemas import PATIENTS
from chartveil.sources import commits
from chartveil.sources.synthetic import SyntheticRegister
from tests.helpers import read_csv_files, collect_sorted_rows
from tests.odd_tables import PATIENT_IDS

AS_OF_DATE = date(2025, 12, 31)
ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: df.toArrow().to_pydict()
        for name, df in SyntheticRegister(spark, ROW_COUNT, as_of=AS_OF_DATE)
        .tables()
        .items()
    }


def assert_distribution(values, expected: dict | int) -> None:
    """Assert that value frequencies are close to `expected`; an int means that many uniformly distributed values."""
    counts = Counter(values)
    total = sum(counts.values())
    if isinstance(expected, int):
        assert len(counts) == expected
        expected = dict.fromkeys(counts, 1 / expected)
    assert counts == {
        value: pytest.approx(
            total * probability, abs=4.5 * (total * probability) ** 0.5
        )
        for value, probability in expected.items()
    }


def assert_all_match_pattern(values, pattern: str) -> None:
    assert all(re.fullmatch(pattern, value) for value in values)


def test_patients(tables):
    patients = tables["patients"]
    assert list(patients) == PATIENTS.columns
    assert sorted(patients["patient_id"]) == list(range(1, ROW_COUNT + 1))
    assert_all_match_pattern(patients["ssn"], r"[1-8]\d\d-[1-9]\d-[1-9]\d{3}")
    assert_all_match_pattern(patients["phone"], r"\([1-9]\d\d\) [2-9]\d\d-[1-9]\d{3}")
    assert_all_match_pattern(patients["zip"], r"[1-9]\d{4}")
    assert_distribution(
        (AS_OF_DATE.year - dob.year for dob in patients["dob"]),
        dict.fromkeys(range(18, 101), 1 / 83),
    )
    assert_distribution(
        patients["gender"],
        {"Male": 0.48, "Female": 0.48, "Non-Binary": 0.02, "Prefer Not to Say": 0.02},
    )
    assert_distribution(patients["state"], 50)
    assert_distribution(
        zip(patients["city"], (zip_code[-1] for zip_code in patients["zip"])), 20 * 10
    )
    for field in PATIENTS.fields:
        assert (
            field.max_length is None
            or max(map(len, patients[field.name])) <= field.max_length
        )


def test_medical_records(tables):
    records = tables["medical_records"]
    visit_counts = Counter(records["patient_id"])
    assert sorted(visit_counts) == list(range(1, ROW_COUNT + 1))
    assert_distribution(visit_counts.values(), dict.fromkeys(range(1, 6), 0.2))
    assert_distribution(zip(records["diagnosis"], records["medication"]), 100)
    assert_distribution(records["pcp"], 10)
    assert_all_match_pattern(records["pcp"], r"Dr\. \w+ \w+")
    assert (min(records["admissions_date"]), max(records["admissions_date"])) == (
        date(2020, 1, 1),
        AS_OF_DATE,
    )


def test_insurance(tables):
    policies = tables["insurance"]
    assert sorted(policies["patient_id"]) == list(range(1, ROW_COUNT + 1))
    assert_distribution(policies["provider"], 10)
    assert_all_match_pattern(policies["member_id"], r"MEM[1-9]\d{5}")
    assert_all_match_pattern(policies["group_number"], r"GRP[1-9]\d{3}")
    assert (
        min(policies["policy_effective_date"]),
        max(policies["policy_effective_date"]),
    ) == (date(2020, 1, 1), AS_OF_DATE)


def test_output_depends_on_seed_but_not_partition_count(spark):
    single_partition, multi_partition, reseeded = (
        [
            collect_sorted_rows(df)
            for df in SyntheticRegister(spark, 200, seed, AS_OF_DATE, num_partitions)
            .tables()
            .values()
        ]
        for seed, num_partitions in ((1, 1), (1, 7), (2, 1))
    )
    assert single_partition == multi_partition and all(
        rows != reseeded_rows for rows, reseeded_rows in zip(single_partition, reseeded)
    )


@pytest.mark.parametrize("name", ["patients", "medical_records", "insurance"])
def test_synthetic_table_matches_source_patient_count_and_is_exported(
    spark, odd_dir, tmp_path, name
):
    df = getattr(queries, f"synth_{name}")(spark, odd_dir, str(tmp_path))
    csv_files = read_csv_files(commits.latest(spark, str(tmp_path / name)))
    assert all(records[0] == df.columns for records in csv_files)
    assert sorted(row for records in csv_files for row in records[1:]) == sorted(
        list(map(str, row)) for row in df.collect()
    )
    assert df.select("patient_id").distinct().count() == len(PATIENT_IDS)
