"""Tests for redacting identifiers from free text. All names and numbers are synthetic."""

from __future__ import annotations

import re

import pytest

from chartveil.operators.leaks import find_free_text_leaks, scrub_free_text
from chartveil.plans.inputs import Inputs
from chartveil.plans.publishing.queries import scrubbed_medical_records
from chartveil.plans.statements import statement
from chartveil.schemas import MEDICAL_RECORDS, PATIENTS
from tests.helpers import collect_sorted_rows, run_sql, make_sparse_df

# Independent, coarser check for residual identifiers: emails, URLs and digit sequences as long as an SSN or phone number.
CONTACT_INFO_PATTERN = re.compile(
    r"\w@\w|https?://|www\.|(?<!\d)\d{3}\W{0,2}\d{2,3}\W?\d{4}(?!\d)"
)


def test_redacts_all_identifier_formats_and_preserves_clinical_text(spark):
    identifiers = [
        *(
            "(555) 010-0199",
            "(555)010-0199",
            "555.010.0199",
            "+1-555-010-0199",
            "+1 5550100199",
            "555-010-0199 x12",
        ),
        *(
            "+44 20 7946 0000",
            "900 12 3456",
            "900123456",
            "９００-１２-３４５６",
            "192.0.2.17",
        ),
        *(
            "o'quill+1@mail.example.org",
            "HTTPS://portal.example/p?id=7",
            "www.example.org/a",
        ),
        *(
            "03/07/1984",
            "3-7-84",
            "15.12.91",
            "1984/3/7",
            "1984-03-07 10:30:00",
            "19840307",
            "03071984",
        ),
        *("March 7th, 1984", "7 Mar. 1984", "07-MAR-1984"),
    ]
    clinical_text = "Type 2, BP 120/80, 1-2 tablets of 500 mg, 1-0-1, ICD E11.9, pH 7.35-7.45, platelets 250000, may return"
    cases = {
        f"Marnitis ({identifier}), see {identifier}.": "Marnitis (***), see ***."
        for identifier in identifiers
    } | {clinical_text: clinical_text}
    rows = [
        {"record_id": record_id, "diagnosis": text}
        for record_id, text in enumerate(cases)
    ]
    scrubbed_df = scrub_free_text(
        make_sparse_df(spark, MEDICAL_RECORDS.ddl, rows),
        make_sparse_df(spark, PATIENTS.ddl, []),
    )
    assert collect_sorted_rows(scrubbed_df, "record_id", "diagnosis") == list(
        enumerate(cases.values())
    )


def test_redacts_patient_identifiers_as_case_insensitive_literals(spark):
    patient = {
        "patient_id": 1,
        "last_name": " Thornby",
        "phone": "(555) 010-0001",
        "address": "a.*\\E|b",
        "ssn": "12x",
    }
    patients_df = make_sparse_df(
        spark, PATIENTS.ddl, [patient, {"patient_id": 2, "last_name": "İzmirli"}]
    )
    cases = [
        (
            1,
            "Mr THORNBY, call (555) 010-0001; thornby agreed",
            "Mr ***, call ***; *** agreed",
        ),
        (1, "lives at A.*\\E|B, dose 12x", "lives at ***, dose 12x"),
        (2, "seen with İZMIRLI and İzmirli", "seen with *** and ***"),
        (
            9,
            "Thornby, 900-12-3456 on 2024-01-02, lot 1900-12-3456",
            "Thornby, *** on ***, lot 1900-12-3456",
        ),
        (1, None, None),
    ]
    rows = [
        {"record_id": i, "patient_id": patient_id, "diagnosis": text}
        for i, (patient_id, text, _) in enumerate(cases)
    ]
    scrubbed_df = scrub_free_text(
        make_sparse_df(spark, MEDICAL_RECORDS.ddl, rows), patients_df
    )
    assert collect_sorted_rows(scrubbed_df, "record_id", "diagnosis") == [
        (i, expected) for i, (*_, expected) in enumerate(cases)
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_scrubbing_removes_all_leaks_and_leaves_clean_records_unchanged(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    published_by_token = {
        row["record_token"]: row
        for row in run_sql(statement("view_medical_records"), data_dir).to_pylist()
    }
    tokens_with_leaks = set(
        run_sql(statement("free_text_leak_audit"), data_dir)["record_token"].to_pylist()
    )
    scrubbed_rows = scrubbed_medical_records(spark, data_dir).toArrow().to_pylist()
    assert tokens_with_leaks and len(scrubbed_rows) == len(published_by_token)
    tokens_with_leaks |= {
        token
        for token, row in published_by_token.items()
        if CONTACT_INFO_PATTERN.search(row["diagnosis"] or "")
    }
    assert {
        row["record_token"]
        for row in scrubbed_rows
        if row != published_by_token[row["record_token"]]
    } == tokens_with_leaks
    assert not [
        row["diagnosis"]
        for row in scrubbed_rows
        if CONTACT_INFO_PATTERN.search(row["diagnosis"] or "")
    ]

    inputs = Inputs(spark, data_dir)
    assert find_free_text_leaks(
        scrub_free_text(inputs["medical_records"], inputs["patients"]),
        inputs["patients"],
    ).isEmpty()
