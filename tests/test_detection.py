"""Tests for single-table PHI detection, masking, scoring and reporting. All identifiers are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from chartveil.operators.actions import mask_table
from chartveil.operators.detection import FINDING_DDL
from chartveil.operators.policies import PolicyEntry, apply_policy
from chartveil.operators.reports import (
    build_compliance_reports,
    describe_actions,
    report_text,
)
from chartveil.operators.scoring import compare_scores, grade
from chartveil.operators.table_scan import Dataset, scan_datasets, scan_table
from chartveil.rules import DEFAULT_RULES, MODES, RuleSet
from chartveil.sources.synthetic import SyntheticRegister
from chartveil.sources.tables import create_local_df
from tests.helpers import evaluate, get_query_plan, collect_sorted_rows, sha256

SSN = "900-12-3456"


def found(findings_df) -> dict[str, tuple[list[str], str]]:
    return {
        row.column_name: (row.phi_types, row.confidence)
        for row in findings_df.collect()
    }


def make_findings(spark, *columns: tuple[str, list[str], str], mode: str = "full"):
    rows = [
        (
            "t",
            mode,
            column_no,
            name,
            phi_types,
            ["keyword"],
            confidence,
            bool(phi_types),
        )
        for column_no, (name, phi_types, confidence) in enumerate(columns, 1)
    ]
    return create_local_df(
        spark,
        rows,
        f"table_name string, mask_mode string, column_no int, column_name string, {FINDING_DDL}",
    )


def make_dataset(spark, mode: str):
    schema = (
        "table_name string, dataset_name string, row_count bigint, mask_mode string"
    )
    return create_local_df(spark, [("t", "t.csv", 3, mode)], schema)


@pytest.fixture(scope="module")
def long_table(spark):
    """Return a table in descending key order, so that sampling by key and by storage order give different findings."""
    return spark.range(10_000, -1, -1, 7).selectExpr(
        "id",
        f"if(id < 25, '{SSN}', 'word') AS half",
        f"if(id < 24, '{SSN}', 'word') AS under_half",
        f"if(id < 50, 'word', '{SSN}') AS later",
        f"if(id = 10000, '{SSN}', NULL) AS sparse",
        f"'see {SSN}' AS notes",
        "CAST(NULL AS string) AS ssn",
    )


def test_scan_samples_first_fifty_values_by_key(long_table):
    assert found(scan_table(long_table, "id")) == {
        "id": ([], "Low"),
        "half": (["SSN"], "Medium"),
        "under_half": ([], "Low"),
        "later": ([], "Low"),
        "sparse": (["SSN"], "Medium"),
        "notes": ([], "Low"),
        "ssn": (["SSN"], "Medium"),
    }


def test_values_only_full_scan_ignores_row_order_and_column_names(long_table):
    findings_df = scan_table(long_table, rules=DEFAULT_RULES.full_scan().values_only())
    assert collect_sorted_rows(findings_df.where("flagged"), "column_name") == [
        ("later",),
        ("sparse",),
    ]


def test_scan_without_key_samples_in_storage_order(long_table):
    assert found(scan_table(long_table.select("half", "later"))) == {
        "half": ([], "Low"),
        "later": (["SSN"], "Medium"),
    }


def test_scan_supports_rules_without_patterns(long_table):
    findings_df = scan_table(long_table, "id", RuleSet({"Note": ("notes",)}, {}))
    assert collect_sorted_rows(
        findings_df.where("flagged"), "column_name", "phi_types"
    ) == [("notes", ["Note"])]


def test_rules_are_validated_and_edits_do_not_mutate_original():
    assert DEFAULT_RULES.edited() == DEFAULT_RULES
    assert "sin" not in DEFAULT_RULES.edited(drop_keywords=["SIN"]).keywords["SSN"]
    assert "sin" in DEFAULT_RULES.keywords["SSN"]
    for invalid_options in ({"sample_size": 0}, {"threshold": 0}):
        with pytest.raises(ValueError):
            replace(DEFAULT_RULES, **invalid_options)


def test_standard_tables_have_expected_scores(spark):
    tables = SyntheticRegister(spark, 50, as_of=date(2025, 12, 31)).tables()
    findings_df = scan_datasets([Dataset(name, df) for name, df in tables.items()])
    datasets_df = create_local_df(
        spark,
        [(name, "generalize") for name in tables],
        "table_name string, mask_mode string",
    )
    scores_df = compare_scores(datasets_df, findings_df, "table_name")
    assert collect_sorted_rows(
        scores_df,
        "table_name",
        "score_before",
        "grade_before",
        "score_after",
        "grade_after",
    ) == [
        ("insurance", 70, "C", 94, "A"),
        ("medical_records", 80, "B", 94, "A"),
        ("patients", 35, "F", 82, "B"),
    ]


@pytest.mark.parametrize(
    ("name", "types", "confidence", "value", "generalized", "full"),
    [
        ("dob", ["Date"], "High", "1899-01-01", "XXXX", "REDACTED"),
        ("name_date", ["Name", "Date"], "High", "3/7/1984", "1984", "1984"),
        ("zip", ["Geographic", "ZIP"], "High", " 02134", "021", "021"),
        ("zip", ["Geographic"], "Medium", "K1A 0B1", "REDACTED", "REDACTED"),
        ("city", ["Geographic"], "Medium", " Salem ", "Salem", "REDACTED"),
        ("mrn", ["Medical Record #"], "Medium", " A-77", "83f8c08c", sha256("A-77")),
        ("patient_id", ["Unique ID", "ZIP"], "High", "12345", "123", "123"),
        ("email", ["Email"], "High", " a@example.org", " a@example.org", "REDACTED"),
        ("device_id", ["Device ID"], "Medium", "DX-9 ", "DX-9 ", "DX-9 "),
    ],
)
def test_highest_priority_category_determines_mask(
    spark, name, types, confidence, value, generalized, full
):
    df = create_local_df(spark, [(None,), (value,)], f"{name} string")
    findings_df = make_findings(spark, (name, types, confidence))
    assert [
        collect_sorted_rows(mask_table(df, findings_df, mode)) for mode in MODES
    ] == [[(None,), (expected,)] for expected in (value, generalized, full)]


def test_masking_avoids_shuffle_and_preserves_special_column_names_and_unflagged_types(
    spark,
):
    df = spark.range(1).selectExpr(
        "'Ada' AS `pt.name`", "double('nan') AS `acct ``no```", "1.5D AS `a, b`"
    )
    masked_df = mask_table(df, scan_table(df))
    assert masked_df.dtypes == [
        ("pt.name", "string"),
        ("acct `no`", "string"),
        ("a, b", "double"),
    ]
    assert collect_sorted_rows(masked_df) == [("REDACTED", None, 1.5)]
    assert "Exchange" not in get_query_plan(masked_df)


def test_masking_rejects_unknown_mode_and_findings_from_another_table(spark):
    findings_df = make_findings(spark, ("ssn", ["SSN"], "High"))
    with pytest.raises(ValueError, match="unknown mode"):
        mask_table(spark.range(1).toDF("ssn"), findings_df, "hash")
    with pytest.raises(ValueError, match="another table"):
        mask_table(spark.range(1), findings_df)


def test_grade_boundaries(spark):
    assert evaluate(spark, grade, [90, 89, 75, 74, 60, 59, 40, 39, 0, None], "int") == [
        *"ABBCCDDFF",
        None,
    ]


@pytest.mark.parametrize(
    ("columns", "mode", "expected"),
    [
        ([("ssn", ["SSN"], "High")] * 11, "full", (110, 0, 100)),
        ([("name_date", ["Name", "Date"], "Medium")], "generalize", (5, 95, 94)),
        ([("ssn", ["SSN"], "High")], "audit", (10, 90, None)),
        ([("ssn", ["SSN"], "High")], "hash", (10, 90, 0)),
        ([], "generalize", (0, 100, 100)),
    ],
)
def test_scores_before_and_after_masking(spark, columns, mode, expected):
    scores_df = compare_scores(
        make_dataset(spark, mode), make_findings(spark, *columns), "table_name"
    )
    assert collect_sorted_rows(
        scores_df, "deductions", "score_before", "score_after"
    ) == [expected]


def test_descriptions_depend_only_on_mode_and_topics(spark):
    columns = [
        (name, phi_types, "High")
        for name in "ab"
        for phi_types in (["Name", "SSN"], ["Email"], ["Photo"], ["Unique ID"])
    ]
    findings_df = make_findings(spark, *columns).withColumn(
        "mask_mode", F.explode(F.lit([*MODES, "hash"]))
    )
    descriptions = collect_sorted_rows(
        describe_actions(findings_df)
        .select("mask_mode", "topics", "description")
        .distinct()
    )
    assert [topics for _, topics, _ in descriptions] == [
        "SSN",
        "general",
        "all",
        "ID",
        "SSN, Name",
        "general",
        "undefined",
    ]
    assert all(description for *_, description in descriptions)


def test_report_lists_unmasked_columns_despite_perfect_score(spark):
    findings_df = make_findings(
        spark,
        ("ssn", ["SSN"], "High"),
        ("device_id", ["Device ID"], "Medium"),
        ("pulse", [], "Low"),
    )
    reports_df = build_compliance_reports(
        make_dataset(spark, "full"),
        findings_df,
        "table_name",
        datetime(2026, 2, 1, tzinfo=timezone.utc),
    )
    report = reports_df.first()
    assert report.summary.asDict() == {
        "dataset_name": "t.csv",
        "mode": "full",
        "row_count": 3,
        "column_count": 3,
        "flagged_count": 2,
    }
    assert (report.scores.score_after, report.scores.left_unmasked) == (
        100,
        ["device_id"],
    )
    assert [column.mask_action for column in report.actions.columns] == [
        "mask_ssn",
        "passthrough",
    ]
    assert "professional review" in report.disclaimer
    text = reports_df.select(report_text()).first()[0]
    for substring in (
        "2026-02-01",
        "Before: 85 (B)",
        "Change: +15",
        "ssn: SSN (High, by keyword)",
        "Clean columns: pulse",
    ):
        assert substring in text


@pytest.mark.parametrize(
    ("policy", "fault"),
    [
        ([], "no column"),
        ([PolicyEntry("age")], "unknown column 'age'"),
        ([PolicyEntry("id", "scramble")], "unknown mask 'scramble'"),
        ([PolicyEntry("id", "keep_suffix")], "bad options"),
        ([PolicyEntry("id"), PolicyEntry("id", "token")], "repeated output 'id'"),
    ],
)
def test_rejects_invalid_policy(spark, policy, fault):
    with pytest.raises(ValueError, match=fault):
        apply_policy(spark.range(1), policy)
