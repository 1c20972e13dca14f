"""End-to-end CLI tests, from data generation to export. All identifiers and salts are synthetic."""

from __future__ import annotations

import json

import pytest

from chartveil.cli import main
from chartveil.jobs.uploads import UploadArchive
from chartveil.sources.store import open_table
from tests.helpers import read_csv_files, sha256


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout lines."""

    def run_command(*args: object) -> list[str]:
        main(list(map(str, args)))
        return capsys.readouterr().out.splitlines()

    return run_command


def read_data_rows(folder: str) -> list[list[str]]:
    return [row for records in read_csv_files(folder) for row in records[1:]]


def test_generated_files_load_in_two_batches_without_rejected_rows(run, tmp_path):
    patients_path, records_path, insurance_path = run(
        "generate", tmp_path / "made", "--count", 40
    )
    run(
        "load",
        tmp_path / "warehouse",
        "--patients",
        patients_path,
        "--medical-records",
        records_path,
    )
    export_paths = run(
        "load",
        tmp_path / "warehouse",
        "--medical-records",
        records_path,
        "--insurance",
        insurance_path,
    )[-3:]
    assert [len(read_data_rows(path)) for path in export_paths] == [
        40,
        len(read_data_rows(records_path)),
        40,
    ]
    assert {row[1] for row in read_data_rows(export_paths[2])} == {
        sha256(patient_id) for patient_id in range(1, 41)
    }
    join_query = "SELECT count(*) AS n FROM analytics.patients JOIN analytics.insurance USING (patient_token)"
    assert "|40 |" in run("sql", tmp_path / "warehouse", join_query)


def test_deidentify_applies_custom_rules(run, tmp_path):
    (tmp_path / "in.csv").write_text("born,nursing_unit\nMarch 1984,East\n")
    (tmp_path / "rules.json").write_text(
        json.dumps({"drop_keywords": ["sin"], "add_keywords": {"Date": ["born"]}})
    )
    output = run(
        "deidentify",
        tmp_path / "in.csv",
        tmp_path / "out",
        "--rules",
        tmp_path / "rules.json",
    )
    assert output[0] == "# De-identification report: in.csv"
    assert read_data_rows(output[-1].split()[-1]) == [["1984", "East"]]


def test_preview_shows_first_five_rows_before_and_after_masking(run, tmp_path):
    (tmp_path / "in.csv").write_text(
        "name,n\n" + "".join(f"Ada,{n}\n" for n in range(9, 0, -1))
    )
    names = "Ada", "A***", "REDACTED"
    before, generalized, full = (
        ["name,n", *(f"{name},{n}" for n in range(9, 4, -1))] for name in names
    )
    output = run("deidentify", tmp_path / "in.csv", tmp_path / "out", "--preview")
    assert output[-17:-2] == ["Before masking:", *before, "", "In full mode:", *full]
    output = run("review", tmp_path / "in.csv", tmp_path / "review")
    assert output[-15:] == [
        "In generalize mode:",
        *generalized,
        "",
        "In full mode:",
        *full,
    ]
    assert "Success: Little or nothing in this dataset looks sensitive." in output
    assert "- Medium confidence: 1 columns, -5 points" in output


def test_apply_policy_uses_salt_file(run, tmp_path):
    (tmp_path / "in.csv").write_text(
        "id,seen,notes\n7,2024-05-06,dropped\n8,03/07/1984,no ISO date\n"
    )
    (tmp_path / "salt").write_text("pepper\n")
    policy = [
        {"source": "id", "mask": "token"},
        {"source": "seen", "mask": "month", "output": "period"},
    ]
    (tmp_path / "policy.json").write_text(json.dumps(policy))
    args = (
        tmp_path / "in.csv",
        tmp_path / "policy.json",
        tmp_path / "out",
        "--salt-file",
        tmp_path / "salt",
    )
    (export_path,) = run("apply-policy", *args)
    assert read_csv_files(export_path) == [
        [["id", "period"], [sha256("pepper:7"), "2024-05"], [sha256("pepper:8"), ""]]
    ]


def test_masks_upload_folder_and_exports_single_upload(spark, run, tmp_path):
    (tmp_path / "a.csv").write_text("name,name,pulse\nAda,Quill,61\nBo,,72\n")
    (tmp_path / "b.csv").write_text("ssn\n900-12-3456\n")
    run(
        "mask-uploads", tmp_path / "*.csv", tmp_path / "archive", "--mode", "generalize"
    )
    entry = (
        UploadArchive(spark, str(tmp_path / "archive"))
        .manifest.read()
        .where("file_name LIKE '%a.csv'")
        .first()
    )
    (export_path,) = run(
        "export-upload", tmp_path / "archive", entry.upload_id, tmp_path / "out"
    )
    assert read_csv_files(export_path) == [
        [["name", "name", "pulse"], ["A***", "Q***", "61"], ["B***", "", "72"]]
    ]


def test_default_query_masks_patients(spark, run, odd_dir, tmp_path):
    run("run", odd_dir, "--output", tmp_path)
    last_names = (
        open_table(spark, str(tmp_path / "result"))
        .select("last_name")
        .distinct()
        .collect()
    )
    assert {row.last_name for row in last_names} == {"REDACTED", None}
