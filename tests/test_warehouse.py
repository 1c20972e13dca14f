"""Tests for loading, publishing, incremental refresh and releases. All patients, salts and bad lines are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from chartveil.functions.tokens import token_md5
from chartveil.jobs import access, loading, publishing
from chartveil.operators.changes import apply_changes
from chartveil.operators.views import MASKED_RELATIONS, view_medical_records
from chartveil.schemas import INSURANCE, MEDICAL_RECORDS, PATIENT_CHANGES_DDL, PATIENTS
from chartveil.sources.store import StoredTable, open_table
from tests.helpers import (
    SimulatedFailure,
    read_csv_files,
    list_files_recursive,
    make_landing_lines,
    collect_sorted_rows,
    sha256,
    make_sparse_df,
    stop,
    work_done,
)


def patient_line(patient_id: object, first_name: str = "Ada", state: str = "OH") -> str:
    return f"{patient_id},{first_name},Quill,900-12-3456,1984-03-07,Female,1 Elm Way,Salem,{state},02134,555-010-0001"


def make_medical_record_line(patient_id: object, diagnosis: str) -> str:
    return f"{patient_id},2024-05-06,{diagnosis},Avelorin,Dr. Ada Quill"


def create_change_feed(spark, *changes: tuple[int, int, str, int, str | None]):
    """Build a change feed DataFrame from (change_id, patient_id, change_type, day of month, first_name) tuples."""
    columns = ("change_id", "patient_id", "change_type", "changed_at", "first_name")
    rows = (
        dict(zip(columns, (*change[:3], datetime(2026, 1, change[3]), change[4])))
        for change in changes
    )
    return make_sparse_df(spark, PATIENT_CHANGES_DDL, rows)


@pytest.fixture
def patients(spark):
    return make_sparse_df(spark, PATIENTS.ddl, [{"patient_id": 1}, {"patient_id": 2}])


@pytest.fixture
def records(spark):
    patient_id_by_record = {10: 1, 11: 2, 12: 3, 13: None}
    return make_sparse_df(
        spark,
        MEDICAL_RECORDS.ddl,
        (
            {"record_id": record_id, "patient_id": patient_id_by_record[record_id]}
            for record_id in patient_id_by_record
        ),
    )


def test_each_patient_line_is_loaded_or_quarantined_exactly_once(spark, warehouse):
    text_by_line_id = {
        1: patient_line(7, "Overlong", state="Ohio"),
        2: patient_line("007", "First"),
        3: patient_line("+7", "Second"),
        4: patient_line(""),
        5: "cut,off",
    }
    lines_df = make_landing_lines(spark, "patients", text_by_line_id)
    for _ in range(2):
        loading.load_table(warehouse, PATIENTS, lines_df.union(lines_df))
        assert collect_sorted_rows(
            warehouse.raw.read("patients"), "patient_id", "first_name"
        ) == [(7, "First")]
        assert collect_sorted_rows(
            warehouse.quarantine(PATIENTS).read(), "file_name", "line_no", "reason"
        ) == [
            ("sent.csv", 2, "state: too_long"),
            ("sent.csv", 4, "patient_id: repeated"),
            ("sent.csv", 5, "patient_id: missing"),
            ("sent.csv", 6, "malformed"),
        ]


def test_append_continues_serial_ids_and_loads_records_of_late_arriving_patients(
    spark, warehouse, patients, records
):
    loading.overwrite_raw_table(warehouse, PATIENTS, patients)
    loading.overwrite_raw_table(
        warehouse, MEDICAL_RECORDS, records.where("record_id = 10")
    )
    lines_df = make_landing_lines(
        spark,
        "medical_records",
        {
            1: make_medical_record_line(9, "early"),
            2: make_medical_record_line(1, "b"),
            3: make_medical_record_line("", "c"),
        },
    )
    loading.load_table(warehouse, MEDICAL_RECORDS, lines_df)
    assert collect_sorted_rows(
        warehouse.quarantine(MEDICAL_RECORDS).read(), "line_id", "reason"
    ) == [(1, "patient_id: unknown")]

    loading.load_table(
        warehouse, PATIENTS, make_landing_lines(spark, "patients", {4: patient_line(9)})
    )
    loading.load_table(warehouse, MEDICAL_RECORDS, lines_df)
    stored_df = warehouse.raw.read("medical_records")
    assert stored_df.columns == MEDICAL_RECORDS.columns
    assert collect_sorted_rows(stored_df, "record_id", "diagnosis") == [
        (10, None),
        (11, "b"),
        (12, "c"),
        (13, "early"),
    ]
    assert warehouse.quarantine(MEDICAL_RECORDS).read().isEmpty()


def test_rerun_after_failure_exports_each_row_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    lines_df = make_landing_lines(
        spark,
        "medical_records",
        {
            1: make_medical_record_line(7, "Marnitis"),
            2: make_medical_record_line(8, "Orphan"),
        },
    ).union(make_landing_lines(spark, "patients", {3: patient_line(7)}))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(loading, "assign_serial", stop)
        publishing.load_and_publish(warehouse, lines_df, str(tmp_path / "exports"))
    export_dirs = publishing.load_and_publish(
        warehouse, lines_df, str(tmp_path / "exports")
    )

    exported_rows = {
        name: [row for csv_rows in read_csv_files(export_dir) for row in csv_rows[1:]]
        for name, export_dir in export_dirs.items()
    }
    assert exported_rows["medical_records"] == [
        [sha256(1), sha256(7), "2024-05", "Marnitis", "Avelorin", "Dr. A***"]
    ]
    assert (len(exported_rows["patients"]), exported_rows["insurance"]) == (1, [])


def test_stale_changes_and_reloads_do_not_overwrite_newer_changes(spark, warehouse):
    lines_df = make_landing_lines(
        spark, "patients", dict(enumerate(map(patient_line, [1, 2, 3, 1]), 1))
    )
    loading.load_table(warehouse, PATIENTS, lines_df)
    loading.merge_patient_changes(
        warehouse,
        create_change_feed(
            spark, (1, 1, "delete", 9, None), (2, 2, "update", 9, "New")
        ),
    )
    late_changes_df = create_change_feed(
        spark,
        (3, 1, "update", 2, "Stale"),
        (4, 2, "update", 2, "Stale"),
        (5, 4, "insert", 2, "Added"),
    )
    loading.merge_patient_changes(warehouse, late_changes_df)
    loading.load_table(warehouse, PATIENTS, lines_df)
    assert collect_sorted_rows(
        warehouse.raw.read("patients"), "patient_id", "first_name"
    ) == [(2, "New"), (3, "Ada"), (4, "Added")]


def test_latest_change_wins_and_update_restores_deleted_patient(spark, patients):
    changes_df = create_change_feed(
        spark,
        (1, 1, "update", 5, "Back"),
        (2, 1, "delete", 4, None),
        (3, 9, "delete", 1, None),
    )
    merged_df = apply_changes(patients, changes_df.union(changes_df))
    assert collect_sorted_rows(merged_df, "patient_id", "first_name") == [
        (1, "Back"),
        (2, None),
    ]


def test_incremental_refresh_matches_full_publish_and_is_idempotent(
    spark, warehouse, patients, records
):
    loading.overwrite_raw_table(warehouse, PATIENTS, patients)
    loading.overwrite_raw_table(warehouse, MEDICAL_RECORDS, records)
    loading.overwrite_raw_table(
        warehouse,
        INSURANCE,
        make_sparse_df(spark, INSURANCE.ddl, [{"insurance_id": 5, "patient_id": 2}]),
    )
    publishing.publish_masked_tables(warehouse)
    changes_df = create_change_feed(
        spark,
        (1, 1, "update", 1, "Bo"),
        (2, 2, "delete", 1, None),
        (3, 3, "insert", 1, "Cy"),
    )

    assert set(publishing.refresh_incrementally(warehouse, changes_df).collect()) == {
        ("medical_records", sha256(11), sha256(2), None),
        ("medical_records", sha256(12), None, sha256(3)),
        ("insurance", sha256(5), sha256(2), None),
    }
    for relation in MASKED_RELATIONS:
        expected_df = relation.over(
            warehouse.raw_rows(relation.table), warehouse.raw_rows(PATIENTS)
        )
        assert collect_sorted_rows(
            warehouse.analytics.read(relation.name)
        ) == collect_sorted_rows(expected_df)

    analytics_dir = Path(warehouse.analytics.folder.removeprefix("file:"))
    files_before = list_files_recursive(analytics_dir)
    assert publishing.refresh_incrementally(warehouse, changes_df).isEmpty()
    assert list_files_recursive(analytics_dir) == files_before


def test_publish_rejects_unexpected_objects_in_analytics_zone(spark, warehouse):
    warehouse.analytics.expose(
        "leftover", StoredTable(spark, f"{warehouse.root}/leftover", "ssn string")
    )
    spark.range(1).write.parquet(f"{warehouse.analytics.folder}/unnamed")
    with pytest.raises(RuntimeError, match="leftover.*unnamed"):
        publishing.publish_masked_tables(warehouse)


def test_raw_zone_is_private_by_default_and_analysts_can_only_read_analytics_zone(
    spark, warehouse, patients, records
):
    def get_permissions(zone) -> int:
        return Path(zone.folder.removeprefix("file:")).stat().st_mode & 0o777

    loading.overwrite_raw_table(warehouse, PATIENTS, patients)
    assert get_permissions(warehouse.raw) == 0o700
    loading.overwrite_raw_table(warehouse, MEDICAL_RECORDS, records)
    publishing.publish_masked_tables(warehouse)
    access.grant_analyst_access(warehouse)
    assert (get_permissions(warehouse.raw), get_permissions(warehouse.analytics)) == (
        0o700,
        0o750,
    )
    input_files = warehouse.analytics.read("medical_records").inputFiles()
    assert input_files and all(
        f"/{warehouse.analytics.name}/" in path for path in input_files
    )


def test_salted_tokens_join_within_a_release_but_not_across_releases(
    spark, tmp_path, patients, records
):
    salts = {"registry": "made-up-salt-a", "university": "made-up-salt-b"}
    releases = publishing.release_to_recipients(patients, records, salts, str(tmp_path))
    for release in releases.values():
        assert (
            release["medical_records"]
            .join(release["patients"], "patient_token")
            .count()
            == 2
        )
    assert (
        releases["registry"]["patients"]
        .join(releases["university"]["patients"], "patient_token")
        .isEmpty()
    )
    assert not any(
        b"made-up-salt" in path.read_bytes() for path in list_files_recursive(tmp_path)
    )
    with pytest.raises(ValueError, match="share a salt"):
        publishing.release_to_recipients(
            patients, records, dict.fromkeys(salts, "same"), str(tmp_path)
        )


def test_migrated_release_matches_new_release_and_has_no_legacy_tokens(
    spark, tmp_path, patients, records
):
    remaining_patients_df = patients.where("patient_id = 1")
    migrated_df = publishing.migrate_release(
        view_medical_records(records, patients, token_md5),
        records,
        remaining_patients_df,
        str(tmp_path),
    )
    assert collect_sorted_rows(migrated_df.where("untranslated"), "record_token") == [
        (sha256(11),)
    ]
    assert collect_sorted_rows(open_table(spark, str(tmp_path))) == collect_sorted_rows(
        view_medical_records(records, remaining_patients_df)
    )


def test_incremental_refresh_shuffles_only_rows_of_changed_patients(
    spark, warehouse, no_broadcast
):
    patient_rows = [{"patient_id": i} for i in range(1000)]
    record_rows = [{"record_id": i, "patient_id": i % 1000} for i in range(3000)]
    for table, rows in (
        (PATIENTS, patient_rows),
        (MEDICAL_RECORDS, record_rows),
        (INSURANCE, []),
    ):
        loading.overwrite_raw_table(
            warehouse, table, make_sparse_df(spark, table.ddl, rows)
        )
    publishing.publish_masked_tables(warehouse)
    with work_done(spark) as metrics:
        changed_rows = publishing.refresh_incrementally(
            warehouse, create_change_feed(spark, (1, 2, "delete", 1, None))
        ).collect()
    assert sorted(changed_rows) == sorted(
        ("medical_records", sha256(record_id), sha256(2), None)
        for record_id in (2, 1002, 2002)
    )
    assert metrics.shuffled_rows < 500
