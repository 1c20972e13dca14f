"""Test streaming jobs with late data, duplicates and failed batches. All identifiers and bad lines are fictitious."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartveil import schemas
from chartveil.operators.table_scan import Dataset, scan_datasets
from chartveil.plans.statements import statement
from chartveil.rules import DEFAULT_RULES
from chartveil.sources.tables import create_local_df
from chartveil.sources.zones import Zone
from chartveil.streaming.analytics import (
    append_masked_records,
    maintain_masked_patients,
)
from chartveil.streaming.forms import FormMasking, PatternMonitor
from chartveil.streaming.landing import LandingValidation
from chartveil.streaming.replay import run_until_caught_up, replay
from chartveil.streaming.uploads import UploadScores
from tests.helpers import (
    make_landing_lines,
    collect_sorted_rows,
    settings,
    sha256,
    make_sparse_df,
    stop,
    make_uploads,
    work_done,
)

SSN = "900-12-3456"
FORMS_SCHEMA = "form_no bigint, submitted_at timestamp_ntz, name string, ref string"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the source directory and runs a job from its checkpoint until caught up."""

    def append_and_run(df, job) -> None:
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        run_until_caught_up(
            job(spark.readStream.schema(df.schema).parquet(str(tmp_path / "inbox")))
        )

    return append_and_run


@pytest.fixture(scope="module")
def first_forms(spark):
    return create_local_df(
        spark,
        [
            (1, datetime(2025, 11, 1), "Ada", "box"),
            (2, datetime(2025, 12, 31), "NA", "box"),
        ],
        FORMS_SCHEMA,
    )


@pytest.fixture(scope="module")
def findings(first_forms):
    return scan_datasets(
        [Dataset("forms", first_forms, "form_no", ["form_no", "submitted_at"])]
    )


def test_form_masking_uses_stored_findings_and_replay_is_idempotent(
    spark, tmp_path, first_forms, findings
):
    forms_df = first_forms.union(
        create_local_df(spark, [(3, None, "Bo", SSN)], FORMS_SCHEMA)
    )
    job = FormMasking(findings, str(tmp_path))
    for _ in range(2):
        replay(forms_df, FORMS_SCHEMA, ["form_no"], job, str(tmp_path / "inbox"))
        assert collect_sorted_rows(job.read()) == [
            (1, "REDACTED", "box"),
            (2, None, "box"),
            (3, "REDACTED", SSN),
        ]


def test_replay_sizes_state_partitions_to_cores_and_restores_session_conf(
    spark, tmp_path, first_forms, findings
):
    conf_key = "spark.sql.shuffle.partitions"
    with settings(spark, {conf_key: "1"}):
        spark.conf.unset(conf_key)
        replay(
            first_forms,
            FORMS_SCHEMA,
            ["form_no"],
            PatternMonitor(findings, str(tmp_path)),
            f"{tmp_path}/inbox",
            1,
        )
        assert spark.conf.get(conf_key, None) is None
    assert (
        len(list((tmp_path / "checkpoint/state/0").glob("[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )


def test_late_form_is_counted_on_its_event_date(
    spark, tmp_path, deliver, first_forms, findings
):
    job = PatternMonitor(findings, str(tmp_path))
    deliver(first_forms, job)
    deliver(
        create_local_df(
            spark,
            [(3, datetime(2025, 11, 1, 23), SSN, SSN), (4, None, SSN, SSN)],
            FORMS_SCHEMA,
        ),
        job,
    )
    assert collect_sorted_rows(job.counts.read()) == [
        (date(2025, 11, 1), "name", "SSN", 2, 1, False),
        (date(2025, 11, 1), "ref", "SSN", 2, 1, True),
    ]


def test_lines_are_counted_exactly_once_after_batch_failure_and_redelivery(
    spark, tmp_path, deliver, monkeypatch
):
    job = LandingValidation(spark, str(tmp_path))
    lines = {1: "1,2024-01-01,a,b,c", 2: "x,2024-01-01,a,b,c", 3: 'stray"quote'}
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.quarantine, "append", stop)
        deliver(make_landing_lines(spark, "medical_records", lines), job)
    deliver(make_landing_lines(spark, "medical_records", {4: lines[1]}), job)
    deliver(make_landing_lines(spark, "medical_records", lines), job)

    assert collect_sorted_rows(job.counts()) == [
        ("sent.csv", "medical_records", 4, 2, 1, 1)
    ]
    assert collect_sorted_rows(job.staging.read(), "line_id") == [(1,), (4,)]
    assert collect_sorted_rows(job.quarantine.read(), "line_id", "reason") == [
        (2, "patient_id: bad_integer"),
        (3, "malformed"),
    ]


def test_stale_changes_do_not_overwrite_or_undelete_rows_after_batch_failure(
    spark, warehouse, deliver, monkeypatch
):
    def send_changes(day: int, *changes: tuple[int, str, str | None]) -> None:
        rows = (
            {
                "change_id": day * 10 + patient_id,
                "patient_id": patient_id,
                "change_type": change_type,
                "first_name": first_name,
            }
            | {"changed_at": datetime(2026, 1, day)}
            for patient_id, change_type, first_name in changes
        )
        deliver(
            make_sparse_df(spark, schemas.PATIENT_CHANGES_DDL, rows),
            lambda changes_df: maintain_masked_patients(changes_df, warehouse),
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Zone, "expose", stop)
        send_changes(20, (1, "delete", None), (2, "insert", "New"), (3, "delete", None))
    send_changes(1, (1, "update", "Stale"), (2, "update", "Stale"))
    send_changes(21, (3, "update", "Back"))
    assert collect_sorted_rows(
        warehouse.analytics.read("patients"), "first_name", "patient_token"
    ) == [
        ("B***", sha256(3)),
        ("N***", sha256(2)),
    ]


def test_each_records_batch_joins_current_patients_snapshot(spark, warehouse, deliver):
    for record_id, patients_df in ((1, spark.range(0)), (2, spark.range(9))):
        deliver(
            make_sparse_df(
                spark,
                schemas.MEDICAL_RECORDS.ddl,
                [{"record_id": record_id, "patient_id": 7}],
            ),
            lambda records_df: append_masked_records(
                records_df, lambda: patients_df.toDF("patient_id"), warehouse
            ),
        )
    assert collect_sorted_rows(
        warehouse.analytics.read("medical_records"), "patient_token", "record_token"
    ) == [
        (None, sha256(1)),
        (sha256(7), sha256(2)),
    ]


def test_small_records_batch_does_not_shuffle_patients_table(
    spark, warehouse, deliver, no_broadcast
):
    patients_df = spark.range(50_000).toDF("patient_id")
    with work_done(spark) as metrics:
        deliver(
            make_sparse_df(
                spark, schemas.MEDICAL_RECORDS.ddl, [{"record_id": 1, "patient_id": 7}]
            ),
            lambda records_df: append_masked_records(
                records_df, lambda: patients_df, warehouse
            ),
        )
    assert collect_sorted_rows(
        warehouse.analytics.read("medical_records"), "patient_token"
    ) == [(sha256(7),)]
    assert 0 < metrics.shuffled_rows < 50


def test_small_upload_batch_does_not_shuffle_stored_samples(
    spark, tmp_path, deliver, no_broadcast
):
    uploads = make_uploads(spark, *[("full", ["ref"], [["box"]])] * 1000)
    rules = DEFAULT_RULES.edited(
        add_patterns={f"Code {i}": f"code{i}" for i in range(60)}
    )
    job = UploadScores(uploads.headers, str(tmp_path), rules)
    deliver(uploads.rows, job)
    with work_done(spark) as metrics:
        deliver(
            create_local_df(spark, [(1, 2, ["code59"])], schemas.UPLOAD_ROWS_DDL), job
        )
    assert collect_sorted_rows(job.scores.read().where("score < 100")) == [
        (1, 2, 0, 1, 95, "A")
    ]
    assert 0 < metrics.shuffled_rows < 100


def test_late_rows_with_lower_row_numbers_replace_sampled_rows_after_batch_failure(
    spark, tmp_path, deliver, monkeypatch
):
    def make_rows_df(row_numbers: range, value: str):
        return create_local_df(
            spark,
            [
                (upload_id, row_no, [value])
                for upload_id in (1, 99)
                for row_no in row_numbers
            ],
            schemas.UPLOAD_ROWS_DDL,
        )

    job = UploadScores(
        make_uploads(spark, ("full", ["ref"], []), ("full", ["ssn"], [])).headers,
        str(tmp_path),
    )
    deliver(make_rows_df(range(100, 200), SSN), job)
    assert collect_sorted_rows(job.scores.read()) == [(1, 100, 0, 1, 95, "A")]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.scores, "merge", stop)
        deliver(make_rows_df(range(26), "box"), job)
    deliver(make_rows_df(range(0), "box"), job)
    assert collect_sorted_rows(job.scores.read()) == [(1, 126, 0, 0, 100, "A")]
