"""Tests for CSV I/O and the CSV de-identification job. All identifiers and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import date
from pathlib import Path
from random import Random

import pytest

from chartveil.functions.csv_fields import field_error_code, split_record, cast_field
from chartveil.functions.tokens import pack_token, unpack_token
from chartveil.jobs.deidentify import ScannedCsv, deidentify_csv, findings_table
from chartveil.operators.landing import validate_lines
from chartveil.schemas import MEDICAL_RECORDS, Field
from chartveil.sources import commits
from chartveil.sources.csv import read_csv, read_export, write_csv
from chartveil.sources.inbox import read_landing_files, read_upload_files
from chartveil.sources.records import read_records
from chartveil.sources.tables import create_local_df
from tests.helpers import (
    read_csv_files,
    evaluate,
    collect_sorted_rows,
    settings,
    sha256,
    work_done,
)

CSV_FRAGMENTS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "007",
    "#",
    "\x00",
    "\ufeff",
    "é",
    "\U0001f600",
    "NA",
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = Random(3)
    return [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(6))) for _ in range(count)
    ]


def test_export_round_trips_with_spark_and_python_readers(spark, tmp_path):
    texts = [*generate_edge_case_texts(2000), None, 'long "text", ' * 20_000]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    df = create_local_df(spark, rows, "`a.b` string, n bigint, c string").repartition(3)
    part_files = read_csv_files(write_csv(df, str(tmp_path)))

    assert [records[0] for records in part_files] == [["a.b", "n", "c"]] * 3
    assert sorted(record for records in part_files for record in records[1:]) == sorted(
        [text or "", str(i), text or ""] for text, i, _ in rows
    )
    assert read_export(spark, str(tmp_path), df.schema).orderBy("n").collect() == [
        (text or None, i, text or None) for text, i, _ in rows
    ]


def test_export_overwrite_is_atomic(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_export(spark, folder)
    first_path = write_csv(spark.range(2), folder)
    with pytest.raises(Exception, match="lost"):
        write_csv(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
            folder,
        )
    assert collect_sorted_rows(read_export(spark, folder)) == [("0",), ("1",)]
    second_path = write_csv(spark.range(5, 6), folder)
    assert (
        collect_sorted_rows(read_export(spark, folder))
        == collect_sorted_rows(read_csv(spark, folder))
        == [("5",)]
    )
    assert first_path in commits.list_superseded_paths(
        spark, folder
    ) and second_path not in commits.list_superseded_paths(spark, folder)


def test_read_csv_preserves_leading_zeros_and_parses_null_markers(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'\xef\xbb\xbfzip,note\r\n02134,NA\r\n 9 ,"two\nlines"\r\n'
    )
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert collect_sorted_rows(df, "zip", "note") == [
        (" 9 ", "two\nlines"),
        ("02134", None),
    ]


def test_read_csv_requires_matching_headers_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ssn,pulse\n900-12-3456,61\n")
    (tmp_path / "b.csv").write_text("ssn,pulse\n900-12-3457,72\n")
    assert read_csv(spark, str(tmp_path)).count() == 2
    (tmp_path / "c.csv").write_text("pulse,ssn\n83,900-12-3458\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def override_split_size(spark, size: int):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(size),
            "spark.sql.files.openCostInBytes": "0",
        },
    )


@pytest.mark.parametrize("size", [700, 1 << 27])
def test_read_csv_matches_python_reader_for_any_split_size(spark, tmp_path, size):
    rng = Random(4)
    long_cell = '"' + "a,b\n" * 700 + '"'
    cells = [
        "x",
        "",
        "   ",
        '5ft 10"',
        '"a ""b"", c"',
        '"two\nlines"',
        '"\n"',
        '"\r\n,\r"',
        '",\n\n"""',
        '""',
        "é",
    ]
    rows = [
        f"{n},{long_cell if n == 300 else rng.choice(cells)},{rng.choice(cells)}"
        for n in range(900)
    ]
    content = (
        "".join(
            row + rng.choice(["\n", "\r\n", "\r", "\n\n"])
            for row in ["", "n,a,b", *rows]
        )
        + "900,end"
    )
    (tmp_path / "in.csv").write_bytes(content.encode())
    with override_split_size(spark, size), work_done(spark) as metrics:
        df = read_csv(spark, str(tmp_path / "in.csv"), position_column="position")
    expected = [
        row + [""] * (3 - len(row))
        for row in csv.reader(io.StringIO(content, newline=""))
        if row
    ][1:]
    assert [
        [cell or "" for cell in row[:3]] for row in df.orderBy("position").collect()
    ] == expected
    assert metrics.most_tasks >= len(content) // size


def test_only_splits_with_multiline_records_are_shuffled(spark, tmp_path):
    plain_lines = "".join(f"{i},plain\n" for i in range(2000))
    (tmp_path / "a.csv").write_text(
        f'n,note\n{plain_lines}x,"two\nlines"\n{plain_lines}'
    )
    (tmp_path / "b.csv").write_text(f"n,note\n{plain_lines}")
    with override_split_size(spark, 4000), work_done(spark) as metrics:
        df = read_csv(spark, str(tmp_path))
    assert collect_sorted_rows(df.groupBy("note").count()) == [
        ("plain", 6000),
        ("two\nlines", 1),
    ]
    assert metrics.shuffled_rows < 1000


@pytest.mark.parametrize("size", [100, 1 << 27])
def test_single_column_file_preserves_all_rows(spark, tmp_path, size):
    (tmp_path / "in.csv").write_text("note\n" + '  \nNA\n""\nword\n' * 50)
    with override_split_size(spark, size):
        result = deidentify_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert read_csv_files(result.data_path) == [
        [["note"], *[["  "], [""], [""], ["word"]] * 50]
    ]


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        ('note,ssn\n"cut,900-12-0001\nb,900-12-0002\n', "line 2 of .* not closed"),
        (
            'note,ssn\n"cut,900-12-0001\nb,900-12-0002\n"c",900-12-0003\n',
            "line 2 of .* not closed",
        ),
        ("ssn,note\n,,\nQuill, Ada,900-12-0001\n", "line 3 of .* more values"),
    ],
)
def test_malformed_rows_raise_without_leaking_values(spark, tmp_path, content, fault):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match=fault) as exc_info:
        read_csv(spark, str(tmp_path / "in.csv")).collect()
    assert "900-12" not in str(exc_info.value)


def test_masked_output_preserves_source_header(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "name,Name,,pulse,name (2),_file_position,\nAda,Bo,900-12-3456,61,Cy,a,last\n"
    )
    assert read_csv_files(
        deidentify_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out")).data_path
    ) == [
        [
            ["name", "Name", "", "pulse", "name (2)", "_file_position", ""],
            ["REDACTED", "REDACTED", "XXX-XX-3456", "61", "REDACTED", "a", "last"],
        ]
    ]


def test_split_record_round_trips_quoted_fields(spark):
    texts = [*generate_edge_case_texts(600), '"' * 50_000]
    records = list(zip(texts, texts[1:], texts[2:]))
    lines = [
        ",".join('"' + field.replace('"', '""') + '"' for field in record)
        for record in records
    ]
    assert evaluate(spark, split_record, lines) == list(map(list, records))


def test_split_record_returns_null_for_malformed_quoting(spark):
    malformed_lines = ['a"b,c', '"a,b', '"a"b,c', ' "a",b', "a\nb,c", "a,b\n", None]
    assert evaluate(spark, split_record, [',"", a\\,NA', *malformed_lines]) == [
        [None, "", " a\\", "NA"]
    ] + [None] * len(malformed_lines)


@pytest.mark.parametrize(
    ("field", "valid", "invalid"),
    [
        (
            Field("id", "bigint"),
            {" +007 ": 7, str(-(2**63)): -(2**63)},
            ["", "7.0", "\t7", "7\n", "٧", str(2**63)],
        ),
        (
            Field("day", "date"),
            {" 2024-02-29": date(2024, 2, 29)},
            ["", "2023-02-29", "2024-2-9", "0000-01-01", "2024"],
        ),
        (Field("state", max_length=2), {"\U0001f600é": "\U0001f600é", "": ""}, ["OH "]),
    ],
)
def test_field_validation_is_strict(spark, field, valid, invalid):
    error_codes = evaluate(
        spark, lambda col: field_error_code(col, field), [None, *valid, *invalid]
    )
    assert [code is not None for code in error_codes] == [False] * (len(valid) + 1) + [
        True
    ] * len(invalid)
    assert evaluate(spark, lambda col: cast_field(col, field), valid) == list(
        valid.values()
    )


def test_landing_preserves_raw_values_and_invalid_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'h1,h2,h3,h4,h5\n1,,"two\nlines, ""quoted""","", x\n2,too short\n3,,,,,too long\n'
    )
    (tmp_path / "b.csv").write_text("h1,h2,h3,h4,h5\n4,never,NA,,\n")
    lines_df = read_landing_files(
        spark, {MEDICAL_RECORDS: str(tmp_path)}, first_line_id=10
    )
    assert collect_sorted_rows(
        validate_lines(lines_df.where("line_no > 1")),
        "line_id",
        "line_no",
        "fields",
        "reason",
    ) == [
        (11, 2, ["1", None, 'two\nlines, "quoted"', "", " x"], None),
        (12, 3, None, "malformed"),
        (13, 4, None, "malformed"),
        (15, 2, ["4", "never", "NA", None, None], "admissions_date: bad_date"),
    ]


@pytest.mark.parametrize("size", [16, 1 << 27])
def test_malformed_and_empty_lines_land_verbatim_as_separate_records(
    spark, tmp_path, size
):
    valid_record = '1,,"two\r\nlines",,'
    texts = [
        '1,,a"b,,',
        '1,,"a"b,,',
        '1,, "a",,',
        "",
        valid_record,
        '1,,"cut',
        "1,,,,",
        '1,,"x",,',
        '1,,"cut again',
        "2,,,,",
    ]
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join(["h1,h2,h3,h4,h5", *texts, ""]).encode()
    )
    with override_split_size(spark, size):
        lines_df = read_landing_files(spark, {MEDICAL_RECORDS: str(tmp_path)}).where(
            "line_no > 1"
        )
    reasons = [*["malformed"] * 4, None, "malformed", None, None, "malformed", None]
    assert collect_sorted_rows(
        validate_lines(lines_df), "line_no", "csv_text", "reason"
    ) == list(zip(range(2, 12), texts, reasons))


def test_reads_upload_files_with_different_schemas(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ssn,,ssn\n1,2,3\n4\n")
    (tmp_path / "b.csv").write_text('"x,y"\n')
    uploads = read_upload_files(spark, str(tmp_path), "audit")
    assert collect_sorted_rows(uploads.headers, "column_names", "mask_mode") == [
        (["ssn", None, "ssn"], "audit"),
        (["x,y"], "audit"),
    ]
    assert collect_sorted_rows(uploads.rows, "row_no", "cells") == [
        (1, ["1", "2", "3"]),
        (2, ["4"]),
    ]


def test_uploads_support_unnamed_trailing_columns_and_wide_schemas(spark, tmp_path):
    wide_header = [f"c{i}" for i in range(300)]
    (tmp_path / "a.csv").write_text("name,pulse,\nAda,61,kept\n")
    (tmp_path / "b.csv").write_text(f"{','.join(wide_header)}\n" * 2)
    uploads = read_upload_files(spark, str(tmp_path))
    assert collect_sorted_rows(uploads.headers, "column_names") == [
        (wide_header,),
        (["name", "pulse", None],),
    ]
    assert collect_sorted_rows(uploads.within_headers().rows, "cells") == [
        (["Ada", "61", "kept"],),
        (wide_header,),
    ]


@pytest.fixture
def source(tmp_path) -> Path:
    """Write a CSV file whose ``ref`` column has plain text in the first 50 rows and SSNs in the rest."""
    path = tmp_path / "visits.csv"
    refs = ["box"] * 50 + ["900-12-3456"] * 100
    path.write_text(
        "first_name,zip,ref\n"
        + "".join(
            f"Quillon,{'NA' if n % 2 else '02134'},{ref}\n"
            for n, ref in enumerate(refs)
        )
    )
    return path


def test_deidentify_preserves_row_order_and_omits_values_from_report(
    spark, tmp_path, source
):
    original_bytes = source.read_bytes()
    result = deidentify_csv(spark, str(source), str(tmp_path / "out"))

    ((header, *records),) = read_csv_files(result.data_path)
    assert header == ["first_name", "zip", "ref"]
    assert (records[0], records[-1], len(records)) == (
        ["REDACTED", "021", "box"],
        ["REDACTED", "", "900-12-3456"],
        150,
    )
    report = "".join(
        path.read_text() for path in (tmp_path / "out/report").glob("*/*.json")
    )
    assert {
        "generated_at",
        "summary",
        "scores",
        "findings",
        "actions",
        "disclaimer",
    } <= set(json.loads(report))
    assert json.loads(report)["summary"]["row_count"] == 150
    assert "Quillon" not in report and "02134" not in report
    assert source.read_bytes() == original_bytes


def test_review_returns_risk_and_preview_without_rereading_source(
    spark, tmp_path, source
):
    scanned = ScannedCsv(spark, str(source))
    source.write_text("nothing reads this")
    report = scanned.review(str(tmp_path / "out")).first()
    assert tuple(report.risk) == (
        "info",
        "Have the flagged columns looked over before sharing.",
        1,
        1,
        10,
        5,
        15,
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "findings",
        "report",
    }
    cells = collect_sorted_rows(scanned.preview())
    assert len(cells) == 15 and [cell[1:] for cell in cells[:5]] == [
        (1, "first_name", "Quillon", "Q***", "REDACTED"),
        (2, "zip", "02134", "021", "021"),
        (3, "ref", "box", "box", "box"),
        (1, "first_name", "Quillon", "Q***", "REDACTED"),
        (2, "zip", None, None, None),
    ]
    assert scanned.release(str(tmp_path / "out")).masked.count() == 150


def test_stored_findings_are_reusable_unless_file_has_new_columns(
    spark, tmp_path, source
):
    audit_result = deidentify_csv(spark, str(source), str(tmp_path / "audit"), "audit")
    assert read_csv_files(audit_result.data_path)[0][1] == ["Quillon", "02134", "box"]
    findings_df = findings_table(spark, str(tmp_path / "audit")).read()

    source.write_text("first_name,zip,ref\nada,K1A 0B1,900-12-3456\n")
    rerun_result = deidentify_csv(
        spark, str(source), str(tmp_path / "later"), "generalize", findings=findings_df
    )
    assert collect_sorted_rows(rerun_result.masked) == [("A***", "K1A", "900-12-3456")]

    source.write_text("first_name,zip,ref,ssn\n")
    with pytest.raises(ValueError, match="ssn"):
        deidentify_csv(
            spark, str(source), str(tmp_path / "wider"), findings=findings_df
        )


def test_large_export_shuffles_only_multiline_records_and_stages_only_selected_columns(
    spark, tmp_path, no_broadcast
):
    df = spark.range(0, 8000, 1, 2).selectExpr(
        "sha2(string(id), 256) AS token",
        "if(id % 500 = 0, 'two\\nlines', sha2(string(-id), 256)) AS note",
    )
    write_csv(df, str(tmp_path))
    with work_done(spark) as full_read_metrics:
        actual_df = read_export(spark, str(tmp_path), df.schema)
    assert (
        collect_sorted_rows(actual_df) == collect_sorted_rows(df)
        and full_read_metrics.shuffled_rows < 200
    )
    with work_done(spark) as pruned_read_metrics:
        actual_df = read_export(spark, str(tmp_path), df.schema, ["token"])
    assert (
        collect_sorted_rows(actual_df) == collect_sorted_rows(df, "token")
        and pruned_read_metrics.written_bytes < 50 * 8000
    )


@pytest.mark.parametrize("size", [700, 1 << 27])
def test_record_boundaries_match_for_large_and_small_inputs(
    spark, tmp_path, request, size
):
    # Synthetic input with stray and unclosed quotes.
    malformed_text = "".join(
        Random(4).choices(['"', ",", "\n", "\r\n", "a", "b\n"], k=3000)
    )
    (tmp_path / "a.csv").write_bytes(malformed_text.encode())
    (tmp_path / "b.csv").write_text(
        'n\n"' + "long\n" * 300 + '"\nplain\n"' + "never closed\n" * 100
    )
    with override_split_size(spark, size):
        expected = collect_sorted_rows(read_records(spark, str(tmp_path)))
        request.getfixturevalue("no_broadcast")
        assert collect_sorted_rows(read_records(spark, str(tmp_path))) == expected


def test_pack_token_halves_token_size_and_round_trips_any_text(spark):
    texts = [sha256(1), sha256(1).upper(), "abc", "0abc", "61", "a", "é\x00", "", None]
    assert evaluate(spark, lambda col: unpack_token(pack_token(col)), texts) == texts
    assert len(evaluate(spark, pack_token, texts)[0]) == 33
