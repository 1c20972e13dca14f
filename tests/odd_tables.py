"""Generate a small edge-case dataset: nulls, duplicates, extreme IDs, unusual whitespace and malformed quoting.

All names and numbers are synthetic. The data is skewed: a third of the child rows belong to one patient, and a
third of the upload rows to one upload.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from chartveil.schemas import FORM_FIELDS

SKEWED_PATIENT_ID = 7
PATIENT_IDS = [-(2**63), -3, 0, *range(1, 150), 2**53 + 1, 2**53 + 2, 2**63 - 1]
UNKNOWN_IDS = [900, 901, 902]

BLANKS = [None, "", " ", "\t", "NA", " NA", "n/a", "null", "unknown"]
NAMES = [
    "Ada",
    "ßeta",
    "\u2003émile",
    "\U0001f600x",
    "O'Quill, Jr.",
    'the "Kid"',
    "back\\slash",
    "two\r\nlines",
    "Thornby",
]
SSNS = [f"900-{group:02d}-1234" for group in range(40)]
SSNS += ["900011234", " 900-02-1234\x1f", "000-00-0000", "12x", "９００-１２-３４５６"]
PHONES = [
    "(555) 010-0001",
    "555.010.0002",
    "+1 5550100001",
    "555\xa0010\xa00003",
    "555-010-0004 x12",
    "(000) 000-0000",
    "x31",
]
ZIPS = ["02134", "02139-0001", "02199", " 10001", "10002", "9", "K1A 0B1", "99999"]
DATE_TEXTS = [
    "1984-03-07",
    "3/7/1984",
    "7-3-1985",
    "1899-12-31",
    "01192020",
    "2020-13-45",
    "soon",
]
EMAILS = ["a@example.org", "é½@clinic.example", "a@b", "two words@example.org"]
URLS = ["https://example.org/a", "http://example.org/a b", "HTTP://EXAMPLE.ORG"]
MEMBER_IDS = [
    "MEM100000",
    "MEM999999",
    "MEM099999",
    " MEM123456\xa0",
    "MEM123456",
    "mem123456",
    "SELFPAY",
]
ID_TEXTS = [
    "7",
    " 7\t",
    "07",
    "+7",
    "-3",
    "0",
    "-0",
    "8",
    "9",
    "10",
    "11",
    "12",
    str(2**63 - 1),
    "pending",
]
DATES = [
    date(1984, 3, 7),
    date(1984, 9, 1),
    date(1985, 7, 3),
    date(1935, 12, 31),
    date(1936, 1, 1),
    date(1899, 12, 31),
]
DIAGNOSES = [
    "Marnitis",
    "marnitis",
    "Marnitis ",
    "seen with THORNBY, ssn 900-01-1234",
    "call (555) 010-0001 after 2024-01-02",
    "lot 1900-01-12345 and 12024-01-02",
    "word " * 5000 + "900-07-1234",
]

# Candidate values for each column name.
VALUES_BY_COLUMN = {
    "patient_id": ID_TEXTS,
    "mrn": ["MR-1", "MR-22", "mr-3", "MR-"],
    "member_id": MEMBER_IDS,
    "full_name": NAMES,
    "dob": DATE_TEXTS,
    "ssn": SSNS,
    "legacy_ref": SSNS,
    "gender": ["Female", "Male", " Male"],
    "zip": ZIPS,
    "mobile": PHONES,
    "email": EMAILS,
    "alt_contact": EMAILS + PHONES,
    "portal_url": URLS,
    "ip_address": ["192.0.2.1", "999.999.999.999", "192.0.2"],
}
EXTRA_COLUMN_NAMES = [
    None,
    "",
    "City",
    "town_district",
    "city_address",
    "Ethnicity",
    "name_change_date",
    "born",
    "a.b",
    "`x`",
    "None",
]

_TYPES = {
    pa.int64(): "patient_id record_id insurance_id change_id line_id line_no form_no upload_id row_no review_id "
    "population c_custkey o_orderkey page_id",
    pa.int32(): "column_no",
    pa.float64(): "c_acctbal",
    pa.date32(): "dob admissions_date policy_effective_date",
    pa.timestamp(
        "us"
    ): "changed_at sent_at submitted_at uploaded_at reviewed_at o_orderdate",
    pa.list_(pa.string()): "column_names cells",
}


def write_tables(folder: Path, empty: bool = False, seed: int = 1) -> str:
    """Write every table to ``folder`` as Parquet in random row order. If ``empty`` is set, write only the schemas."""
    rng = Random(seed)
    column_types = {
        name: data_type for data_type, names in _TYPES.items() for name in names.split()
    }
    for table, rows in _generate_tables(rng).items():
        string_columns = FORM_FIELDS if table == "intake_forms" else ()
        schema = pa.schema(
            (
                name,
                (
                    pa.string()
                    if name in string_columns
                    else column_types.get(name, pa.string())
                ),
            )
            for name in rows[0]
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, schema),
            folder / f"{table}.parquet",
        )
    return str(folder)


def _generate_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def random_text(values: list[str], blank_rate: float = 0.2) -> str | None:
        return choice(BLANKS if rng.random() < blank_rate else values)

    def random_timestamp() -> datetime:
        return datetime(2025, 12, 30, 23, 59, 59) + timedelta(days=rng.randrange(4))

    def random_date() -> date | None:
        return choice(
            [
                None,
                date(1, 1, 1),
                date(9999, 12, 31),
                *[date(2023, 10, 1) + timedelta(rng.randrange(500))] * 12,
            ]
        )

    def random_patient_id() -> int | None:
        return choice(
            [
                SKEWED_PATIENT_ID,
                choice(PATIENT_IDS),
                choice([None, choice(UNKNOWN_IDS), *PATIENT_IDS[:12]]),
            ]
        )

    def random_demographics() -> dict:
        return {
            "first_name": random_text(NAMES),
            "last_name": random_text(NAMES),
            "ssn": random_text(SSNS, 0.5),
            "dob": choice([None, *DATES, *DATES[:2] * 3]),
            "gender": random_text(VALUES_BY_COLUMN["gender"], 0.1),
            "address": random_text(["1 Heron Way", "(555) 010", ".*.*."]),
            "city": random_text(NAMES),
            "state": random_text(["OH", "TX"]),
            "zip": random_text(ZIPS),
            "phone": random_text(PHONES, 0.5),
        }

    changes = [
        {
            "change_id": i,
            "patient_id": random_patient_id() or 0,
            "change_type": choice(["insert", "update", "delete", "delete", "DELETE"]),
            "changed_at": random_timestamp(),
            **random_demographics(),
        }
        for i in range(90)
    ]
    uploads, upload_rows = _generate_uploads(rng, random_text, random_timestamp)
    reviews = [
        {
            "review_id": i,
            "upload_id": choice([*(upload["upload_id"] for upload in uploads), 999]),
            "column_no": rng.randrange(7),
            "category": choice(
                [
                    None,
                    "none",
                    "None",
                    "",
                    "SSN",
                    "Name",
                    "Geographic",
                    "Email",
                    "Unique ID",
                    "SSN, Name",
                ]
            ),
            "reviewed_at": random_timestamp(),
        }
        for i in range(120)
    ]
    lines = _generate_landing_lines(rng)
    return {
        "patients": [
            {"patient_id": patient_id, **random_demographics()}
            for patient_id in PATIENT_IDS
        ],
        "medical_records": [
            {
                "record_id": i * 3 - 5,
                "patient_id": random_patient_id(),
                "admissions_date": random_date(),
                "diagnosis": random_text(DIAGNOSES),
                "medication": random_text(
                    ["Avelorin", "Zed", "émol", "\U0001f48a", "\uff21"]
                ),
                "pcp_name": random_text(NAMES),
            }
            for i in range(500)
        ],
        "insurance": [
            {
                "insurance_id": 2**40 + i,
                "patient_id": random_patient_id(),
                "insurance_provider": random_text(["Evenkeel", "Greystile, Inc."]),
                "member_id": random_text(MEMBER_IDS),
                "group_number": random_text(
                    ["GRP1000", "GRP0999", "GRP9999 ", "MEM123456"]
                ),
                "policy_effective_date": random_date(),
            }
            for i in range(200)
        ],
        "patient_changes": changes + changes[::5],
        "landing_lines": lines + lines[::7],
        "intake_forms": [
            {
                "form_no": i * 2 - 9,
                "submitted_at": choice([None, random_timestamp(), random_timestamp()]),
                **{
                    name: random_text(VALUES_BY_COLUMN.get(name, NAMES))
                    for name in FORM_FIELDS
                },
                "legacy_ref": random_text(NAMES if i < 70 else SSNS),
                "spare_field": None,
            }
            for i in range(200)
        ],
        "uploads": uploads,
        "upload_rows": upload_rows,
        "column_reviews": reviews + reviews[::9],
        "zip_areas": [
            {"zip_prefix": prefix, "state": None, "population": population}
            for prefix, population in {
                "021": 20001,
                "100": 20000,
                "999": None,
                "9": 50000,
                "": 50000,
            }.items()
        ],
        "customer": [
            {"c_custkey": 10000 + i, "c_name": None, "c_acctbal": 12345.0}
            for i in range(60)
        ],
        "orders": [
            {"o_orderkey": i, "o_orderdate": random_timestamp()} for i in range(3)
        ],
        "pages": [
            {"page_id": i, "url": choice(URLS), "html": random_text(SSNS)}
            for i in range(9)
        ],
    }


def _generate_uploads(
    rng: Random, random_text, random_timestamp
) -> tuple[list[dict], list[dict]]:
    """Generate uploads with sparse columns, value drift in later rows, ragged rows and gaps in the row numbers."""
    uploads, rows = [], []
    for upload_id in [1, -5, 2**62 + 1, *range(2, 28), 999]:
        column_names = rng.choices(
            [*VALUES_BY_COLUMN, *EXTRA_COLUMN_NAMES],
            k={1: 12, 2: 0}.get(upload_id, rng.randrange(1, 7)),
        )
        initial_values = [
            VALUES_BY_COLUMN.get(name)
            or rng.choice([NAMES, *VALUES_BY_COLUMN.values()])
            for name in [*column_names, None]
        ]
        drifted_values = [rng.choice([values, SSNS]) for values in initial_values]
        blank_rates = [rng.choice([0.1, 0.1, 0.9]) for _ in initial_values]
        for index in range(
            {1: 300, 2: 3}.get(upload_id, rng.choice([0, 1, 2, 4, 12, 110]))
        ):
            cells = list(
                map(
                    random_text,
                    initial_values if index < 60 else drifted_values,
                    blank_rates,
                )
            )
            width = rng.choice(
                [len(column_names)] * 6 + [0, len(column_names) // 2, len(cells)]
            )
            rows.append(
                {
                    "upload_id": upload_id,
                    "row_no": index * index - 4,
                    "cells": cells[:width],
                }
            )
        if upload_id != 999:
            uploads.append(
                {
                    "upload_id": upload_id,
                    "file_name": rng.choice(
                        [
                            "roster.csv",
                            "roster.csv",
                            "Roster.csv",
                            f"once{upload_id}.csv",
                        ]
                    ),
                    "department": rng.choice([None, "", "billing", "billing"]),
                    "mask_mode": rng.choice(
                        [None, "full", "generalize", "generalize", "audit", "Audit", ""]
                    ),
                    "uploaded_at": random_timestamp(),
                    "column_names": column_names,
                }
            )
    return uploads, rows


def _generate_landing_lines(rng: Random) -> list[dict]:
    def choose_value(valid_values: list[str], edge_cases: list[str]) -> str:
        return rng.choice(edge_cases if rng.random() < 0.12 else valid_values)

    def random_key() -> str:
        edge_cases = [
            "",
            '""',
            "007",
            "+7",
            " 7 ",
            "\t7",
            "7.0",
            "1e3",
            "٧",
            "-0",
            str(2**63 - 1),
            str(2**63),
            "0" * 30 + "8",
        ]
        return choose_value(
            ["7", str(rng.randrange(40)), f'"{rng.randrange(40)}"'], edge_cases
        )

    def random_date() -> str:
        edge_cases = [
            '""',
            "2023-02-29",
            "0000-01-01",
            "2024-1-5",
            "2024-01-05T00",
            "２０２４-01-05",
            "1500-02-29",
        ]
        return choose_value(
            [
                "2024-02-29",
                " 1984-03-07 ",
                "0001-01-01",
                "1582-10-10",
                "9999-12-31",
                "",
            ],
            edge_cases,
        )

    def random_text() -> str:
        edge_cases = [
            'a"b',
            '"open',
            '"a"b',
            ' "a"',
            "a\nb",
            "a\r",
            "x" * 101,
            '"' + 'y""' * 4000 + '"',
            "one,two",
        ]
        return choose_value(
            ["", '""', "NA", " a", '"a,"', '""""', '"\r\n"', "\\", "\U0001f600é"],
            ["OH"] * 20 + edge_cases,
        )

    field_generators = {
        "patients": [
            random_key,
            random_text,
            random_text,
            random_text,
            random_date,
            *[random_text] * 6,
        ],
        "medical_records": [
            random_key,
            random_date,
            random_text,
            random_text,
            random_text,
        ],
        "insurance": [random_key, random_text, random_text, random_text, random_date],
        "Patients": [random_key, random_date, random_text, random_text, random_text],
    }
    lines = []
    for i in range(700):
        target_table = rng.choice(list(field_generators))
        csv_text = ",".join(
            generate_field() for generate_field in field_generators[target_table]
        )
        lines.append(
            {
                "line_id": 2**60 + i if i % 2 else -i,
                "file_name": f"sent{i % 3}.csv",
                "target_table": target_table,
                "line_no": rng.randrange(30),
                "sent_at": None,
                "csv_text": (
                    rng.choice([None, "", csv_text + "\n"])
                    if rng.random() < 0.04
                    else csv_text
                ),
            }
        )
    return lines
