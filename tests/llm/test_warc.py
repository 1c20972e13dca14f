from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections import Counter

import pytest

from chartveil.llm.captures import assemble_captures, pages_to_warc_records
from chartveil.llm.warc import RECORD_DDL, parse_records, read_archives, write_archives
from chartveil.sources.tables import create_local_df
from tests.helpers import make_sparse_df
from tests.llm.corpora import collect_multiset

# All URLs and records in this module are synthetic test data.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <a>\r\nX-Note: one\r\n two\r\nContent-Length: 2\r\n\r\n"
    b"hi\r\n\r\n"
)


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(content))
        content = decompressor.unused_data
    return members


def test_arbitrary_payloads_round_trip(spark, tmp_path):
    payloads = [
        b"",
        RECORD * 2,
        b"WARC/1.",
        b"\r\n\r\n",
        bytes(range(256)),
        b"\r",
        b"\0" * (17 << 20),
        b"WARC/WARC/1",
    ]
    rows = [
        {"record_id": f"<{i}>", "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    write_archives(
        make_sparse_df(spark, RECORD_DDL, rows).repartition(2), str(tmp_path / "out")
    )
    actual = collect_multiset(
        read_archives(spark, str(tmp_path / "out")), "record_id", "payload"
    )
    assert actual == Counter(tuple(row.values()) for row in rows)


def test_writes_pages_as_valid_warc_with_revisit_records(spark, tmp_path):
    long_html, short_html = "é" * 50, "x" * 99
    rows = [
        (5, "http://a.example/p?q#f", long_html),
        (3, "http://b.example/\r\nWARC-Type: x", long_html),
        (None, None, long_html),
    ]
    rows += [(7, "", short_html), (8, "u v", short_html), (9, "u", None)]
    pages = create_local_df(spark, rows, "page_id int, url string, html string")
    write_archives(
        pages_to_warc_records(pages.selectExpr("*", "1 AS digest", "2 AS uri")),
        str(tmp_path / "out"),
    )

    members = [
        member
        for path in (tmp_path / "out").glob("*.warc.gz")
        for member in split_gzip_members(path.read_bytes())
    ]
    assert len(members) == 18
    for member in members:
        header, block = member.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\nWARC-Type") == 1
        assert header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        ) and block.endswith(b"\r\n\r\n")
        assert (
            uuid.UUID(re.search(rb"Record-ID: <(.*?)>", header)[1].decode()).version
            == 8
        )
    assert any(
        b"GET /p?q HTTP/1.1\r\nHost: a.example\r\n" in member for member in members
    )

    captures = assemble_captures(read_archives(spark, str(tmp_path / "out"))).collect()
    responses_by_page = {
        capture.metadata[0].payload.decode()[9:-2]: capture.response
        for capture in captures
    }
    assert [len(capture.requests) for capture in captures] == [1] * 6
    assert {
        page_id: (record.record_type, record.payload.decode())
        for page_id, record in responses_by_page.items()
    } == {
        "3": ("response", long_html),
        "5": ("revisit", ""),
        "": ("revisit", ""),
        "7": ("response", short_html),
        "8": ("response", short_html),
        "9": ("response", ""),
    }
    assert (
        responses_by_page["5"].refers_to
        == responses_by_page[""].refers_to
        == responses_by_page["3"].record_id
    )


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(RECORD * 3)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(RECORD * 2))
    actual = collect_multiset(
        read_archives(spark, str(tmp_path)), "record_type", "other_fields", "payload"
    )
    assert actual == {("resource", ("X-Note: one two",), b"hi"): 5}


@pytest.mark.parametrize(
    "content",
    [RECORD[:-5], RECORD.replace(b": 2", b": 1"), b"junk\r\n\r\n", RECORD + b"WARC"],
)
def test_rejects_corrupt_archive(content):
    with pytest.raises(ValueError, match="some.warc"):
        list(parse_records("some.warc", [content]))


def test_resolves_forward_reverse_and_indirect_concurrent_to_links(spark):
    records = [
        ("r1", "response", []),
        ("r1", "response", []),
        ("q1", "request", ["r1"]),
        ("m1", "metadata", ["q1"]),
        ("r2", "revisit", ["q2", "missing"]),
        ("q2", "request", None),
        ("m2", "metadata", ["r1", "r2", "r2", None]),
        ("r3", "response", None),
        ("lost", "request", ["missing"]),
        ("info", "warcinfo", ["r1"]),
        (None, "request", ["r1"]),
        ("untyped", None, ["r1"]),
    ]
    records_df = create_local_df(
        spark,
        records,
        "record_id string, record_type string, concurrent_to array<string>",
    )
    captures = assemble_captures(
        records_df.selectExpr("*", "1 AS capture_id", "2 AS other", "3 AS record")
    )
    assert collect_multiset(
        captures,
        "capture_id",
        "response.record_id",
        "requests.record_id",
        "metadata.record_id",
    ) == Counter(
        [
            ("r1", "r1", ("q1",), ("m1", "m2")),
            ("r2", "r2", ("q2",), ("m2",)),
            ("r3", "r3", (), ()),
            ("lost", None, ("lost",), ()),
        ]
    )


def test_hot_keys_produce_bounded_rows_without_losing_records(spark, no_broadcast):
    records = [
        ("hot", "response", []),
        ("ask", "request", ["hot"]),
        ("shared", "metadata", []),
    ]
    records += [(f"m{i}", "metadata", ["hot" if i % 2 else "ask"]) for i in range(600)]
    records += [(f"r{i}", "response", ["shared"]) for i in range(300)]
    records_df = create_local_df(
        spark,
        records,
        "record_id string, record_type string, concurrent_to array<string>",
    )
    rows = assemble_captures(records_df, part_records=50).collect()

    assert max(len(row.metadata) for row in rows) < 100
    assert Counter(
        (row.capture_id, row.part) for row in rows if row.response
    ) == Counter(
        (record_id, 0)
        for record_id, record_type, _ in records
        if record_type == "response"
    )
    assert Counter(
        (row.capture_id, record.record_id)
        for row in rows
        for record in row.requests + row.metadata
    ) == Counter(
        [
            ("hot", "ask"),
            *(("hot", f"m{n}") for n in range(600)),
            *((f"r{n}", "shared") for n in range(300)),
        ]
    )
