"""Web captures: the request, response and metadata records of one fetch, linked by WARC-Concurrent-To."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.llm.tasks import stage
from chartveil.llm.warc import RECORD_DDL
from chartveil.operators.skew import lookup
from chartveil.sources.tables import to_struct_type

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Placeholder date for captures with an unknown timestamp.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Approximate maximum number of request and metadata records nested in one row.
RECORDS_PER_PART = 1000

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# Group 1 is the URI's authority; group 2 is its path and query.
_URI_PARTS = r"^(?:[^:/?#]+://([^/?#]*))?/?([^#]*)"


def pages_to_warc_records(
    pages: DataFrame, min_revisit_bytes: int = 100, date: str = UNKNOWN_DATE
) -> DataFrame:
    """Build a request, response and metadata record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the UTF-8 encoded HTML, and the metadata holds the ``page-id``. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets the response, and the others get a
    revisit record without a payload.

    Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and null ids sort last. Record ids are
    derived from the page and date, so duplicate rows produce identical records, which readers deduplicate.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    uri = F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")), F.lit("about:blank")
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.replace(uri, F.lit(" "), F.lit("%20")).alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn(
        "page_key",
        F.sha2(F.concat_ws(" ", F.lit(date), "digest", "uri", "page_id"), 256),
    )

    first_key = F.min(F.struct(F.isnull("page_id"), "page_id", "page_key"))["page_key"]
    originals = stage(
        hashed_pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_key.alias("first_key"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    return lookup(hashed_pages, originals, "digest", spread_by="page_key").select(
        F.inline(_build_page_records(date))
    )


def assemble_captures(
    records: DataFrame, part_records: int = RECORDS_PER_PART
) -> DataFrame:
    """Group records into one row per capture: ``capture_id``, ``response``, and ``requests`` and ``metadata`` arrays.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``. All of its columns are copied into the
    nested records, so drop payloads first if they are not needed. Each response or revisit defines a capture. A
    request or metadata record joins the captures that it references or that reference it, across files, falling back
    to those of a linked request or metadata record. An unmatched record becomes its own capture with a null response.

    ``part`` is normally 0. A capture with more than ``part_records`` request and metadata records is split into rows
    of about that size, so that no task has to hold the entire capture. Only part 0 has the response.

    Records are deduplicated by id. Records with a null id or of any other type are dropped.
    """
    if part_records < 1:
        raise ValueError("a part holds at least one record")
    type_col = F.col("record_type")
    nodes = stage(
        records.where(
            F.col("record_id").isNotNull()
            & type_col.isin("response", "revisit", "request", "metadata")
        )
        .select(
            "record_id",
            type_col.isin("response", "revisit").alias("is_response"),
            F.struct("*").alias("record"),
        )
        .dropDuplicates(["record_id"])
    )
    members = _resolve_capture_members(nodes)
    non_responses = nodes.where("NOT is_response")
    matched = lookup(
        _assign_parts(members, part_records),
        non_responses,
        "record_id",
        spread_by="capture_id",
        how="inner",
    )
    unmatched = non_responses.join(
        members.select("record_id").distinct(), "record_id", "left_anti"
    )
    roots = (
        nodes.where("is_response")
        .unionByName(unmatched)
        .selectExpr("*", "record_id AS capture_id", "0 AS part")
    )

    def collect_by_type(record_type: str) -> Column:
        collected = F.collect_list(
            F.when(F.col("record.record_type") == record_type, F.col("record"))
        )
        return F.array_sort(
            collected,
            lambda left, right: F.when(left.record_id < right.record_id, -1).otherwise(
                1
            ),
        )

    return (
        roots.unionByName(matched)
        .groupBy("capture_id", "part")
        .agg(
            F.first(
                F.when(F.col("is_response"), F.col("record")), ignorenulls=True
            ).alias("response"),
            collect_by_type("request").alias("requests"),
            collect_by_type("metadata").alias("metadata"),
        )
    )


def metadata_field(payload: Column, name: str) -> Column:
    """Extract a field from a metadata record's payload, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(payload.cast("string"), rf"(?im)^\Q{name}\E:[ \t]*(.*)$", 1),
        F.lit(""),
    )


def _resolve_capture_members(nodes: DataFrame) -> DataFrame:
    """Return distinct (``record_id``, ``capture_id``) pairs mapping request and metadata records to their captures."""
    references = nodes.select(
        "record_id", "is_response", F.explode("record.concurrent_to").alias("other")
    )
    targets = nodes.selectExpr("record_id AS other", "is_response AS to_response")
    edges = stage(
        lookup(references, targets, "other", spread_by="record_id", how="inner")
    )
    member_exprs = (
        "if(is_response, other, record_id) AS record_id",
        "if(is_response, record_id, other) AS capture_id",
    )
    direct = stage(
        edges.where("is_response <> to_response").selectExpr(*member_exprs).distinct()
    )

    non_response_edges = edges.where("NOT is_response AND NOT to_response")
    if non_response_edges.isEmpty():
        return direct
    symmetric_edges = non_response_edges.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )
    assigned = direct.selectExpr("record_id", "true AS placed").distinct()
    unassigned = lookup(
        symmetric_edges, assigned, "record_id", spread_by="other"
    ).where("placed IS NULL")
    indirect = lookup(
        unassigned,
        direct.toDF("other", "capture_id"),
        "other",
        spread_by="record_id",
        how="inner",
    )
    return direct.union(stage(indirect.select("record_id", "capture_id").distinct()))


def _assign_parts(members: DataFrame, part_records: int) -> DataFrame:
    """Add a ``part`` column that hash-partitions the members of each oversized capture by ``record_id``."""
    part_counts = members.groupBy("capture_id").agg(
        F.ceil(F.count("*") / part_records).alias("parts")
    )
    with_counts = lookup(
        members,
        stage(part_counts.where("parts > 1")),
        "capture_id",
        spread_by="record_id",
    )
    return with_counts.selectExpr(
        "record_id",
        "capture_id",
        "int(zeroifnull(pmod(xxhash64(record_id), parts))) AS part",
    )


def _build_page_records(date: str) -> Column:
    """Build an array of a page's request, response and metadata records."""
    is_revisit = F.coalesce(F.col("first_key") != F.col("page_key"), F.lit(False))
    request_id, response_id, metadata_id = (
        _record_id(F.col("page_key"), index) for index in range(3)
    )
    host, path = (
        F.regexp_extract(F.translate("uri", "\r\n", ""), _URI_PARTS, group)
        for group in (1, 2)
    )

    def build_record(**values: Column) -> Column:
        values |= {"date": F.lit(date), "target_uri": F.col("uri")}
        schema = to_struct_type(RECORD_DDL)
        return F.struct(
            *(
                values.get(field.name, F.lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in schema
            )
        )

    request = build_record(
        record_type=F.lit("request"),
        record_id=request_id,
        concurrent_to=F.array(response_id),
        content_type=F.lit("application/http; msgtype=request"),
        http_head=F.concat(
            F.lit("GET /"), path, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")
        ),
    )
    response = build_record(
        record_type=F.when(is_revisit, "revisit").otherwise("response"),
        record_id=response_id,
        refers_to=F.when(is_revisit, _record_id(F.col("first_key"), 1)),
        profile=F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        payload_digest=F.concat(F.lit("sha256:"), "digest"),
        content_type=F.lit("application/http; msgtype=response"),
        http_head=F.concat(
            F.lit(_HTTP_HEAD), F.octet_length("payload"), F.lit("\r\n\r\n")
        ),
        payload=F.when(~is_revisit, F.col("payload")),
    )
    metadata = build_record(
        record_type=F.lit("metadata"),
        record_id=metadata_id,
        concurrent_to=F.array(response_id),
        content_type=F.lit("application/warc-fields"),
        payload=F.concat(F.lit("page-id: "), "page_id", F.lit("\r\n")),
    )
    return F.array(request, response, metadata)


def _record_id(page_key: Column, index: int) -> Column:
    """Build a version 8 (custom) UUID from a page's hash and the record's index within its capture."""
    spans = (1, 8), (9, 4), (13, 3), (16, 3), (19, 11)
    first, second, third, fourth, last = (page_key.substr(*span) for span in spans)
    groups = (
        first,
        F.lit("-"),
        second,
        F.lit("-8"),
        third,
        F.lit("-8"),
        fourth,
        F.lit("-"),
        last,
    )
    return F.concat(F.lit("<urn:uuid:"), *groups, F.lit(f"{index}>"))
