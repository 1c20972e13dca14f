"""Read and write WARC archives (ISO 28500) as DataFrames of records.

Reads and writes use Spark's built-in text data source, so they work on any cluster file system, and failed or
retried tasks leave no orphaned files. Each record is a separate gzip member, as other WARC tools expect.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from chartveil.llm.tasks import SLICE_BYTES, supply_package, text_function
from chartveil.llm.texts import TextBatch
from chartveil.sources import files
from chartveil.sources.tables import to_struct_type, union_all

# Single-valued WARC header fields, keyed by column name.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
CONCURRENT_TO = "WARC-Concurrent-To"
# A record's content block is ``http_head`` (including the trailing blank line) followed by ``payload``.
RECORD_DDL = (
    ", ".join(f"{column} string" for column in FIELDS)
    + ", concurrent_to array<string>, other_fields array<string>, http_head binary, payload binary"
)

_MAGIC = "WARC/1."
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TO_COLUMN = {name.lower(): column for column, name in FIELDS.items()} | {
    "content-length": "length"
}


def write_archives(
    records: DataFrame, output_dir: str, compression_level: int = 1
) -> None:
    """Write ``RECORD_DDL`` rows to a new ``output_dir``, one ``.warc.gz`` file per partition, preserving row order.

    Null header fields are omitted, and a null ``http_head`` or ``payload`` is written as empty. Line breaks in
    header fields are percent-encoded.
    """
    spark = records.sparkSession
    block = F.concat(
        *(F.coalesce(column, F.lit(b"")) for column in ("http_head", "payload"))
    )
    header = F.concat_ws(
        _LINE_END,
        F.lit(f"{_MAGIC}1"),
        *(
            F.concat(F.lit(f"{name}: "), _escape_newlines(F.col(column)))
            for column, name in FIELDS.items()
        ),
        F.transform(
            "concurrent_to",
            lambda ref_id: F.concat(
                F.lit(f"{CONCURRENT_TO}: "), _escape_newlines(ref_id)
            ),
        ),
        F.transform("other_fields", _escape_newlines),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    content = F.concat(
        header.cast("binary"), F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE)
    )

    def compress(contents: TextBatch) -> pa.Array:
        return pa.array(
            [
                _gzip_without_last_byte(content, compression_level)
                for content in contents
            ],
            pa.binary(),
        )

    gzip_members = records.select(
        text_function(spark, compress, "binary")(content).cast("string")
    )
    gzip_members.write.text(output_dir, compression="none", lineSep="\0")
    for part_file in files.glob(spark, f"{files.escape_glob(output_dir)}/part-*.txt"):
        files.move(spark, part_file, f"{part_file.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files at ``path`` into an ``archive`` column followed by ``RECORD_DDL``.

    Compressed files are streamed; uncompressed files are loaded fully into memory. Records are delimited by their
    Content-Length, so a payload may contain arbitrary bytes, even another archive. A corrupt file raises an error
    that includes its path.
    """
    supply_package(spark)
    ddl = f"archive string, {RECORD_DDL}"
    schema = to_arrow_schema(to_struct_type(ddl))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["archive"].to_pylist(), TextBatch.of(batch["piece"]))
        )
        records, buffered_bytes = [], 0
        for archive, archive_rows in groupby(rows, itemgetter(0)):
            for record in parse_records(archive, map(itemgetter(1), archive_rows)):
                records.append(record)
                buffered_bytes += record["size"]
                if buffered_bytes >= 8 * SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    sources = (
        spark.read.text(path, lineSep=_MAGIC, pathGlobFilter="*.warc.gz"),
        spark.read.text(path, wholetext=True, pathGlobFilter="*.warc"),
    )
    chunks = union_all(
        df.selectExpr("_metadata.file_path AS archive", "binary(value) AS piece")
        for df in sources
    )
    return chunks.mapInArrow(parse, ddl)


def parse_records(archive: str, chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse the records of one file from ``chunks``, its content split on any subset of the ``WARC/1.`` markers."""
    magic = _MAGIC.encode()
    buffer = bytearray()
    record = None
    for index, chunk in enumerate(chunks):
        buffer += magic + chunk if index else chunk
        while record or (header_end := buffer.find(_BLANK_LINE)) >= 0:
            record = record or _parse_header(
                archive, buffer[:header_end].decode(errors="replace")
            )
            start = header_end + len(_BLANK_LINE)
            end = start + int(record["length"])
            if len(buffer) < end + len(_BLANK_LINE):
                break
            if not buffer.startswith(_BLANK_LINE, end):
                raise ValueError(
                    f"a record of {archive} does not have its stated length"
                )
            yield record | _split_block(record, bytes(buffer[start:end])) | {
                "size": end
            }
            del buffer[: end + len(_BLANK_LINE)]
            record = None
    if buffer.strip():
        raise ValueError(f"{archive} ends inside a record")


def _parse_header(archive: str, header: str) -> dict:
    unfolded = (
        header.lstrip().replace(f"{_LINE_END} ", " ").replace(f"{_LINE_END}\t", " ")
    )
    version, *lines = unfolded.split(_LINE_END)
    record = {"archive": archive, "concurrent_to": [], "other_fields": []}
    for line in lines:
        name, _, value = line.partition(":")
        if column := _HEADER_TO_COLUMN.get(name.lower()):
            record[column] = value.strip(" \t")
        elif name.lower() == CONCURRENT_TO.lower():
            record["concurrent_to"].append(value.strip(" \t"))
        else:
            record["other_fields"].append(line)
    if not version.startswith(_MAGIC) or not record.get("length", "").isdecimal():
        raise ValueError(f"a record of {archive} lacks its version or its length")
    return record


def _split_block(record: dict, block: bytes) -> dict:
    is_http = record.get("content_type", "").lower().startswith("application/http")
    if not is_http or (head_end := block.find(_BLANK_LINE)) < 0:
        return {"payload": block}
    return {
        "http_head": block[: head_end + len(_BLANK_LINE)],
        "payload": block[head_end + len(_BLANK_LINE) :],
    }


def _escape_newlines(value: Column) -> Column:
    return F.replace(
        F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _gzip_without_last_byte(content: bytes, level: int) -> bytes:
    """Gzip ``content`` and drop the trailing zero byte, which the text writer adds back as its line separator.

    A gzip member ends with the high byte of its uncompressed size. That byte is nonzero at 16 MB and above, in
    which case an empty member is appended.
    """
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    member = compressor.compress(content) + compressor.flush()
    return member + _gzip_without_last_byte(b"", level) if member[-1] else member[:-1]
