"""Split CSV files into records in parallel, with results independent of file and input split size.

Each input split is read as lines. Whether a line ends inside a quoted field depends on whether it started
inside one, so each split is summarized by its effect on the quote state. These summaries determine the quote
state at the start of every split. Continuation lines are then merged into their record, which shuffles only the
records that contain a quoted line break.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from chartveil.functions.csv_fields import ends_inside_quotes, split_records
from chartveil.operators.skew import MAX_BROADCAST_BYTES, is_small
from chartveil.sources.commits import resolve_latest_path
from chartveil.sources.scratch import DENSE, materialize
from chartveil.sources.tables import create_local_df

_SPLIT_KEY = ["file_name", "split_start"]
_SPLIT_OFFSETS_DDL = """
    file_name string, split_start bigint, file_no int, header_line bigint, last_line bigint, row_to_line bigint,
    split_no int, continued_split_no int, last_continuing_row bigint, has_breaks boolean
"""
_SPLIT_OFFSET_BYTES = 128
_BITMAP_ROW_BYTES = 96


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Read the records of the files at ``path`` into a staging table, scanning the files once.

    Records end at any mix of LF, CRLF or CR outside quotes, and an empty line is an empty record. The output columns
    are ``file_name``, ``modified_at``, ``position`` (``file_no``, ``line`` and ``piece``, which sort in file
    order), ``is_header`` (true for a file's first non-empty record) and ``record`` (the result of applying
    ``parse`` to the raw text).
    """
    text = F.col("value")
    lines_df = spark.read.text(resolve_latest_path(spark, path), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row"),
        text.alias("text"),
        ends_inside_quotes(text, starts_inside=False).alias("opens"),
        ends_inside_quotes(text, starts_inside=True).alias("stays_open"),
    )
    # Persisting avoids a second scan and pins the splits, so a lost partition is recomputed with the same row IDs.
    lines_df.persist(StorageLevel.DISK_ONLY)
    try:
        splits = sorted(_summarize_splits(lines_df).collect())
        merged_df = _merge_multiline_records(
            _with_line_positions(lines_df, splits), splits
        )
        return materialize(
            _split_into_records(merged_df).withColumn("record", parse(F.col("record"))),
            **DENSE,
        )
    finally:
        lines_df.unpersist()


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Summarize quote state transitions, returning one row per split.

    ``settles`` is the last line whose end state is independent of its start state. ``flips`` counts the later
    lines that toggle the state.
    """
    return (
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(
            F.expr("min(row) AS first_row"),
            F.expr("max(row) AS last_row"),
            F.min(F.when(F.col("text").rlike("[^\r]"), F.col("row"))).alias(
                "first_filled_row"
            ),
            F.expr("min(row) FILTER (WHERE NOT stays_open) AS first_closing_row"),
            F.expr("bool_or(opens) AS has_opening"),
            F.expr(
                "max(struct(row, opens)) FILTER (WHERE opens = stays_open) AS settles"
            ),
            F.expr(
                "collect_list(row) FILTER (WHERE opens AND NOT stays_open) AS flips"
            ),
        )
        .withColumn(
            "flips",
            F.expr("size(filter(flips, flip -> flip > coalesce(settles.row, -1)))"),
        )
    )


def _with_line_positions(lines_df: DataFrame, splits: Sequence[Row]) -> DataFrame:
    """Add each line's number within its file (``line``) and the split in which its record starts (``split_no``)."""
    offsets_df = create_local_df(
        lines_df.sparkSession, _compute_split_offsets(splits), _SPLIT_OFFSETS_DDL
    )
    if (
        sum(len(split.file_name) + _SPLIT_OFFSET_BYTES for split in splits)
        <= MAX_BROADCAST_BYTES
    ):
        offsets_df = F.broadcast(offsets_df)
    return lines_df.join(offsets_df, _SPLIT_KEY).withColumns(
        {
            "line": F.expr("row + row_to_line"),
            "split_no": F.expr(
                "if(row <= last_continuing_row, continued_split_no, split_no)"
            ),
        }
    )


def _compute_split_offsets(splits: Sequence[Row]) -> Iterator[tuple]:
    """Yield one row matching ``_SPLIT_OFFSETS_DDL`` for each of the sorted split summaries."""
    for file_no, (_, file_group) in enumerate(
        groupby(enumerate(splits), lambda entry: entry[1].file_name)
    ):
        file_splits = list(file_group)
        last_line = sum(
            split.last_row - split.first_row + 1 for _, split in file_splits
        )
        in_quotes = False
        continued_split_no = None
        header_line = None
        line = 1
        for split_no, split in file_splits:
            row_to_line = line - split.first_row
            if header_line is None and split.first_filled_row is not None:
                header_line = split.first_filled_row + row_to_line
            never_closes = split.first_closing_row is None
            last_continuing_row = (
                None
                if not in_quotes
                else split.last_row if never_closes else split.first_closing_row
            )
            has_breaks = in_quotes or split.has_opening
            file_offsets = file_no, header_line, last_line, row_to_line
            yield *split[
                : len(_SPLIT_KEY)
            ], *file_offsets, split_no, continued_split_no, last_continuing_row, has_breaks

            continued_split_no = (
                continued_split_no if in_quotes and never_closes else split_no
            )
            in_quotes = (split.settles.opens if split.settles else in_quotes) ^ (
                split.flips % 2 == 1
            )
            line = split.last_row + row_to_line + 1


def _merge_multiline_records(lines_df: DataFrame, splits: Sequence[Row]) -> DataFrame:
    """Apply ``_merge_quoted_lines`` to records with quoted line breaks, without shuffling the other lines.

    If the input is small, or the bitmap of such records is too large to broadcast, their entire splits are shuffled.
    """
    if not any(split.has_opening for split in splits):
        return lines_df
    bitmap_df = (
        None if is_small(lines_df) else materialize(_build_multiline_bitmap(lines_df))
    )
    if (
        bitmap_df is not None
        and bitmap_df.count() * _BITMAP_ROW_BYTES <= MAX_BROADCAST_BYTES
    ):
        flagged_df = lines_df.withColumn("word", F.expr("line DIV 64")).join(
            F.broadcast(bitmap_df), ["file_no", "word"], "left"
        )
        lines_df = flagged_df.withColumn(
            "has_breaks", F.expr("bit_get(marks, int(line % 64)) <=> 1")
        )
    elif all(split.has_opening for split in splits):
        return _merge_quoted_lines(lines_df)
    merged_df = _merge_quoted_lines(lines_df.where("has_breaks"))
    return merged_df.union(lines_df.where("NOT has_breaks").select(merged_df.columns))


def _build_multiline_bitmap(lines_df: DataFrame) -> DataFrame:
    """Build a bitmap of the lines in multiline records, with one 64-bit ``marks`` value per file and ``word`` index.

    Only lines that can open or close a quoted field are shuffled, and their text is excluded.
    """
    return (
        _with_quote_state(lines_df.where("has_breaks AND (opens OR NOT stays_open)"))
        .withColumn(
            "upto", F.coalesce(F.lead("line").over(_line_order_window()), "last_line")
        )
        .where("NOT closed")
        .withColumn("word", F.expr("explode(sequence(line DIV 64, upto DIV 64))"))
        .withColumn(
            "from_start", F.expr("shiftleft(-1L, int(greatest(line - word * 64, 0)))")
        )
        .withColumn(
            "to_end",
            F.expr("shiftrightunsigned(-1L, int(greatest(word * 64 + 63 - upto, 0)))"),
        )
        .groupBy("file_no", "word")
        .agg(F.expr("bit_or(from_start & to_end) AS marks"))
    )


def _line_order_window() -> WindowSpec:
    return Window.partitionBy("split_no").orderBy("line")


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add ``closed``, which is true if a line ends outside quotes. Each ``split_no`` group starts outside quotes."""
    running_window = _line_order_window().rowsBetween(Window.unboundedPreceding, 0)
    toggle_count = F.count_if(F.expr("opens AND NOT stays_open")).over(running_window)
    parity_offset = F.last(
        F.expr("if(opens = stays_open, int(opens) + flips, NULL)"), ignorenulls=True
    ).over(running_window)
    return lines_df.withColumn("flips", toggle_count).withColumn(
        "closed", (F.zeroifnull(parity_offset) + F.col("flips")) % 2 == 0
    )


def _merge_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate consecutive lines connected by quoted line breaks into a single row."""
    preceding_window = _line_order_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        _with_quote_state(lines_df)
        .withColumn("record_no", F.count_if("closed").over(preceding_window))
        .groupBy(
            "split_no",
            "record_no",
            "file_no",
            "header_line",
            "file_name",
            "modified_at",
        )
        .agg(
            F.min("line").alias("line"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line", "text")))["text"], "\n"
            ).alias("text"),
        )
        .drop("record_no")
    )


def _split_into_records(lines_df: DataFrame) -> DataFrame:
    leading_empty_count = F.length("text") - F.length(F.ltrim("text", F.lit("\r")))
    exploded_df = lines_df.select(
        "file_name",
        "modified_at",
        "file_no",
        "line",
        F.when(F.col("line") == F.col("header_line"), leading_empty_count).alias(
            "header_piece"
        ),
        F.posexplode_outer(split_records(F.col("text"))).alias("piece", "record"),
    )
    return exploded_df.selectExpr(
        "file_name",
        "modified_at",
        "struct(file_no, line, piece) AS position",
        "piece <=> header_piece AS is_header",
        "record",
    )
