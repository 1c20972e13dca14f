"""Find, score and mask protected health information with Spark."""

from __future__ import annotations

import csv
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from inspect import signature
from itertools import groupby
from operator import attrgetter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chartveil.functions.tokens import salted, token_sha256
from chartveil.jobs.access import grant_analyst_access
from chartveil.jobs.deidentify import ScannedCsv, findings_table, write_reports
from chartveil.jobs.exporting import export_synthetic_register
from chartveil.jobs.loading import ingest_new_files, summarize_load
from chartveil.jobs.publishing import register_published_tables, load_and_publish
from chartveil.jobs.uploads import UploadArchive
from chartveil.operators.policies import PolicyEntry, apply_policy
from chartveil.operators.reports import report_text
from chartveil.plans.catalog import discover_queries
from chartveil.rules import AUDIT, DEFAULT_RULES, FULL, GENERALIZE, MODES, RuleSet
from chartveil.schemas import RAW_TABLES
from chartveil.session import build_session
from chartveil.sources.commits import write_commit
from chartveil.sources.csv import read_csv, write_csv
from chartveil.sources.inbox import read_upload_files
from chartveil.sources.store import save_table
from chartveil.sources.zones import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(SparkSession.getActiveSession() or build_session(args.master), args)


def _run_deidentify(spark: SparkSession, args: Namespace) -> None:
    """Detect and mask the identifying columns of a CSV file, and print the report."""
    findings = (
        findings_table(spark, args.findings_from).read() if args.findings_from else None
    )
    scanned_csv = ScannedCsv(
        spark, args.input, row_key=args.row_key, rules=_rules(args), findings=findings
    )
    result = scanned_csv.release(args.output, args.mode)
    _print_report(result.report, args.output)
    if args.preview:
        _print_preview(scanned_csv, [] if args.mode == AUDIT else [args.mode])
    print(f"\nThe copy is in {result.data_path}")


def _run_review(spark: SparkSession, args: Namespace) -> None:
    """Print a CSV file's sharing verdict and preview its first five rows in each mode, without writing a copy."""
    scanned_csv = ScannedCsv(
        spark, args.input, row_key=args.row_key, rules=_rules(args)
    )
    _print_report(scanned_csv.review(args.output), args.output)
    _print_preview(scanned_csv, [GENERALIZE, FULL])


def _print_report(report: DataFrame, output_dir: str) -> None:
    text_df = report.select(report_text())
    write_commit(
        report.sparkSession, text_df.write.format("text"), f"{output_dir}/report_text"
    )
    print(text_df.first()[0])


def _print_preview(scanned_csv: ScannedCsv, modes: Sequence[str]) -> None:
    cells = scanned_csv.preview().orderBy("row_key", "column_no").collect()
    rows = [list(row) for _, row in groupby(cells, attrgetter("row_key"))]
    for title, column in [
        ("Before masking", "value_before"),
        *((f"In {mode} mode", f"value_{mode}") for mode in modes),
    ]:
        print(f"\n{title}:")
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerows([cell.column_name for cell in row] for row in rows[:1])
        writer.writerows([cell[column] for cell in row] for row in rows)


def _run_mask_uploads(spark: SparkSession, args: Namespace) -> None:
    """Mask a folder of CSV files with different schemas into an archive, skipping files already masked in this mode."""
    uploads = read_upload_files(spark, args.input, args.mode)
    archive = UploadArchive(spark, args.archive)
    archive.scan(uploads, _rules(args))
    archive.mask(uploads, args.waves)
    reports = write_reports(archive.reports(), f"{args.archive}/reports")
    reports.select("upload_id", "summary.*", "scores.grade_before").show(truncate=False)


def _run_export_upload(spark: SparkSession, args: Namespace) -> None:
    """Write one masked upload from an archive as CSV."""
    print(
        write_csv(UploadArchive(spark, args.archive).fetch(args.upload_id), args.output)
    )


def _run_apply_policy(spark: SparkSession, args: Namespace) -> None:
    """Mask a CSV file using a user-defined policy."""
    policy = [
        PolicyEntry(**entry) for entry in json.loads(args.policy.read_text("utf-8"))
    ]
    tokenizer = (
        salted(args.salt_file.read_text("utf-8").strip())
        if args.salt_file
        else token_sha256
    )
    df = read_csv(spark, args.input, missing_markers=())
    print(write_csv(apply_policy(df, policy, tokenizer), args.output))


def _run_generate(spark: SparkSession, args: Namespace) -> None:
    """Write synthetic patients, admissions and policies as three related CSV exports."""
    print(
        *export_synthetic_register(
            spark, args.output, args.count, args.seed, args.as_of
        ).values(),
        sep="\n",
    )


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into the raw zone, then publish and export the masked tables."""
    paths = {
        table: getattr(args, table.name)
        for table in RAW_TABLES
        if getattr(args, table.name)
    }
    if not paths:
        raise SystemExit("give the files of at least one table")
    warehouse = Warehouse(spark, args.warehouse)
    grant_analyst_access(warehouse, args.analyst_group)
    lines = ingest_new_files(warehouse, paths)
    export_paths = load_and_publish(
        warehouse, lines, args.export or f"{warehouse.root}/exports"
    )
    summarize_load(warehouse).orderBy("target_table", "outcome").show(
        100, truncate=False
    )
    print(*export_paths.values(), sep="\n")


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Query the masked tables of a warehouse, such as analytics.patients."""
    register_published_tables(Warehouse(spark, args.warehouse))
    spark.sql(args.statement).show(truncate=False)


def _run_named_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of Parquet tables."""
    query = discover_queries()[args.query]
    options = (
        {"output_dir": args.output}
        if "output_dir" in signature(query).parameters
        else {}
    )
    result = query(spark, args.data_dir, **options)
    (save_table(result, f"{args.output}/result") if args.output else result).show()


def _rules(args: Namespace) -> RuleSet:
    rules = (
        DEFAULT_RULES.edited(**json.loads(args.rules.read_text("utf-8")))
        if args.rules
        else DEFAULT_RULES
    )
    return replace(rules, sample_size=args.sample_size or None)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="chartveil", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    subparsers = parser.add_subparsers(required=True)

    scan_options = ArgumentParser(add_help=False)
    scan_options.add_argument("input", help="a CSV file, a folder or a glob")
    scan_options.add_argument(
        "--rules",
        type=Path,
        help="JSON with drop_keywords, add_keywords and add_patterns",
    )
    scan_options.add_argument(
        "--sample-size",
        type=int,
        default=DEFAULT_RULES.sample_size,
        help="0 tests every value",
    )

    mask_options = ArgumentParser(add_help=False)
    mask_options.add_argument("--mode", choices=MODES, default=FULL)

    single_table_options = ArgumentParser(add_help=False)
    single_table_options.add_argument("output")
    single_table_options.add_argument(
        "--row-key", help="an integer column that gives the row order; it is not masked"
    )

    def add_command(
        name: str,
        command: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("review", _run_review, scan_options, single_table_options)

    deidentify = add_command(
        "deidentify", _run_deidentify, scan_options, single_table_options, mask_options
    )
    deidentify.add_argument(
        "--findings-from",
        metavar="OUTPUT",
        help="mask by the findings of an earlier run",
    )
    deidentify.add_argument(
        "--preview",
        action="store_true",
        help="also print five rows before and after masking",
    )

    mask_uploads = add_command(
        "mask-uploads", _run_mask_uploads, scan_options, mask_options
    )
    mask_uploads.add_argument("archive")
    mask_uploads.add_argument(
        "--waves", type=int, default=1, help="a stop loses at most one wave of work"
    )

    export_upload = add_command("export-upload", _run_export_upload)
    export_upload.add_argument("archive")
    export_upload.add_argument("upload_id", type=int)
    export_upload.add_argument("output")

    policy = add_command("apply-policy", _run_apply_policy)
    policy.add_argument("input")
    policy.add_argument(
        "policy",
        type=Path,
        help="a JSON list of entries with source, mask, output and options",
    )
    policy.add_argument("output")
    policy.add_argument(
        "--salt-file", type=Path, help="a file with a secret salt for the tokens"
    )

    generate = add_command("generate", _run_generate)
    generate.add_argument("output")
    generate.add_argument("--count", type=int, default=50)
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the last day that occurs; today by default",
    )

    load = add_command("load", _run_load)
    load.add_argument("warehouse")
    for table in RAW_TABLES:
        load.add_argument(f"--{table.name.replace('_', '-')}", metavar="PATH")
    load.add_argument("--export", metavar="FOLDER")
    load.add_argument(
        "--analyst-group", help="the file-system group that may read the analytics zone"
    )

    sql = add_command("sql", _run_sql)
    sql.add_argument("warehouse")
    sql.add_argument("statement")

    run = add_command("run", _run_named_query)
    run.add_argument("data_dir")
    run.add_argument(
        "query",
        nargs="?",
        default="deidentify_patients",
        choices=sorted(discover_queries()),
        metavar="query",
    )
    run.add_argument("--output", metavar="FOLDER")
    return parser
