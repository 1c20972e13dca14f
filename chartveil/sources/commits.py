"""Atomic commits on a plain file system.

Each write goes to a new numbered subfolder and becomes visible only once Spark writes its ``_SUCCESS``
marker. Readers therefore never see a partial write, and output from interrupted jobs is ignored.
Nothing is overwritten or deleted. Each folder supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession

from chartveil.sources import files

# Commit kinds: a full snapshot, appended rows, changed rows, or the compacted changes of several merges.
OVERWRITE = "whole"
APPEND = "added"
MERGE = "merged"
COMPACTION = "folded"

_COMMIT_NAME_PATTERN = re.compile(
    rf"(\d+)-[0-9a-f]+-({OVERWRITE}|{APPEND}|{MERGE}|{COMPACTION})(?:\.(\d+))?(?:-(\w+))?",
    re.ASCII,
)


class Commit(NamedTuple):
    """A completed write. It supersedes any earlier commits numbered ``first`` or higher."""

    number: int
    kind: str
    label: str | None
    path: str
    first: int


def list_completed_commits(
    spark: SparkSession, folder: str, after: int = 0
) -> list[Commit]:
    """List completed commits in ``folder`` numbered above ``after``, oldest first, without scanning the others."""
    digits = f"{after:08d}"
    prefix_globs = ",".join(
        f"{digits[:index]}[{int(digit) + 1}-9]"
        for index, digit in enumerate(digits)
        if digit != "9"
    )
    names = (
        marker.split("/")[-2]
        for marker in files.glob(spark, f"{folder}/{{{prefix_globs}}}*/_SUCCESS")
    )
    commits = []
    for match in filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, names)):
        number, kind, first, label = match.groups()
        first = 0 if kind == OVERWRITE else int(first or number)
        commits.append(Commit(int(number), kind, label, f"{folder}/{match[0]}", first))
    return commits


def get_active_commits(history: Sequence[Commit]) -> list[Commit]:
    """Return the commits in ``history`` that have not been superseded, oldest first."""
    active_commits: list[Commit] = []
    for commit in history:
        while active_commits and active_commits[-1].number >= commit.first:
            active_commits.pop()
        active_commits.append(commit)
    return active_commits


def get_commits_before_merge(commits: list[Commit]) -> list[Commit]:
    return list(takewhile(lambda commit: commit.kind in (OVERWRITE, APPEND), commits))


def latest(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest commit, which holds the full dataset if the folder is only ever overwritten."""
    commits = list_completed_commits(spark, folder)
    if not commits:
        raise FileNotFoundError(f"nothing has been written to {folder}")
    return commits[-1].path


def resolve_latest_path(spark: SparkSession, path: str) -> str:
    """Resolve a folder of commits to its latest commit. Return any other file, folder or glob path unchanged."""
    is_literal_path = not re.search(r"[*?\[{]", path)
    return (
        latest(spark, path)
        if is_literal_path and list_completed_commits(spark, path)
        else path
    )


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List superseded commits and abandoned writes, which a retention job can delete once no reader needs them.

    The last labelled commit is always excluded, since an interrupted job may still retry that write.
    """
    history = list_completed_commits(spark, folder)
    active_commits = get_active_commits(history)
    last_labelled = [commit for commit in history if commit.label][-1:]
    latest_number = active_commits[-1].number if active_commits else 0
    matches = (
        _COMMIT_NAME_PATTERN.fullmatch(path.split("/")[-1])
        for path in files.glob(spark, f"{folder}/*")
    )
    candidate_paths = {
        f"{folder}/{match[0]}"
        for match in matches
        if match and int(match[1]) <= latest_number
    }
    return sorted(
        candidate_paths - {commit.path for commit in (*active_commits, *last_labelled)}
    )


def write_commit(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    kind: str = OVERWRITE,
    label: str | None = None,
    *,
    first: int | None = None,
    history: Sequence[Commit] | None = None,
) -> str:
    """Run ``writer`` as the next commit of ``folder`` and return the commit's path.

    ``label`` is an idempotency key for a unit of work, such as a micro-batch. The write is skipped if the label
    has already been committed, so retries are safe. Pass ``history`` to avoid listing the folder.
    """
    existing_commits = (
        list_completed_commits(spark, folder) if history is None else history
    )
    for commit in existing_commits:
        if label is not None and commit.label == label:
            return commit.path
    number = existing_commits[-1].number + 1 if existing_commits else 1
    kind_segment = kind if first is None else f"{kind}.{first}"
    name = "-".join(
        filter(None, (f"{number:08d}", uuid4().hex[:8], kind_segment, label))
    )
    if not _COMMIT_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a label holds only ASCII letters, digits and underscores: {label!r}"
        )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
        f"{folder}/{name}"
    )
    return f"{folder}/{name}"
