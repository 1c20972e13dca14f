"""Hadoop FileSystem helpers that work with any storage configured on the cluster."""

from __future__ import annotations

import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

OWNER_ONLY_PERMISSIONS = 0o700


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so that it resolves the same way in every session."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def make_private_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder with owner-only permissions. An existing folder keeps its permissions."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        fs.mkdirs(path)
        set_permissions(spark, folder, OWNER_ONLY_PERMISSIONS)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, path = resolve_hadoop_path(spark, source)
    if not fs.rename(path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def set_permissions(
    spark: SparkSession, location: str, bits: int, group: str | None = None
) -> None:
    fs, path = resolve_hadoop_path(spark, location)
    if group is not None:
        fs.setOwner(path, None, group)
    fs.setPermission(
        path, spark._jvm.org.apache.hadoop.fs.permission.FsPermission(f"{bits:03o}")
    )


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
