"""Hadoop FileSystem helpers for small files such as reports and markers."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_discardable_folders: set[str] = set()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def get_file_size(spark: SparkSession, location: str) -> int | None:
    """Return the file size in bytes, or None if `location` is not a file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getFileStatus(path).getLen() if fs.isFile(path) else None


def get_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of `location`, without scheme or host."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().getPath()


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, including scheme and host."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def read_json(spark: SparkSession, location: str) -> dict[str, Any] | None:
    """Read the JSON document at `location`, or return None if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(
    spark: SparkSession,
    location: str,
    document: dict[str, Any],
    *,
    replace: bool = True,
) -> None:
    """Write a JSON document via a temporary file so that readers never see a partial write."""
    folder, separator, name = location.rpartition("/")
    temp_location = f"{folder}{separator}.{name}.{uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write((json.dumps(document, indent=2) + "\n").encode())
    finally:
        stream.close()
    publish_file(spark, temp_location, location, replace=replace)


def publish_file(
    spark: SparkSession, draft: str, location: str, *, replace: bool = True
) -> None:
    """Rename the staged file `draft` to `location`, which may exist only if `replace` is set."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target = _resolve_hadoop_path(spark, location)
    target_exists = fs.exists(target)
    if target_exists and replace:
        overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(hadoop.Path(draft), target, overwrite)
    elif target_exists or not fs.rename(hadoop.Path(draft), target):
        raise FileExistsError(f"{location} already exists or cannot be created")


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in name order, or None if nothing matches."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def generate_folder_path(parent: str, prefix: str) -> str:
    """Generate a unique folder path under `parent` and register it as deletable by this run."""
    folder = f"{parent}/{prefix}-{uuid4().hex}"
    _discardable_folders.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete `folder` only if its path came from `generate_folder_path` in this run."""
    if folder in _discardable_folders:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)
        _discardable_folders.remove(folder)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging folder under `parent` and delete it on exit."""
    folder = generate_folder_path(parent, "_staging")
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        discard(spark, folder)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
