"""Directory operations on any Hadoop-compatible file system: HDFS, an object store or a local disk.

This is the only module that deletes files, and only in directories that `allocate_dir_path` allocated in this process.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_owned_dirs: defaultdict[str, set[str]] = defaultdict(set)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_subdirs(spark: SparkSession, path: str, depth: int = 1) -> list[str]:
    """List the directories exactly `depth` levels below `path`."""
    if depth == 0:
        return [path]
    fs, hadoop_path = _resolve_path(spark, path)
    children = sorted(
        status.getPath().toString()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return [
        subdir for child in children for subdir in list_subdirs(spark, child, depth - 1)
    ]


def allocate_dir_path(parent: str, label: str) -> str:
    """Return a unique path `<parent>/<label>-<random>`, registered as owned so this process can delete it."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    _owned_dirs[parent].add(path)
    return path


def get_dir_label(path: str) -> str:
    """Extract the label from a path returned by `allocate_dir_path`."""
    return path.rpartition("/")[2].rpartition("-")[0]


def create_dir(spark: SparkSession, path: str) -> None:
    """Create an empty directory and any missing parents."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a directory if this process owns it."""
    owned_paths = _owned_dirs[path.rpartition("/")[0]]
    if path in owned_paths:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)
        owned_paths.discard(path)


def delete_owned_dirs(
    spark: SparkSession, parent: str, keep: Collection[str] = ()
) -> None:
    """Delete the directories in `parent` that this process owns, except those in `keep`."""
    for path in _owned_dirs[parent] - set(keep):
        discard(spark, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not exist."""
    fs, hadoop_path = _resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _resolve_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a sibling staging directory that replaces `path` if the block succeeds.

    Existing data is kept as a timestamped backup. Staging and backup names start with `_`, so Spark readers skip them.
    """
    parent, _, name = qualify_path(spark, path).rpartition("/")
    staging_dir = allocate_dir_path(parent, f"_{name}.pending")
    try:
        yield staging_dir
        if exists(spark, path):
            rename(
                spark,
                path,
                f"{parent}/_{name}.until-{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}",
            )
        rename(spark, staging_dir, path)
    finally:
        discard(spark, staging_dir)


def list_backups(spark: SparkSession, parent: str) -> list[str]:
    """List the directories `replacing` left in `parent`: backups and the staging output of killed processes."""
    return [
        path
        for path in list_subdirs(spark, parent)
        if re.search(r"/_[^/]+\.(until|pending)-[^/]+$", path)
    ]
