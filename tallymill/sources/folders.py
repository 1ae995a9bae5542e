"""Helpers for publishing output directories atomically on any file system that Spark supports.

These helpers never overwrite or delete existing data. They assume one writer at a time per output.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

VERSION_PREFIX = "version-"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def to_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to an absolute, percent-encoded URI using the session's configuration."""
    return locate(spark, path)[1].toUri().toASCIIString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a URI that tasks can open with PyArrow, which uses ``s3://`` instead of ``s3a://``."""
    return to_uri(spark, path).replace("s3a://", "s3://", 1)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_suffixes(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """List the suffixes of entry names starting with ``prefix``; empty for a missing directory."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def find_visible_file(spark: SparkSession, path: str, pattern: str) -> str | None:
    """Return any non-hidden file at or under ``path`` whose name matches a glob pattern.

    Hadoop does the matching one directory level at a time, so listings are not sent to Python.
    """
    fs, glob_path = locate(spark, path)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    while fs.globStatus(glob_path):
        for status in fs.globStatus(glob_path, glob_filter) or ():
            if status.isFile():
                return status.getPath().toString()
        glob_path = glob_path.suffix("/[!_.]*")
    return None


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata text file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds.

    Raises ``FileExistsError`` before any work is done if ``path`` exists. A run that fails or is
    killed leaves nothing at ``path``, so it is safe to retry.
    """
    fs, target_path = locate(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(f"the output path already exists: {path}")
    _, staging_dir = locate(
        spark, f"{target_path.getParent().toString()}/.staging-{uuid.uuid4().hex}"
    )
    staging_path = staging_dir.suffix("/draft")
    try:
        yield staging_path.toString()
        if fs.exists(target_path):
            raise FileExistsError(
                f"another job wrote to the output path meanwhile: {path}"
            )
        if not fs.rename(staging_path, target_path):
            raise OSError(f"could not publish {path}")
    finally:
        fs.delete(staging_dir, True)


def new_version(spark: SparkSession, directory: str) -> AbstractContextManager[str]:
    """Publish the next numbered version in a directory, for outputs that reruns supersede."""
    return publishing(
        spark, _version_path(directory, _latest_version_number(spark, directory) + 1)
    )


def latest_version(spark: SparkSession, directory: str) -> str | None:
    """Return the path of the latest published version in a directory, if any."""
    version_number = _latest_version_number(spark, directory)
    return _version_path(directory, version_number) if version_number else None


def _latest_version_number(spark: SparkSession, directory: str) -> int:
    return max(map(int, list_suffixes(spark, directory, VERSION_PREFIX)), default=0)


def _version_path(directory: str, version_number: int) -> str:
    return f"{directory}/{VERSION_PREFIX}{version_number:06d}"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
