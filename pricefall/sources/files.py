"""File utilities for any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the contents of ``source`` into ``target`` by renaming. If interrupted, a retry moves the remaining files."""
    fs, target_path = get_filesystem_and_path(spark, target)
    if names := list_names(spark, source):
        fs.mkdirs(target_path)
    for name in names:
        if not fs.rename(
            get_filesystem_and_path(spark, f"{source}/{name}")[1],
            get_filesystem_and_path(spark, f"{target}/{name}")[1],
        ):
            raise OSError(f"Could not move {source}/{name} to {target}.")


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a single-line marker file, for example to record that a step has completed."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the line written by :func:`write_note`, or ``None`` if the file is missing or truncated."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else None


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a path's file count, size and modification time, used to detect rewrites."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{summary.getFileCount()}:{summary.getLength()}:{fs.getFileStatus(hadoop_path).getModificationTime()}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path so that equivalent paths compare equal."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
