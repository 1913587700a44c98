"""Directory and small text file utilities for any file system accessible to Spark."""

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so other sessions resolve it to the same location."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def next_numbered_path(spark: SparkSession, folder: str, prefix: str) -> str:
    """Return the path after the highest-numbered one in ``folder``, from ``PREFIX-000001`` on."""
    matches = (
        re.fullmatch(rf"{prefix}-(\d+)", name) for name in names_in(spark, folder)
    )
    next_number = max((int(match[1]) for match in matches if match), default=0) + 1
    return f"{folder}/{prefix}-{next_number:06d}"


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within a file system. Fail if the destination exists."""
    (fs, source), (_, target) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target):
        raise FileExistsError(new_path)
    if not fs.rename(source, target):
        raise OSError(f"Couldn't rename {path} to {new_path}")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new text file. Fail if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
