"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def require_paths(spark: SparkSession, pattern: str, what: str) -> list[str]:
    """Return the result of `glob_paths`, raising FileNotFoundError if nothing matches."""
    paths = glob_paths(spark, pattern)
    if not paths:
        raise FileNotFoundError(f"no {what} at {pattern}")
    return paths


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory under `parent`. Only that directory is deleted when the application exits."""
    path = f"{parent}/plaudit-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def move_into_place(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staging directory `draft` to its final `path`, which must not already exist."""
    file_system, target = _resolve(spark, path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _resolve(spark, draft)[1], target
    ):
        raise OSError(f"could not move {draft} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if the path exists."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
