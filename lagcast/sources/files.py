"""Hadoop FileSystem helpers for the readers and the table store. They work on any storage that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of ``location``, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file rather than a directory or a glob pattern."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and directories that match the glob ``pattern``."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob ``pattern``."""
    fs, path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and any missing parent directories. Fails if the file already exists."""
    fs, path = _get_fs_and_path(spark, location)
    fs.create(path, False).close()
