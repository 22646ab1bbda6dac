"""Utilities for the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import fnmatch
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kinfold.errors import InvalidCall


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without `..` or repeated slashes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names Spark would read, skipping hidden files but keeping all partitions."""
    return [
        name
        for name in list_names(spark, folder)
        if "=" in name or not name.startswith(("_", "."))
    ]


def find_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the folder paths under `folder` that match a glob such as `*/year=*`, level by level."""
    paths = [folder]
    for segment in pattern.split("/"):
        paths = [
            f"{path}/{name}"
            for path in paths
            for name in fnmatch.filter(list_data(spark, path), segment)
        ]
    return paths


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without copying the file list out of the JVM."""
    return len(df._jdf.inputFiles())


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate. Useful for comparing costs, but not a bound."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def ensure_no_path_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise `InvalidCall` if the output path equals, contains or is nested under an input path."""
    target = qualify_path(spark, output).rstrip("/") + "/"
    for path in inputs:
        source = qualify_path(spark, path).rstrip("/") + "/"
        if source.startswith(target) or target.startswith(source):
            raise InvalidCall(f"output {output} overlaps input {path}")


class ManagedFolder:
    """A new, uniquely named folder. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = prefix + uuid4().hex
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_data(self) -> None:
        """Delete the folder's data files and partitions, keeping its hidden files."""
        for name in list_data(self._spark, self.path):
            fs, hadoop_path = _resolve(self._spark, f"{self.path}/{name}")
            fs.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        """Move an entry within this folder. Both paths are relative to the folder."""
        rename(self._spark, f"{self.path}/{source}", f"{self.path}/{target}")

    def hand_over(self, subfolder: str, target: ManagedFolder) -> None:
        """Move a subfolder to the path of `target`, which must not exist yet."""
        rename(self._spark, f"{self.path}/{subfolder}", target.path)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
