"""File operations not covered by the DataFrame API, using Spark's configured Hadoop file system."""

from __future__ import annotations

from bisect import bisect_left
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_RECORD_FILE_NAME = "record.json"


def count_records(spark: SparkSession, folder: str) -> int:
    """Count the records in a folder. Record numbers are contiguous, so no listing is needed."""
    file_system, path = _resolve_hadoop_path(spark, folder)

    def is_missing(number: int) -> bool:
        return not file_system.exists(path.suffix(f"/{number}/{_RECORD_FILE_NAME}"))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)


def read_record(spark: SparkSession, folder: str, number: int) -> str:
    """Read the text that :func:`publish_record` stored under the given record number."""
    file_system, path = _resolve_hadoop_path(
        spark, f"{folder}/{number}/{_RECORD_FILE_NAME}"
    )
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_record(spark: SparkSession, folder: str, number: int, text: str) -> bool:
    """Atomically write a small text record. Return False if its number already holds other text.

    The text is written to a staging folder, which is then renamed. A folder rename never overwrites
    a file in an existing folder, so reading the record back shows which concurrent writer won.
    """
    file_system, path = _resolve_hadoop_path(
        spark, f"{folder}/draft-{uuid4().hex}/{_RECORD_FILE_NAME}"
    )
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    file_system.rename(
        path.getParent(), _resolve_hadoop_path(spark, f"{folder}/{number}")[1]
    )
    return read_record(spark, folder, number) == text


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )
    return ["/".join(name.split("/")[-pattern.count("/") - 1 :]) for name in matches]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any session."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from ``DataFrame.inputFiles``."""
    file_system, path = _resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


class ManagedFolder:
    """A uniquely named folder under ``parent``. This library never deletes any other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self._spark = spark
        self.name = prefix + uuid4().hex
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def new_path(self) -> str:
        """Return a unique path inside the folder."""
        return f"{self.path}/{uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the folder and everything this run wrote to it."""
        file_system, path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
