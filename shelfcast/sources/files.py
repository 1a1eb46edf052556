"""Helpers for small metadata files on any file system accessible to the Spark session."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = join(parent, f"{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a uniquely named folder that is deleted when the context exits."""
    folder = make_temporary_folder(spark, parent, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a UTF-8 JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value as UTF-8 JSON, overwriting any existing file."""
    content = json.dumps(value, ensure_ascii=False, indent=1).encode()
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file atomically by renaming a temporary file. The target must not already exist."""
    folder, _, name = path.rpartition("/")
    temp_path = join(folder, f".{name}.{uuid.uuid4().hex}")
    write_json(spark, temp_path, value)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        error_type = FileExistsError if fs.exists(hadoop_path) else OSError
        raise error_type(f"{path} could not be created")


def read_or_create_json(spark: SparkSession, path: str, value: Any) -> Any:
    """Read a JSON file, first creating it with `value` if it does not exist."""
    if not exists(spark, path):
        with suppress(FileExistsError):
            publish_json(spark, path, value)
    return read_json(spark, path)


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the highest version among a folder's `version_path` files, or 0 if there are none.

    Versions are numbered from 1 without gaps, so an exponential search needs few probes even for a long history.
    """
    low, high = 0, 1
    while exists(spark, version_path(folder, high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if exists(spark, version_path(folder, mid)):
            low = mid
        else:
            high = mid
    return low


def version_path(folder: str, version: int) -> str:
    """Return the path of the metadata file for a version."""
    return join(folder, f"{version:010d}.json")
