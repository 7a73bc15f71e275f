"""File system helpers that work on any Hadoop-compatible file system configured for Spark."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for readers unaware of Spark's default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths in one Py4J call; a round trip per path costs more than the listing itself.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def iter_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield a folder's entry names in no particular order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        yield entries.next().getPath().getName()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a UTF-8 file, without the line terminator."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        reader = _get_jvm_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
        return _get_jvm_class(spark, "java.io.BufferedReader")(reader).readLine()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a small, single-line JSON file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(json.dumps(value).encode()))
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_first_line(spark, path))


class TemporaryFolder:
    """A uniquely named folder, deleted on context exit or at application shutdown at the latest."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
