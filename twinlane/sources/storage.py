"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Skip the _SUCCESS marker for outputs whose completion is tracked elsewhere. This saves two files per write.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match ``pattern``."""
    fs, hadoop_path = _locate(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not paths:
        return []
    # Concatenate in the JVM, since fetching thousands of paths one by one over Py4J would take seconds.
    return sorted(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time_ms(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


class ManagedDirectory:
    """A randomly named directory under ``parent``. The library never deletes anything but these directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def create_until_exit(self) -> str:
        """Create the directory, register it for deletion on application exit, and return its path."""
        make_dirs(self._spark, self._path)
        fs, hadoop_path = _locate(self._spark, self._path)
        fs.deleteOnExit(hadoop_path)
        return self._path

    def remove(self) -> None:
        fs, hadoop_path = _locate(self._spark, self._path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a randomly named directory under ``parent``. Only the new directory is deleted on application exit."""
    return ManagedDirectory(spark, parent, prefix).create_until_exit()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Like ``create_temp_dir``, but delete the directory when the context exits."""
    temp_dir = ManagedDirectory(spark, parent, prefix)
    try:
        yield temp_dir.create_until_exit()
    finally:
        temp_dir.remove()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_text_file``, or return ``None`` if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    write_file(spark, path, text.encode())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)
