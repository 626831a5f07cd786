"""File operations that the DataFrame API doesn't provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can read and write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    # Join the paths in the JVM: one Py4J call each would take seconds for thousands of partitions.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    joined_paths = path_seq.mkString("/\n")
    return sorted(
        child.rpartition("/")[2] for child in joined_paths.split("/\n") if child
    )


def file_size(spark: SparkSession, location: str) -> int | None:
    """Return a file's size in bytes, or None if the location is a directory or a glob."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getFileStatus(path).getLen() if fs.isFile(path) else None


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, including scheme and authority."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move files from `source` into `target` without overwriting existing files."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.isDirectory(target_path):
        for name in list_directory(spark, source):
            move_files(spark, f"{source}/{name}", f"{target}/{name}")
    elif not fs.exists(target_path) and not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_marker(spark: SparkSession, file_path: str) -> str:
    return read_file(spark, file_path).decode()


def read_file(spark: SparkSession, file_path: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _get_fs_and_path(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_marker(spark: SparkSession, file_path: str, text: str = "") -> None:
    write_file(spark, file_path, text.encode())


def write_file(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, path = _get_fs_and_path(spark, file_path)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not create {file_path}")


class TempDirectory:
    """A uniquely named temporary directory under `parent`. This package deletes no other paths."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, path = _get_fs_and_path(self._spark, self.path)
        fs.delete(path, True)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
