"""Small-file I/O on any Spark-supported file system, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names of a directory's non-hidden entries in descending order, or nothing if it does not exist.

    Names are fetched lazily from the JVM, so reading only the newest entry of a large directory is cheap.
    """
    pattern, filesystem = resolve_hadoop_path(spark, f"{directory}/[^._]*")
    for status in reversed(filesystem.globStatus(pattern) or []):
        yield status.getPath().getName()


def exists(spark: SparkSession, location: str) -> bool:
    path, filesystem = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file, failing if it already exists."""
    path, filesystem = resolve_hadoop_path(spark, file_path)
    filesystem.create(path, False).close()


def write_bytes(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a file atomically, failing if it already exists."""
    path, filesystem = resolve_hadoop_path(spark, file_path)
    temp_path, _ = resolve_hadoop_path(
        spark, f"{path.getParent().toString()}/_{uuid.uuid4().hex}"
    )
    if filesystem.exists(path):
        raise FileExistsError(file_path)
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not filesystem.rename(temp_path, path):
        raise OSError(f"Could not create {file_path}.")


def read_bytes(spark: SparkSession, file_path: str) -> bytes:
    path, filesystem = resolve_hadoop_path(spark, file_path)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, so that it resolves the same way on every node."""
    path, filesystem = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
