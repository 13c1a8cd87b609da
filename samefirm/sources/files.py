"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not expose."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of all files at or under a path or glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, location)
    statuses = file_system.globStatus(path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


class TemporaryFolder:
    """A newly created folder that is deleted when Spark's JVM exits."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._file_system, self._path = _resolve_hadoop_path(spark, location)
        if self._file_system.exists(self._path):
            raise FileExistsError(location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
