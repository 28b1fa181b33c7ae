"""Hadoop FileSystem helpers for file operations that the DataFrame API lacks."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

_BACKUP_SUFFIX = ".spare"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def absolute_location(spark: SparkSession, location: str) -> str:
    """Qualify a path as a DataFrame reader would; the catalog resolves relative paths differently."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def existing_location(spark: SparkSession, location: str) -> str:
    """Return the absolute path, raising if it is missing; a catalog table would read it as empty."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        raise FileNotFoundError(location)
    return absolute_location(spark, location)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        file_system.mkdirs(path)


def is_empty_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return len(file_system.listStatus(path)) == 0


def read_marker_file(spark: SparkSession, location: str) -> str:
    """Read a marker file or its backup, returning an empty string if no complete copy exists."""
    for copy_location in (location, f"{location}{_BACKUP_SUFFIX}"):
        file_system, path = _resolve_hadoop_path(spark, copy_location)
        if file_system.exists(path):
            with closing(file_system.open(path)) as stream:
                text = bytes(stream.readAllBytes()).decode()
            if text.endswith("\n"):
                return text[:-1]
    return ""


def write_marker_file(spark: SparkSession, location: str, line: str) -> None:
    """Write a line to the backup and then the marker file, so a crash leaves one intact copy."""
    for copy_location in (f"{location}{_BACKUP_SUFFIX}", location):
        file_system, path = _resolve_hadoop_path(spark, copy_location)
        with closing(file_system.create(path, True)) as stream:
            stream.write(bytearray(f"{line}\n".encode()))


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. This library deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"cartera_{uuid4().hex}"
        self.location = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        self._file_system.mkdirs(self._path)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
