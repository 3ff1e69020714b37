"""Folder utilities for any Hadoop-compatible file system available to Spark."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entry names in sorted order, excluding those Spark treats as hidden.

    Returns an empty list if the folder does not exist.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


class TemporaryFolder:
    """A newly created folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, name: str) -> None:
        self.path = f"{parent}/{name}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class FolderSnapshot:
    """A snapshot of subfolder file listings, used to detect which subfolders are unchanged."""

    def __init__(self, spark: SparkSession, parent: str, names: Iterable[str]) -> None:
        self._file_system, hadoop_path = _get_filesystem_and_path(spark, parent)
        self._same_files = _java_class(spark, "java.util.Objects").deepEquals
        self._folders = {name: hadoop_path.suffix(f"/{name}") for name in names}
        self._before = {name: self._list(name) for name in self._folders}

    def unchanged(self) -> list[str]:
        """Return the names of subfolders whose file listings still match the snapshot."""
        snapshot = self._before.items()
        return [
            name
            for name, files in snapshot
            if self._same_files(files, self._list(name))
        ]

    def _list(self, name: str):
        return self._file_system.listStatus(self._folders[name])
