"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import contextlib
import re

from pyspark.sql import SparkSession

_MARKER_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file with this name, even when given its path explicitly."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def is_marker(name: str) -> bool:
    """Return whether this is the name of a marker or metadata entry that Spark writes alongside its data."""
    return bool(_MARKER_PATTERN.fullmatch(name))


def as_pattern(path: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def entries(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the path is not an existing directory."""
        statuses = self._fs.listStatus(self._path) if self.is_folder() else []
        return sorted(status.getPath().getName() for status in statuses)

    def hidden_entries(self) -> list[str]:
        """Recursively list the entry names that Spark's readers skip, excluding Spark's own marker files."""
        names, pattern = [], as_pattern(self._path.toString())
        while len(self._matches(f"{pattern}/*")):
            names += [
                status.getPath().getName()
                for status in self._matches(f"{pattern}/[_.]*")
            ]
            pattern += "/*"
        return sorted(name for name in names if is_hidden(name) and not is_marker(name))

    def _matches(self, pattern: str):
        return self._fs.globStatus(Location(self._spark, pattern)._path) or []

    def touch(self) -> None:
        """Create an empty file; fail if it already exists."""
        self._fs.create(self._path, False).close()

    def write(self, content: bytes) -> None:
        """Write ``content`` to a new small file; fail if it already exists."""
        with contextlib.closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the file or directory. Use only on paths generated and written by the current run."""
        self._fs.delete(self._path, True)

    def move_onto(self, target: Location) -> None:
        """Rename this file to ``target``, overwriting any existing file."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._path, target._path, options)
