"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so it matches only that file."""
    return without_wildcards(unquote(uri))


def without_wildcards(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input files of `df` in a `uri` column, without transferring the list out of the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toList()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


class FileSystem:
    """Wrapper around the Hadoop file system for `root`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._hadoop = self._path(root).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        return self._hadoop.isDirectory(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.is_folder(directory):
            return []
        return self._last_parts(self._hadoop.listStatus(self._path(directory)), 1)

    def matches(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under `directory` that match a glob pattern."""
        if not self.is_folder(directory):
            return []
        statuses = self._hadoop.globStatus(
            self._path(f"{without_wildcards(directory)}/{pattern}")
        )
        return self._last_parts(statuses, pattern.count("/") + 1) if statuses else []

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under `directory`."""
        return self._hadoop.getContentSummary(self._path(directory)).getLength()

    def copy(self, source: str, target: str) -> None:
        """Copy `source` to a new path, which may be on another file system."""
        target_fs = self._path(target).getFileSystem(self._settings)
        copy = self._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            self._hadoop,
            self._path(source),
            target_fs,
            self._path(target),
            False,
            False,
            self._settings,
        )

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it exists."""
        self._hadoop.create(self._path(path), False).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it exists."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self._hadoop.exists(self._path(path)):
            return None
        with closing(self._hadoop.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def rename(self, source: str, target: str) -> None:
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def _last_parts(self, statuses: object, num_segments: int) -> list[str]:
        # Concatenate paths in the JVM; one Py4J call per entry takes seconds for a long history.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            "/".join(path.split("/")[-num_segments:])
            for path in joined_paths.split("\0")
            if path
        )
