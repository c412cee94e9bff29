"""Basic file operations for any Hadoop-compatible file system.

Files are never overwritten. Only ``TrackedFolderWriter`` deletes files, and only those it wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from milepost.session import OBJECT_STORE_DEFAULTS, get_unset_conf_keys


class StoragePath:
    """A file or folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        if path.startswith("s3a:"):
            # Hadoop caches each FileSystem with the configuration it was first opened with.
            for key in get_unset_conf_keys(spark, OBJECT_STORE_DEFAULTS):
                conf.set(key, OBJECT_STORE_DEFAULTS[key])
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(conf)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid one Py4J round trip per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = (
            getattr(self._jvm, "scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, text: str = "") -> None:
        """Atomically create the file if it does not already exist."""
        if self.exists():
            return
        temp_path = self._hadoop_path(self._path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path) and not self.exists():
            raise OSError(f"could not create {self._path}")


class _WrittenFolder(StoragePath):
    def remove(self) -> None:
        if not self._fs.delete(self._path, True) and self.exists():
            raise OSError(f"could not remove {self._path}")


class TrackedFolderWriter:
    """Writes uniquely named Parquet folders and tracks them, so that it only ever deletes its own output."""

    PREFIX = "write-"

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: dict[str, _WrittenFolder] = {}

    def write(self, df: DataFrame, base_path: str, partition_by: str) -> list[str]:
        """Write ``df`` partitioned by one column and return the partition paths relative to ``base_path``."""
        output_folder = f"{self.PREFIX}{uuid.uuid4().hex}"
        df.write.partitionBy(partition_by).parquet(f"{base_path}/{output_folder}")
        names = StoragePath(self._spark, f"{base_path}/{output_folder}").names()
        partition_folders = [
            f"{output_folder}/{name}"
            for name in names
            if name.startswith(f"{partition_by}=")
        ]
        for path in (f"{base_path}/{folder}" for folder in partition_folders):
            self._written[path] = _WrittenFolder(self._spark, path)
        return partition_folders

    def remove(self, paths: Iterable[str]) -> None:
        """Delete the given folders, ignoring any that this instance did not write."""
        for path in self._written.keys() & set(paths):
            self._written.pop(path).remove()
