"""Folder operations on any file system that Spark can access: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper that supports listing, reading and writing, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    @property
    def name(self) -> str:
        return self._location.getName()

    def subfolder_sizes(self) -> dict[str, int]:
        """Return the size of each subfolder in bytes."""
        folders = [
            status.getPath()
            for status in self._file_system.listStatus(self._location)
            if status.isDirectory()
        ]
        return {
            folder.getName(): self._file_system.getContentSummary(folder).getLength()
            for folder in folders
        }

    def read_text(self, file_name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        file_path = self._hadoop_path(self._location, file_name)
        if not self._file_system.exists(file_path):
            return None
        with closing(self._file_system.open(file_path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, file_name: str, text: str) -> None:
        """Write a small file to a temporary path and then rename it, so readers never see a partial write."""
        target_path, temp_path = (
            self._hadoop_path(self._location, name)
            for name in (file_name, f".{uuid.uuid4().hex}")
        )
        # Without checksum files, a local rename atomically replaces its target.
        is_local = self._file_system.getUri().getScheme() == "file"
        fs = self._file_system.getRawFileSystem() if is_local else self._file_system
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if (not is_local and fs.exists(target_path)) or not fs.rename(
            temp_path, target_path
        ):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, target_path, options
            )


class OwnedFolder(Folder):
    """A uniquely named folder created by this run, and therefore safe to delete."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex[:16]}"
        )
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
