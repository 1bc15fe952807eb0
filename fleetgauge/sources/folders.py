"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._files.exists(self._new_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def move(self, name: str, destination: Folder, new_name: str) -> None:
        """Move an entry to another directory on the same file system, without overwriting."""
        target = self._new_path(destination._path, new_name)
        if destination.has(new_name):
            raise FileExistsError(str(target))
        if not self._files.rename(self._new_path(self._path, name), target):
            raise OSError(f"could not create {target}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, without overwriting an existing one."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, self, name)


class OwnFolder(Folder):
    """A uniquely named directory under ``parent``, so it only contains data this library wrote.

    These are the only directories that the library ever deletes, in whole or in part.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def __enter__(self) -> OwnFolder:
        self._files.mkdirs(self._path)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the entry ``name``, or the entire directory if no name is given."""
        self._files.delete(
            self._new_path(self._path, name) if name else self._path, True
        )
