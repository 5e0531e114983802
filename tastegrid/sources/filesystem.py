"""Small-file I/O and directory operations on Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries."""
        if not self._fs.exists(self._root):
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def has_file(self, name: str) -> bool:
        """Return whether `name` exists and is a file."""
        return self._fs.isFile(self._to_path(self._root, name))

    def size_of(self, name: str) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._to_path(self._root, name)).getLen()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The target must not exist."""
        source, target = (
            self._to_path(self._root, entry) for entry in (name, new_name)
        )
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(f"{self.path}/{new_name} could not be created")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Intended for entries written by the current run."""
        self._fs.delete(self._to_path(self._root, name), True)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._fs.open(self._to_path(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. The target must not exist."""
        temp_name = f"_{uuid.uuid4().hex}"
        with closing(
            self._fs.create(self._to_path(self._root, temp_name), False)
        ) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a hidden staging directory, then rename it to this path, which must not exist."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        parent = Folder(
            self._spark, self._fs.makeQualified(self._root).getParent().toString()
        )
        staging_name = f"_{uuid.uuid4().hex}"
        staging_dir = Folder(self._spark, f"{parent.path}/{staging_name}")
        with staging_dir.temporary():
            yield staging_dir
            parent.rename(staging_name, self._root.getName())

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Create the directory and delete it on exit. Raise `FileExistsError` if it exists."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._root)
        try:
            yield
        finally:
            self._fs.delete(self._root, True)
