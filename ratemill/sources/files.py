"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_type(self._root, name)

    def _entries(self):
        return (
            self._fs.listStatus(self._root) if self._fs.isDirectory(self._root) else []
        )

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """List the entries Spark treats as data, sorted by name. Empty if this is not a folder."""
        names = (entry.getPath().getName() for entry in self._entries())
        return sorted(name for name in names if _is_data(name))

    def modification_times(self) -> dict[str, int]:
        """Return the modification time of each entry in :meth:`names`, in epoch milliseconds."""
        entries = {entry.getPath().getName(): entry for entry in self._entries()}
        return {
            name: entries[name].getModificationTime()
            for name in entries
            if _is_data(name)
        }

    def largest_file_bytes(self) -> int:
        return max((entry.getLen() for entry in self._entries()), default=0)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._fs.rename(temp_path, self._child(name))

    def add_temporary_folder(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        folder = self._fs.makeQualified(self._child(f"{prefix}-{uuid4().hex}"))
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)
        return folder.toString()

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a subfolder that is deleted when the ``with`` block exits, and yield its path."""
        path = self.add_temporary_folder(prefix)
        try:
            yield path
        finally:
            hadoop_path = self._path_type(path)
            self._fs.delete(hadoop_path, True)
            self._fs.cancelDeleteOnExit(hadoop_path)


def _is_data(name: str) -> bool:
    return not name.startswith((".", "_"))
