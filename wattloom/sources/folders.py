"""Lightweight file operations on any storage that Spark can access."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the files and folders directly inside this folder."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def move_to(self, path: str) -> None:
        """Rename the folder. The target must not exist, but its parent must."""
        target = self._path_class(path)
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"could not move {self.uri} to {path}")

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._path_class(self._path, name))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in this folder. The file must not already exist."""
        with closing(
            self._fs.create(self._path_class(self._path, name), False)
        ) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        with closing(self._fs.open(self._path_class(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def state(self) -> tuple[int, int, int]:
        """Return the file count, total bytes and modification time, which change when data is added or rewritten."""
        summary = self._fs.getContentSummary(self._path)
        return (
            summary.getFileCount(),
            summary.getLength(),
            self._fs.getFileStatus(self._path).getModificationTime(),
        )


class TemporaryFolder(Folder):
    """A folder created by this application, and therefore safe to delete. It is deleted on exit at the latest."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
