"""Manage small metadata files on any file system supported by the session's Hadoop config."""

from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


class FolderStats(NamedTuple):
    """A folder's size in bytes, file count and last modification time."""

    size: int = 0
    files: int = 0
    modified: float = 0.0


class Folder:
    """A folder that may not exist yet. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._root = resolve_hadoop_path(spark, path)
        self.path: str = self._root.toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern such as `logs/*.json`."""
        return [
            self._name(status)
            for status in self._system.globStatus(self._child(pattern)) or []
        ]

    def is_folder(self, name: str) -> bool:
        """Return whether `name` is an existing folder."""
        return (
            self.exists(name)
            and self._system.getFileStatus(self._child(name)).isDirectory()
        )

    def make(self, name: str) -> None:
        """Create a folder if it does not exist."""
        self._system.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def modified(self, name: str) -> float:
        """Return the modification time of a file or folder, in seconds since the epoch."""
        return (
            self._system.getFileStatus(self._child(name)).getModificationTime() / 1000
        )

    def footprint(self, name: str) -> FolderStats:
        """Return a folder's total size, Parquet file count and modification time."""
        files = self._system.globStatus(self._child(f"{name}/*.parquet"))
        # Object stores track modification times for files only.
        modified = (
            files[-1].getModificationTime() / 1000 if files else self.modified(name)
        )
        return FolderStats(self.size(name), len(files), modified)

    def read_text(self, name: str) -> str:
        """Read the full contents of a small text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _child(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")

    def _name(self, status: JavaObject) -> str:
        return status.getPath().toString()[len(self.path) + 1 :]
