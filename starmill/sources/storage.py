"""Small-file I/O through the Hadoop FileSystem API, supporting any path or URI that Spark can read."""

from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._new_path(self.location)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.location = f"{self.location}/{name}"
        child.path = self._new_path(child.location)
        return child

    def names(self) -> list[str]:
        """List file and subdirectory names in sorted order, non-recursively."""
        if not self.file_system.exists(self.path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
        )

    def hidden_locations(self) -> list[str]:
        """Recursively list the paths of files and directories whose names start with `_` or `.`."""
        statuses, glob_prefix = [], self.location
        while self.file_system.globStatus(self._new_path(f"{glob_prefix}/*")):
            statuses += self.file_system.globStatus(
                self._new_path(f"{glob_prefix}/[_.]*")
            )
            glob_prefix += "/*"
        return [status.getPath().toString() for status in statuses]

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._new_path(self.path, name))

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self._new_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._new_path(self.path, f".{uuid4().hex}.unfinished")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self.file_system.rename(
            temp_path, self._new_path(self.path, name)
        ):
            raise FileExistsError(f"{self.location}/{name}")
