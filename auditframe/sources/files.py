"""Small text file I/O and directory listings on any file system that Spark can write to."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._at(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it doesn't exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(name))

    def sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each entry in a subdirectory."""
        return [entry.getLen() for entry in self._entries(name)]

    def read_text(self, name: str) -> str:
        """Return the content of a UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_name = posixpath.join(posixpath.dirname(name), f"_draft-{uuid4().hex}")
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a staged file or directory; raise ``FileExistsError`` if the target exists."""
        self._files.mkdirs(self._at(name).getParent())
        if self.exists(name) or not self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Yield the name of a temporary subdirectory, which is deleted unless the block raises."""
        name = f"_work-{uuid4().hex}"
        yield name
        self._files.delete(self._at(name), True)

    def _entries(self, name: str):
        return self._files.listStatus(self._at(name)) if self.exists(name) else []

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
