"""Small text files and renames in shared folders."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

_MOVE = threading.Lock()


class SharedFiles:
    """Small text files and renames in the shared folder, through Spark's own file system client."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm = spark._jvm
        self.fs = self.path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(name)

    def exists(self, name: str) -> bool:
        return self.fs.exists(self.path(name))

    def read(self, name: str) -> str:
        stream = self.fs.open(self.path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def move(self, old: str, new: str) -> bool:
        """Rename a file or folder; False, with nothing changed, where the new name is taken."""
        with _MOVE:
            return not self.exists(new) and self.fs.rename(self.path(old), self.path(new))

    def create(self, name: str, text: str) -> bool:
        """Write a new file at once; False where it exists already."""
        folder, _, last = name.rpartition("/")
        written = f"{folder}/.{last}-{uuid.uuid4().hex}"
        stream = self.fs.create(self.path(written), False)
        stream.write(bytearray(text.encode()))
        stream.close()
        moved = self.move(written, name)
        if not moved:
            self.fs.delete(self.path(written), False)
        return moved

    def size(self, name: str) -> int:
        """Bytes of a file, or of all files in a folder."""
        return self.fs.getContentSummary(self.path(name)).getLength()

    def stamp(self, name: str) -> tuple[int, int, int]:
        """Changes when files are added to or replaced in a folder, or the file is replaced."""
        path = self.path(name)
        summary = self.fs.getContentSummary(path)
        return self.fs.getFileStatus(path).getModificationTime(), summary.getFileCount(), summary.getLength()
