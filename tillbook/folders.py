"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from functools import cache

from py4j.java_gateway import JavaClass, JavaGateway
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on any file system accessible to the Spark session: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = _get_java_class(self._gateway, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        if self._file_system.getUri().getScheme() == "file":
            # Bypass Hadoop's checksum files, which would make a file unreadable after an external edit.
            self._file_system = self._file_system.getRawFileSystem()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def has_folder(self, name: str) -> bool:
        return self._file_system.isDirectory(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has_folder(name):
            return []
        entries = self._file_system.listStatus(self._child(name))
        paths = _get_java_class(
            self._gateway, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(entries)
        # Concatenate the paths in the JVM to fetch them in one Py4J call instead of three per entry.
        listing = _get_java_class(
            self._gateway, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return [line.rpartition("/")[2] for line in listing.mkString("\n").splitlines()]

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._draft(name, content)
        target = self._child(name)
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def save_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite a text file."""
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        temp_path = self._draft(name, text.encode())
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        file_context.rename(temp_path, self._child(name), options)

    def move(self, name: str, new_name: str) -> None:
        """Atomically move a file, creating parent directories as needed."""
        target = self._child(new_name)
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._child(name), target):
            raise OSError(f"Could not move {self.path}/{name} to {new_name}")

    def remove(self, name: str) -> None:
        self._file_system.delete(self._child(name), True)

    def _draft(self, name: str, content: bytes):
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


@cache
def _get_java_class(gateway: JavaGateway, name: str) -> JavaClass:
    """Look up a Java class. Cached because each lookup is a JVM call and a refresh lists directories often."""
    return getattr(gateway.jvm, name)
