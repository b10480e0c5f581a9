"""File operations on any file system that Spark can access: local, HDFS or an object store."""

import os
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

type Location = str | os.PathLike[str]

# Exceptions raised by failed file operations, in Python or in the JVM.
FILE_ERRORS = (OSError, Py4JJavaError)
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileInfo(NamedTuple):
    """Metadata for a listed file. ``file_name`` is relative to the folder that was listed."""

    file_name: str
    path: str
    size_bytes: int
    modified_ms: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified path. Local files are memory-mapped."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


class Folder:
    """A folder, which need not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self._new_path = self._hadoop_class("Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        root = self._new_path(os.fspath(location))
        self._fs = root.getFileSystem(self._settings)
        self.path: str = self._fs.makeQualified(root).toString()
        if self.path.startswith("file:"):
            # Use the raw file system to avoid checksum files in the inbox and report folders.
            self._fs = (
                self._hadoop_class("FileSystem").getLocal(self._settings).getRaw()
            )

    def child(self, name: str) -> str:
        """Return the full path of ``name`` in this folder."""
        return f"{self.path.rstrip('/')}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def can_open(self, name: str) -> bool:
        try:
            self._fs.open(self._at(name)).close()
        except FILE_ERRORS:
            return False
        return True

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def walk(
        self, name: str = "", recursive: bool = False, exclude: str = ""
    ) -> Iterator[FileInfo]:
        """List files lazily, including the empty and hidden files that Spark's listing skips.

        ``exclude`` is the full path of a subfolder to skip.
        """
        if not self.exists(name):
            raise FileNotFoundError(self.child(name))
        return self._walk(self._at(name), "", recursive, exclude)

    def files(self, name: str = "") -> list[FileInfo]:
        """Return the files sorted by name. Intended for small folders."""
        return sorted(self.walk(name))

    def subfolders(self, name: str) -> list[str]:
        entries = self._fs.listStatus(self._at(name))
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def status(self, name: str) -> FileInfo:
        entry = self._fs.getFileStatus(self._at(name))
        path = entry.getPath().toString()
        return FileInfo(name, path, entry.getLen(), entry.getModificationTime())

    def resolved(self) -> str:
        """Return the path on the underlying file system, resolving any mount points."""
        return self._fs.resolvePath(self._at("")).toString()

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, keeping the listing in the JVM."""
        entries = self._fs.globStatus(
            self._new_path(escape_glob(self.child("")) + pattern)
        )
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_in(self, source: str, name: str) -> None:
        """Move a file on the same file system to ``name``, failing if the destination exists."""
        if self.exists(name):
            raise FileExistsError(self.child(name))
        self.create(name.rpartition("/")[0])
        if not self._fs.rename(self._new_path(source), self._at(name)):
            raise OSError(f"cannot move {source} to {self.child(name)}")

    def publish(self, source: str, name: str) -> None:
        """Rename a completed file over ``name``, so that readers never see a partial write."""
        gateway = self.spark.sparkContext._gateway
        rename_enum = self._hadoop_class("Options$Rename")
        options = gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop_class("FileUtil").rename(
            self._fs, self._new_path(source), self._at(name), options
        )

    def _at(self, name: str):
        return self._new_path(self.child(name))

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _walk(
        self, folder, prefix: str, recursive: bool, exclude: str
    ) -> Iterator[FileInfo]:
        entries = self._fs.listStatusIterator(folder)
        while entries.hasNext():
            entry = entries.next()
            hadoop_path = entry.getPath()
            path = hadoop_path.toString()
            name = prefix + path.rpartition("/")[2]
            if entry.isFile():
                yield FileInfo(name, path, entry.getLen(), entry.getModificationTime())
            elif recursive and path != exclude:
                yield from self._walk(hadoop_path, f"{name}/", recursive, exclude)
