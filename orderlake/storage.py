"""Small-file I/O and directory listings on any file system Spark is configured for."""

import os
import tempfile
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_CREATE_LOCK = threading.Lock()


class Location:
    """A path resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def url(self) -> str:
        """The absolute path with its scheme, without percent-encoding."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def age(self) -> timedelta:
        """Return the time elapsed since the path was last modified."""
        modified_millis = self._fs.getFileStatus(self._path).getModificationTime()
        return timedelta(seconds=time.time(), milliseconds=-modified_millis)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching URLs."""
        return [
            entry.getPath().toString()
            for entry in self._fs.globStatus(self._path) or []
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Atomically create a file containing ``text``. Return False if the path already exists."""
        if self._fs.getScheme() == "file":
            return _link_new_file(self._path.toUri().getPath(), text)
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with _CREATE_LOCK:
            if self.exists():
                return False
            stream = self._fs.create(temp_path, False)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()
            return not self.exists() and self._fs.rename(temp_path, self._path)

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder(prefix)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self._new_folder(prefix)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def _new_folder(self, prefix: str):
        directory = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(directory)
        return directory


def _link_new_file(path: str, text: str) -> bool:
    """Atomically create a local file via a hard link. Return False if the path already exists.

    A rename would overwrite another process's file, whereas a link fails.
    """
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with tempfile.TemporaryDirectory(
        prefix=".draft-", dir=os.path.dirname(path)
    ) as temp_dir:
        with open(f"{temp_dir}/text", "w", encoding="utf-8") as temp_file:
            temp_file.write(text)
        try:
            os.link(temp_file.name, path)
        except FileExistsError:
            return False
    return True


def resolve_task_file_system(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :attr:`Location.url` to a PyArrow file system and path for use on executors."""
    scheme, _, rest = url.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
