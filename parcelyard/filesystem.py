"""File operations built on the session's Hadoop FileSystem API, so they support any location Spark can read."""

import posixpath
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Methods take full paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def origin(self) -> str:
        """Return the URI scheme and authority, e.g. ``hdfs://namenode:8020``."""
        uri = self._fs.getUri()
        return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}"

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or authority."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, directory: str) -> None:
        if not self.exists(directory):
            self._fs.mkdirs(self._path(directory))

    def sizes(self, directory: str) -> dict[str, int]:
        """Map entry names to sizes in bytes, skipping entries hidden from Spark; empty if the directory is missing."""
        statuses = (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else []
        )
        entries = ((status.getPath().getName(), status.getLen()) for status in statuses)
        return {name: size for name, size in entries if not name.startswith(("_", "."))}

    def names(self, directory: str) -> list[str]:
        return sorted(self.sizes(directory))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid4().hex}")
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._fs.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(path)

    @contextmanager
    def working_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary directory path under ``parent`` and delete the directory on exit."""
        temp_dir = f"{parent}/{prefix}-{uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)
