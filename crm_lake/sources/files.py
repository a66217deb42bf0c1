"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def absolute_path(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the local path for Python file I/O, or None if the scheme is not `file`."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Yield the child names that match a glob in descending order, fetching them lazily from the JVM."""
        for child in reversed(self._files.globStatus(self._child(pattern)) or []):
            yield child.getPath().getName()

    def create_empty(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._child(name), False).close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file by writing a temporary file and renaming it, so partial writes are not visible."""
        temp_path = self._child(f"_{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"Could not create {self._child(name).toString()}")

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _child(self, name: str):
        return self._path_type(self._path, name)


class TemporaryFolder(Folder):
    """A randomly named directory under `parent`, deleted when its `with` block exits.

    This is the only place where the package deletes files.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/staging-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._files.delete(self._path, True)
