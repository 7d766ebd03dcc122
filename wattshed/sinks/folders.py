"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on the session's Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> HadoopFolder:
        return HadoopFolder(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that do not share Spark's default file system."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def rename_to(self, target: HadoopFolder) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if self._files.exists(target._location) or not self._files.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._location.suffix(f"/{name}"))

    def mark(self, name: str, text: str = "") -> None:
        """Write a new marker file, creating the directory if needed."""
        with closing(
            self._files.create(self._location.suffix(f"/{name}"), False)
        ) as file:
            file.write(text.encode())

    def text_of(self, name: str) -> str:
        with closing(self._files.open(self._location.suffix(f"/{name}"))) as file:
            return file.readAllBytes().decode()

    @contextmanager
    def scratch(self) -> Iterator[HadoopFolder]:
        """Yield a temporary subdirectory that is deleted on success and kept for recovery on failure."""
        temp_dir = self.child(uuid.uuid4().hex)
        self._files.mkdirs(temp_dir._location)
        yield temp_dir
        self._files.delete(temp_dir._location, True)
