"""Helpers for directories and small JSON files on any file system Spark is configured for."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the Hadoop FileSystem API to reuse the session's credentials."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def absolute_uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        # Fetch the listing as a single string, "{folder/a,folder/b}", to make one JVM call instead of three per entry.
        listing = self._class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            name[:-1]
            for name in listing.split(f"{self.absolute_uri().rstrip('/')}/")[1:]
        )

    def read_json(self) -> dict[str, Any]:
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, record: dict[str, Any]) -> None:
        """Atomically create a single-line JSON file."""
        self.write_bytes(json.dumps(record).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file by writing to a hidden temporary file and renaming it."""
        temp_file = Location(
            self.spark, f"{self.uri.rpartition('/')[0]}/.{uuid4().hex}.tmp"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._system.rename(temp_file._path, self._path):
            raise OSError(f"could not create {self.uri}")

    def new_folder(self, prefix: str) -> NewFolder:
        """Return a subdirectory location that is unique across runs."""
        return NewFolder(self.spark, (self / f"{prefix}-{uuid4().hex[:16]}").uri)

    def _class(self, name: str) -> Any:
        return getattr(self.spark._jvm, name)

    @cached_property
    def _path(self) -> Any:
        return self._class("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class NewFolder(Location):
    """A directory created by the current run. This is the only location type that supports deletion."""

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)


def get_input_file_sizes(df: DataFrame, most_files: int) -> list[int] | None:
    """Return the size in bytes of each input file, or None if there are more than ``most_files`` files."""
    # DataFrame.inputFiles would fetch every path from the JVM one by one before they could be counted.
    files = df._jdf.inputFiles()
    if len(files) > most_files:
        return None
    return [Location(df.sparkSession, unquote(file)).size() for file in files]
