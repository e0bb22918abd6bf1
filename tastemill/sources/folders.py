"""Paths and versioned outputs on any Hadoop file system.

An output is a folder of numbered versions. A version is committed once its marker file exists, and readers use the
latest committed version. A failed run therefore leaves the previous version readable, a rerun supersedes it
atomically, and no job deletes existing data.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMPLETE_MARKER = "_COMPLETE"
VERSION_NAME = re.compile(r"v([0-9]{6,})")


@dataclass(frozen=True)
class Location:
    """A file or folder, given as a plain path or as a URI such as ``hdfs://`` or ``s3a://``."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def modified_at(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def rename_to(self, target: Self) -> None:
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        self.write_text(json.dumps(document, indent=2, allow_nan=False) + "\n")

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)


def _list_version_numbers(output: Location) -> list[int]:
    return sorted(
        int(match[1])
        for name in output.names()
        if (match := VERSION_NAME.fullmatch(name))
    )


def _version_folder(output: Location, number: int) -> Location:
    return output / f"v{number:06d}"


def iter_complete_versions(output: Location) -> Iterator[Location]:
    """Iterate over the committed versions of an output, newest first."""
    versions = (
        _version_folder(output, number)
        for number in reversed(_list_version_numbers(output))
    )
    return (version for version in versions if (version / COMPLETE_MARKER).exists())


def find_current_version(output: Location) -> Location | None:
    """Return the latest committed version of an output, or ``None`` if there is none."""
    return next(iter_complete_versions(output), None)


def require_current_version(output: Location) -> Location:
    """Return the latest committed version of an output, raising if no upstream step has written one."""
    version = find_current_version(output)
    if version is None:
        raise FileNotFoundError(
            f"{output.path} holds no complete output; run the step that writes it first"
        )
    return version


@contextmanager
def new_version(output: Location) -> Iterator[Location]:
    """Yield a new version folder and commit it if the block exits without an error.

    Concurrent writers to the same output are not supported.
    """
    version = _version_folder(output, max(_list_version_numbers(output), default=0) + 1)
    yield version
    (version / COMPLETE_MARKER).write_text("")
