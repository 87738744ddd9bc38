"""List a table's files using Spark's file discovery."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """Metadata that identifies a file version. A file overwritten at the same path counts as a new file."""

    path: str
    uri: str
    size: int
    modified_at: int

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that a reader matches only this file."""
        return re.sub(r"[][*?{}\\]", r"\\\g<0>", self.path)


def list_files(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> list[FileInfo]:
    """List the non-empty files under ``path`` that match the reader ``options``, without opening them."""
    files_df = spark.read.format("binaryFile").options(**options).load(path)
    metadata_df = files_df.selectExpr(
        "path", "_metadata.file_path", "length", "unix_micros(modificationTime)"
    )
    return sorted(map(FileInfo._make, metadata_df.collect()))
