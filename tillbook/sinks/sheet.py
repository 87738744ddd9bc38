"""A small, manually edited CSV sheet in which a job updates specific cells."""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillbook.folders import HadoopDirectory


class CsvSheet:
    """A headerless CSV file with cells addressed by zero-based (row, column) indices."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        parent, _, self._name = self.path.rpartition("/")
        self._folder = HadoopDirectory(spark, parent)

    def rows(self) -> list[list[str]]:
        """Return the stored rows, or an empty list if the file does not exist."""
        text = (
            self._folder.read_text(self._name)
            if self._name in self._folder.names_in("")
            else ""
        )
        return list(csv.reader(io.StringIO(text, newline="")))

    def update(self, cells: Mapping[tuple[int, int], str]) -> bool:
        """Atomically update the given cells, expanding the sheet as needed, and return whether anything changed."""
        existing = {
            (row, column): value
            for row, values in enumerate(self.rows())
            for column, value in enumerate(values)
        }
        updated = existing | dict(cells)
        if updated == existing:
            return False
        height, width = (max(indices) + 1 for indices in zip(*updated))
        buffer = io.StringIO()
        csv.writer(buffer).writerows(
            [updated.get((row, column)) for column in range(width)]
            for row in range(height)
        )
        self._folder.save_text(self._name, buffer.getvalue())
        return True
