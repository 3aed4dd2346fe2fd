"""A table with one row per key, kept current by merging changes into new versions.

Changes are appended as they come.  Merging them writes a complete new version,
which readers see once Spark has marked it as finished; until then they read the
old one.  Folders are numbered: a version holds every change with a smaller
number.  So the table is always the newest finished version and the changes
after it, whenever a run stops.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keytally.sources.reports import path_exists

_NAME = re.compile(r"(version|changes)-(\d{10})")


class KeyedTable:
    """The table in ``path``.

    ``combine`` makes one row per key out of any rows of the table, in any order
    and grouping, so that merging a change again alters nothing.  Where it clears
    the values of deleted keys, no file of the new version holds them.

    Merged folders are removed if this object wrote them.  Those of earlier runs
    are left to ``retire``, which is called with each one's path.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame],
                 retire: Callable[[str], None] | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.combine, self.retire, self.written = combine, retire, set()

    def _file_system(self, folder: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _folders(self) -> list[tuple[int, str, str]]:
        """Number, kind and path of every folder, ascending."""
        if not path_exists(self.spark, self.path):
            return []
        path, files = self._file_system(self.path)
        names = [status.getPath().getName() for status in files.listStatus(path)]
        return sorted((int(m[2]), m[1], f"{self.path}/{m[0]}") for m in map(_NAME.fullmatch, names) if m)

    def _current(self) -> list[str]:
        """The newest finished version and the changes after it."""
        current: list[str] = []
        for _, kind, folder in self._folders():
            if path_exists(self.spark, f"{folder}/_SUCCESS"):
                current = [folder] if kind == "version" else [*current, folder]
        return current

    def _write(self, rows: DataFrame, kind: str) -> None:
        """Write rows to a folder with the next number."""
        number = max((number for number, _, _ in self._folders()), default=0) + 1
        folder = f"{self.path}/{kind}-{number:010d}"
        self.written.add(folder)
        rows.write.parquet(folder)

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def append(self, changes: DataFrame) -> None:
        """Add changes; readers see them at once."""
        self._write(self.combine(changes), "changes")

    def read(self) -> DataFrame:
        """One row per key, with everything appended so far."""
        current = self._current()
        if not current:
            return self.spark.createDataFrame([], self.schema)
        rows = self._rows(current)
        return rows if len(current) == 1 else self.combine(rows)

    def merge(self, changes: DataFrame | None = None) -> None:
        """Write a new version with everything appended and ``changes``, then remove what it replaces.

        One run at a time may write; a query that still reads a removed version fails.
        """
        held = self._current()
        if changes is not None:
            self._write(self.combine(changes.unionByName(self._rows(held)) if held else changes), "version")
        elif any("/changes-" in folder for folder in held):
            self._write(self.read(), "version")
        current = set(self._current())
        for _, _, folder in self._folders():
            if folder in self.written - current:
                path, files = self._file_system(folder)
                files.delete(path, True)
            elif folder not in current and self.retire:
                self.retire(folder)
