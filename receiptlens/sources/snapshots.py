"""Tables that always read as a complete version, however writing them ends.

Data goes to new folders that nothing refers to yet. Then a small file is added
that lists the folders of the new version; from that moment the table reads as
that version. A run that stops before leaves the table as it was. Folders of
earlier versions stay, so running queries finish on what they began with;
``unused_folders`` names those that may be deleted.

A ``Snapshots`` table has one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Parts of one size that are merged into one of the next.
MERGED_PARTS = 8


class Part(NamedTuple):
    """A folder below the table's path, and how often its rows have been merged."""

    folder: str
    merges: int = 0


class Version(NamedTuple):
    """The parts that make up the table, their schema, and the last step they hold (-1: none)."""

    number: int
    parts: tuple[Part, ...]
    schema: StructType
    step: int


class Snapshots:
    """The table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._latest = -1

    def _version_file(self, number: int) -> DataFrame | None:
        """The text of a version, None before it is complete. Versions are numbered without gaps."""
        try:
            text = self.spark.read.text(f"{self.path}/versions/{number}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return text if text.inputFiles() else None

    def _newest(self) -> int:
        """The newest version's number, -1 before the first; the looks it takes grow with the logarithm of all versions."""
        low, step = self._latest, 1
        while self._version_file(low + step) is not None:
            low, step = low + step, 2 * step
        while step > 1:
            step //= 2
            if self._version_file(low + step) is not None:
                low += step
        self._latest = low
        return low

    def version(self) -> Version | None:
        """The newest version, None before the first."""
        number = self._newest()
        if number < 0:
            return None
        found = json.loads(self._version_file(number).first()[0])
        return Version(number, tuple(Part(*part) for part in found["parts"]), StructType.fromJson(found["schema"]), found["step"])

    def read(self) -> DataFrame | None:
        """All rows of the newest version, None before the first."""
        version = self.version()
        return version and self._rows(version.parts, version.schema)

    def _rows(self, parts: tuple[Part, ...], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{part.folder}" for part in parts])

    def _written(self, rows: DataFrame, merges: int = 0) -> Part:
        part = Part(f"parts/{uuid.uuid4().hex}", merges)
        rows.write.parquet(f"{self.path}/{part.folder}")
        return part

    def _commit(self, parts: tuple[Part, ...], schema: StructType, step: int) -> None:
        number = self._latest + 1
        text = json.dumps({"parts": parts, "schema": json.loads(schema.json()), "step": step})
        self.spark.range(0, 1, 1, 1).select(F.lit(text).alias("value")).write.mode("append").text(f"{self.path}/versions/{number}")
        self._latest = number

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole table and return them as written. They may come from the table itself."""
        self._newest()
        part = self._written(rows)
        self._commit((part,), rows.schema, -1)
        return self._rows((part,), rows.schema)

    def add(self, step: int, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> bool:
        """Add the rows of one step of a stream; False if the table has that step already.

        ``merge`` brings rows that belong together into one, in any order and
        grouping; merging what it returns keeps the columns. Eight parts merged equally often become
        one, so that reading costs about as much after a thousand steps as after
        one, and each row is written a few times at most.
        """
        version = self.version()
        if version and version.step >= step:
            return False
        rows = merge(rows)
        parts = (*(version.parts if version else ()), self._written(rows))
        while len(same := [part for part in parts if part.merges == parts[-1].merges]) >= MERGED_PARTS:
            merged = self._written(merge(self._rows(tuple(same), rows.schema)), parts[-1].merges + 1)
            parts = (*[part for part in parts if part not in same], merged)
        self._commit(parts, rows.schema, step)
        return True

    def unused_folders(self) -> list[str]:
        """Folders with data that the newest version does not need, those of stopped runs included."""
        files = self.spark.read.option("recursiveFileLookup", "true").format("binaryFile").load(f"{self.path}/parts")
        used = {part.folder for part in self.version().parts}
        folders = {file.rsplit("/", 1)[0].rsplit("/parts/", 1)[1].split("/")[0] for file in files.inputFiles()}
        return sorted(f"{self.path}/parts/{folder}" for folder in folders if f"parts/{folder}" not in used)
