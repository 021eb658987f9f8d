"""A keyed table that batches are merged into, one commit each.

A commit adds a folder with the batch's own rows and rewrites nothing. The log
entry that makes it visible names all folders that the table now consists of,
so readers always see whole commits. Reading keeps the newest row of each key,
in one aggregate that combines before its shuffle. Once there are many folders,
the small ones are folded into one; a larger one joins only when those smaller
than it have grown to several times its size, so a row is rewritten only a few
times in its life, however many batches come.

The rows of every commit stay in place, which is what the table's versions are
read from. One writer per table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.operators.merge import newest_per_key
from snapfeed.schema import KEY
from snapfeed.session import append_entry, folder_bytes, last_entry

#: How many times its size the smaller folders reach before a folder is rewritten with them.
GROWTH = 4

COMMIT_SCHEMA = "commit int, label string, folder string, folders array<string>, withdrawn array<string>"


@dataclass
class MergedTable:
    """``order`` names the columns of ``schema`` that rank the rows of a key; the greatest row is the table's."""

    spark: SparkSession
    root: str
    schema: T.StructType
    order: list[str]
    key: str = KEY
    most_folders: int = 64

    def __post_init__(self) -> None:
        self._commits, entry = last_entry(self.spark, self._log())
        self._folders, self._withdrawn = entry.get("folders", []), entry.get("withdrawn", [])
        self._labels = {r.label for r in self.commits().select("label").collect()} if self._commits else set()

    def _log(self) -> str:
        return f"{self.root.rstrip('/')}/commits"

    def _enter(self, label: str, folder: str | None, folders: list[str]) -> None:
        entry = {"commit": self._commits + 1, "label": label, "folder": folder, "folders": folders, "withdrawn": self._withdrawn}
        append_entry(self.spark, self._log(), self._commits + 1, entry)
        self._commits, self._folders = self._commits + 1, folders
        self._labels.add(label)

    def holds(self, label) -> bool:
        """Whether the batch of this label was committed, also if it was withdrawn since."""
        return str(label) in self._labels

    def commit(self, folder: str, label) -> None:
        """Merge the rows that lie in ``folder``; a label that was committed before changes nothing."""
        if self.holds(label):
            return
        self._enter(str(label), folder, [*self._folders, folder])
        if len(self._folders) > self.most_folders:
            self.fold()

    def merge(self, rows: DataFrame, label) -> None:
        """Write and commit a batch; a stopped write leaves a folder that no entry names."""
        if not self.holds(label):
            self.commit(self._write(rows), label)

    def _write(self, rows: DataFrame) -> str:
        folder = f"{self.root.rstrip('/')}/rows-{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(folder)
        return folder

    def fold(self) -> None:
        """Fold the small folders into one; each larger one stays as it is until those smaller than it hold ``GROWTH`` times as much."""
        sizes = {f: folder_bytes(self.spark, f) for f in self._folders}
        kept, left = [], sum(sizes.values())
        for folder in sorted(sizes, key=sizes.get, reverse=True)[: self.most_folders // 2]:
            left -= sizes[folder]
            if left >= GROWTH * sizes[folder]:
                break
            kept.append(folder)
        folded = self._write(self._newest([f for f in self._folders if f not in kept]))
        self._enter(f"fold-{self._commits + 1}", None, [*kept, folded])

    def withdraw(self, label) -> None:
        """Take a batch out again: its keys go back to the newest of their other rows. It is never merged again."""
        if self.holds(label) and str(label) not in self._withdrawn:
            self._withdrawn = [*self._withdrawn, str(label)]
            left = self.commits().filter(F.col("folder").isNotNull() & ~F.col("label").isin(self._withdrawn))
            self._enter(f"withdraw-{label}", None, [r.folder for r in left.orderBy("commit").collect()])

    def commits(self) -> DataFrame:
        """The log: every commit with its label and folder, whichever session made it."""
        return self.spark.read.schema(COMMIT_SCHEMA).json(self._log())

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _newest(self, folders: list[str]) -> DataFrame:
        values = [c for c in self.schema.names if c not in (self.key, *self.order)]
        return newest_per_key(self._read(folders), [F.col(c) for c in self.order], [*self.order, *values], key=self.key)

    def read(self) -> DataFrame:
        """The newest row of each key."""
        return self._newest(self._folders)

    def versions(self) -> DataFrame:
        """The rows of all commits, those of withdrawn ones left out."""
        kept = self.commits().filter(F.col("folder").isNotNull() & ~F.col("label").isin(self._withdrawn))
        return self._read([r.folder for r in kept.orderBy("commit").collect()])
