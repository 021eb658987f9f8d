"""A catalog table whose whole contents are replaced atomically.

Each new snapshot is written to a fresh folder; only after the write has
finished is the folder entered in the table's publish log and does ``ALTER TABLE
... SET LOCATION`` repoint the table.  A failed or stopped write therefore never
becomes visible: readers see the previous snapshot until the switch, and the
next run simply writes another folder.  Previous folders are kept for readers
still in flight, and for reading the table as it stood on an earlier day.

The log lies in the table's own folder on shared storage, so the last published
snapshot outlives the session even where the catalog does not: ``ensure`` finds
it again.  This needs one writer per table.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.schema import LENGTH_LIMITS, TABLE_SCHEMA, table_ddl
from snapfeed.session import append_entry, last_entry, workspace

log = logging.getLogger(__name__)

HISTORY_SCHEMA = "publication int, run_date date, record_count bigint, null_keys bigint, folder string"


@dataclass
class SnapshotTable:
    spark: SparkSession
    name: str
    root: str
    schema: T.StructType = TABLE_SCHEMA
    _last: int = 0
    _counts: dict[str, dict] = field(default_factory=dict)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def ensure(self, initial_location: str | None = None) -> bool:
        """Create the table if absent; an existing table keeps its columns.

        Either way it reads the last snapshot in the publish log, if there is
        one. ``initial_location`` lets a table that was never published start
        from files already in place without copying them. Returns True when the
        table exists afterwards.
        """
        self._last, entry = last_entry(self.spark, self._log())
        published = entry.get("folder")
        if not self.exists():
            location = published or initial_location or self._new_folder()
            if not (published or initial_location):
                self.spark.createDataFrame([], self.schema).write.parquet(location)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({table_ddl(self.schema)}) "
                f"USING parquet LOCATION '{location}'"
            )
            if initial_location and not published:
                self._enter([(initial_location, None, None)])
        elif published:
            self._read_from(published)
        return self.exists()

    def columns(self) -> DataFrame:
        """Column listing in ordinal order: name, declared type and nullability.

        The catalog reports a bounded text column as plain ``string``, so the
        VARCHAR limit is taken from the column specification.
        """
        rows = []
        for c in self.spark.catalog.listColumns(self.name):
            limit = LENGTH_LIMITS.get(c.name)
            data_type = f"varchar({limit})" if limit else c.dataType
            rows.append((c.name, data_type, "YES" if c.nullable else "NO"))
        return self.spark.createDataFrame(rows, "column_name string, data_type string, is_nullable string")

    def location(self) -> str:
        detail = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").filter(F.col("col_name") == "Location")
        return detail.first()["data_type"]

    def _log(self) -> str:
        return f"{self.root.rstrip('/')}/published"

    def _new_folder(self) -> str:
        return f"{self.root.rstrip('/')}/snapshot-{uuid.uuid4().hex}"

    def stage(self, rows: DataFrame) -> str:
        """Write ``rows`` (table columns, table order) to a new folder, counting them on the way; returns the folder."""
        folder, counts = self._new_folder(), Observation()
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        typed.observe(counts, *self._counted()).write.parquet(folder)
        self._counts[folder] = counts.get
        return folder

    def _counted(self) -> list[Column]:
        """Rows, and those without a key, which is the table's first column."""
        return [F.count(F.lit(1)).alias("record_count"), F.count_if(F.col(self.schema.names[0]).isNull()).alias("null_keys")]

    def _enter(self, publications: list[tuple]) -> None:
        entries = []
        for number, (folder, run_date, counts) in enumerate(publications, self._last + 1):
            counts = counts or self._counts.pop(folder, None) or self._rows(folder).agg(*self._counted()).first().asDict()
            entries.append({"publication": number, "run_date": run_date, **counts, "folder": folder})
        append_entry(self.spark, self._log(), self._last + len(entries), *entries)
        self._last += len(entries)

    def publish(self, folder: str, run_date=None) -> None:
        """Make a fully written folder the table's contents, here and in later sessions, as of ``run_date``."""
        self.publish_all([(folder, run_date, None)])

    def publish_all(self, publications: list[tuple]) -> None:
        """Publish several folders one after another, in one step: the table ends with the last one.

        Each comes as (folder, run date, counts); ``counts`` holds
        ``record_count`` and ``null_keys``, or is None where they aren't known.
        """
        self._enter(publications)
        self._read_from(publications[-1][0])
        log.info("table %s now reads %s", self.name, publications[-1][0])

    def _read_from(self, folder: str) -> None:
        # The command also drops cached listings of the table, so readers see the new folder.
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{folder}'")

    def replace(self, rows: DataFrame, run_date=None) -> str:
        """Stage and publish; if the write fails the table is unchanged."""
        folder = self.stage(rows)
        self.publish(folder, run_date)
        return folder

    def counts(self) -> dict:
        """``record_count`` and ``null_keys`` of the last publication, taken while it was written."""
        return {"record_count": 0, "null_keys": 0, **last_entry(self.spark, self._log())[1]}

    def history(self) -> DataFrame:
        """Every publication in the log, whichever session made it."""
        return self.spark.read.schema(HISTORY_SCHEMA).json(self._log())

    def _rows(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)

    def as_of(self, day) -> DataFrame:
        """The table as it stood at the end of ``day``: its last publication with a run date up to then, or with none."""
        up_to = F.col("run_date").isNull() | (F.col("run_date") <= F.lit(day).cast("date"))
        found = self.history().filter(up_to).agg(F.max_by("folder", "publication")).first()[0]
        if found is None:
            raise LookupError(f"table {self.name} has no snapshot published up to {day}")
        return self._rows(found)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


DATASET_EVENT_SCHEMA = "dataset string, location string, published_at timestamp"


def announce(spark: SparkSession, dataset: str, location: str) -> str:
    """Append a "dataset changed" event that downstream jobs can poll or stream.

    Events land in ``<workspace>/dataset-events`` as one small file each.
    """
    path = f"{workspace(spark)}/dataset-events"
    event = spark.createDataFrame([(dataset, location)], "dataset string, location string")
    event.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)
    log.info("dataset %s changed: %s", dataset, location)
    return path
