"""Where a job keeps the files it writes.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir``; each run takes its own sub-folder so that reruns and
concurrent jobs never touch each other's files.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def workspace(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode
    session, whose executors share the driver's disk, may fall back to a new
    temporary folder, which is then recorded in the session.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snapfeed-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the workspace."""
    return f"{workspace(spark)}/{job}/{uuid.uuid4().hex}"


def unique_name(prefix: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def stable_name(prefix: str, folder: str) -> str:
    """A catalog table name fixed by the folder, so a restarted job finds its table again."""
    return f"{prefix}_{hashlib.sha1(folder.encode()).hexdigest()[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Jobs started inside run with these settings; afterwards the session's own hold again."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs started inside sort a few MB in a task, however large their input is: more input makes more tasks."""
    partitions = max(1000, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return settings(spark, {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.maxPartitionBytes": "16m",
    })


def materialize(df: DataFrame, folder: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once to ``folder`` and read it back; ``by`` names a column whose values get a sub-folder each.

    Later branches of the job read the written rows instead of recomputing
    them, and the lineage is cut, so a lost executor never replays the work.
    The shuffle files of the write are of no further use and go at once.
    """
    with settings(df.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        df.write.parquet(folder, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def local_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few ``rows`` that this process holds. They go over as an Arrow table, so no executor starts Python to read them."""
    names = T.StructType.fromDDL(schema).names
    return spark.createDataFrame(pa.table({name: pa.array([row[i] for row in rows]) for i, name in enumerate(names)}), schema)


def _on_cluster(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it wants it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system."""
    fs, hadoop_path = _on_cluster(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below ``path``."""
    fs, hadoop_path = _on_cluster(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def last_entry(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Number and contents of the newest entry of the log in ``folder``; (0, {}) if it has none."""
    fs, path = _on_cluster(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    newest = max((n for n in names if n.isdigit()), default=None)
    if newest is None:
        return 0, {}
    stream = fs.open(_on_cluster(spark, f"{folder}/{newest}")[1])
    try:
        return int(newest), json.loads(bytes(stream.readAllBytes()).splitlines()[-1])
    finally:
        stream.close()


def append_entry(spark: SparkSession, folder: str, number: int, *entries: dict) -> None:
    """Add entries, the last one with this ``number``, to the log in ``folder``: a small file that appears once it is complete.

    It holds a line of JSON per entry; ``spark.read.json(folder)`` reads the whole log.
    """
    fs, draft = _on_cluster(spark, f"{folder}/_{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write("\n".join(json.dumps(entry, default=str) for entry in entries).encode())
    stream.close()
    target = _on_cluster(spark, f"{folder}/{number:012d}")[1]
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"entry {number} of {folder} was written by another job")


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder that the calling job created in this run.

    Only folders below the workspace are ever removed; published snapshot
    folders are never passed here.
    """
    root = workspace(spark)
    if not folder.startswith(root + "/"):
        raise ValueError(f"refusing to delete {folder}: not a scratch folder of this job")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
