"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapfeed.schema import PAYLOAD_SCHEMA
from snapfeed.session import is_directory


def read_landing_stream(spark: SparkSession, root: str, name: str, schema: T.StructType = PAYLOAD_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of landing table ``name`` under ``root``.

    A landing table is normally a folder that files arrive in; a table kept as a
    single file is streamed by filtering the parent folder on its name.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def deduplicated(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries: a response attempt passes once, whenever its copies arrive.

    The state holds only the (request_id, attempt) keys seen, so it stays small
    while never letting a late copy through.
    """
    return stream.dropDuplicates(["request_id", "attempt"])


def run_until_caught_up(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Process everything available through ``handle(batch, batch_id)`` and stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch` (empty when no batch had rows)."""
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
