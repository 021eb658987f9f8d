"""Arrow helpers: texts in bounded slices, and whole groups out of sorted batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 250_000


def text_slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts (or integer lists) hold about ``most`` bytes; a longer one stands alone."""
    pa.default_memory_pool().release_unused()  # a worker keeps what earlier tasks and batches took
    column = batch.column(text)
    sizes = pc.multiply(pc.list_value_length(column), 4) if pa.types.is_list(column.type) else pc.binary_length(column)
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_from_text(df: DataFrame, text: str, added: str, start: Callable[[], Callable[[list[str]], list[pa.Array]]]) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed from its texts.

    ``start`` runs once in each task and returns the function that turns a list
    of texts into one Arrow array for each added column. A null text is passed
    as an empty one. An added column replaces one of the same name.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if f.name not in new.names]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in text_slices(batch, text):
                made = work([t or "" for t in part.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *made], names=[*names, *new.names])

    return df.mapInArrow(run, StructType([*kept, *new.fields]))


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups out of batches sorted by integer ``keys``: tables and where each group starts (and the last ends).

    A group that continues in the next batch is held back until it is complete.
    """

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for k in keys:
            values = table.column(k).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if rest and all(rest[-1].column(k)[-1] == batch.column(k)[-1] for k in keys):
            rest.append(batch)  # the open group fills this batch
            continue
        table = pa.Table.from_batches([*rest, batch])
        at = starts(table)
        if len(at) > 1:
            yield table.slice(0, at[-1]), at
        rest = table.slice(at[-1]).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, np.append(starts(table), table.num_rows)
