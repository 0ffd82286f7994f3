"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BatchFunction = Callable[[pa.RecordBatch], list]

BROADCAST_IDS = 1_000_000  # more ids are shuffled, and so are the texts joined with them


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, one Parquet dataset per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def broadcast_few(ids: DataFrame) -> DataFrame:
    """``ids`` (one column), sent to every task unless there are too many, so
    that the texts joined with them stay where they are."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def release_memory() -> None:
    """Gives freed memory back to the system.  Workers serve many tasks, and what
    one leaves behind would count against all later ones."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):  # only glibc can trim its heap
        ctypes.CDLL(None).malloc_trim(0)


def append_columns(df: DataFrame, fields: list[StructField],
                   start: Callable[[], BatchFunction], without: tuple[str, ...] = ()) -> DataFrame:
    """``df``, less the columns ``without``, with computed columns behind its own.

    ``start`` runs once per task and returns a function from an Arrow batch
    to one list or array per new field.  Rows stay in their partition, so
    nothing is shuffled and a lost task is simply run again.
    """
    kept = [i for i, name in enumerate(df.columns) if name not in without]
    schema = StructType([*(df.schema.fields[i] for i in kept), *fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            added = [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x, type=kind)
                     for x, kind in zip(compute(batch), kinds)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *added], names=names)
        del compute
        release_memory()

    from pyspark.sql.pandas.types import to_arrow_type
    kinds = [to_arrow_type(f.dataType) for f in fields]
    return df.mapInArrow(run, schema)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_of(value: str | None) -> str:
    return value or ""


def byte_slices(batch: pa.RecordBatch, column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices whose texts hold about ``most_bytes``; a
    longer text is a slice of its own."""
    ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64())).to_numpy()
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(first, end - first)
        first = end
