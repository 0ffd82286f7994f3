"""Histories over batches that a source wrote in changing schemas.

Batches are read as text and cast exactly, so a column may change between
number and text, and a value that does not fit fails the job.  Landed batches
are never rewritten.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.columns import batch_date
from shoplake.operators.history_store import HistoryStore
from shoplake.sources.landing import read_json_batches, typed_batch
from shoplake.specs import TableSpec


def with_added_columns(spec: TableSpec, added: dict[str, str]) -> TableSpec:
    """``spec`` with further columns (name: type), which the history carries
    along but does not compare: their first appearance is no change of a row."""
    fields = [T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in added.items()]
    return dataclasses.replace(spec, schema=T.StructType([*spec.schema.fields, *fields]))


def history_of_changed_source(spark: SparkSession, folder: str, store_root: str, spec: TableSpec, *,
                              added: dict[str, str], renamed: dict[str, str]) -> DataFrame:
    """Writes the history of all JSON batches in ``folder`` to a new store and returns it.

    ``added`` names columns that only later batches have (null in versions that
    earlier ones inserted), ``renamed`` maps later names of columns to those of ``spec``.
    """
    spec = with_added_columns(spec, added)
    rows = (typed_batch(read_json_batches(spark, folder, spec, renamed), spec)
            .withColumn("batch_date", batch_date("source_file")).drop("source_file"))
    store = HistoryStore(spark, store_root, spec)
    days = [r[0] for r in rows.select("batch_date").distinct().orderBy("batch_date").collect() if r[0]]
    if days:
        store.load(rows, [f"{spec.name} {d}" for d in days], store.run_of(days[-1]))
    return store.history()
