"""Removal of long passages that stand in more than one place.

A byte goes if a string of ``length`` bytes that covers it also starts
anywhere else.  Comparing all such strings would multiply the corpus, so each
one is first known by the least hash of the short grams in it.  Equal strings
have the same least hash, and neighbouring strings mostly share it: a text
falls into a few runs of strings, and only runs whose hash occurs again are
compared string by string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import text_of
from shoplake.session import scratch_path

GRAM = 32
C1, C2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
SHIFT = np.uint64(31)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * C1 + b) * C2
    return x ^ (x >> SHIFT)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes from each position on, put together
    from hashes of powers of two."""
    power, size, out, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    count = len(data) - length + 1
    while True:
        if length & size:
            piece = power[done:done + count]
            out = piece if out is None else joined(out, piece)
            done += size
        if done == length:
            return out
        power = joined(power[:-size], power[size:])
        size *= 2


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    size, least = 1, values
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and end start of the runs of strings with one least hash, and
    whether the text holds the key's gram more than once."""
    grams, width = string_hashes(data, GRAM), length - GRAM + 1
    key = least_in_windows(grams, width)
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    # A gram is the least of some string if the greatest key around it is its own.
    around = np.zeros(len(grams) + width - 1, dtype=np.uint64)
    around[width - 1:width - 1 + len(key)] = key
    chosen, places = np.unique(grams[~least_in_windows(~around, width) == grams], return_counts=True)
    return key[first], first, np.append(first[1:], len(key)), places[np.searchsorted(chosen, key[first])] > 1


def kept_bytes(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left without ``spans``, the bytes removed and their maximal runs."""
    gone = np.zeros(len(data) + 2, dtype=np.int64)
    for a, b in spans:
        gone[a + 1] += 1
        gone[b + 1] -= 1
    gone = np.cumsum(gone) > 0
    kept = np.frombuffer(data, dtype=np.uint8)[~gone[1:len(data) + 1]].tobytes()
    return kept, len(data) - len(kept), int((gone[1:] & ~gone[:-1]).sum())


def repeated_spans(docs: DataFrame, length: int = 200, task_runs: int = 40_000) -> DataFrame:
    """Spans of ``docs`` (doc_id, text) to remove: doc_id and an array of (first, end)."""
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())

    def describe(batches):
        for batch in batches:
            out = [[], [], [], [], []]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = np.frombuffer(text_of(text).encode(), dtype=np.uint8)
                if len(data) >= length:
                    key, *rest = runs(data, length)
                    for column, values in zip(out, (np.full(len(key), doc), key.view(np.int64), *rest)):
                        column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c) if c else [], t) for c, t in zip(out, kinds)],
                                             names=["doc_id", "key", "first", "end", "twice"])

    def cut(batches):
        for batch in batches:
            out = []
            for doc, text, parts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = text_of(text).encode()
                out += [(doc, p["key"], p["first"], data[p["first"]:p["end"] - 1 + length]) for p in parts]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, kinds)],
                                             names=["doc_id", "key", "first", "bytes"])

    def compare(table: pa.Table) -> pa.Table:
        hashes = [string_hashes(np.frombuffer(b, dtype=np.uint8), length) for b in table["bytes"].to_pylist()]
        _, which, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        again, at, out = count[which] > 1, 0, []
        for doc, first, h in zip(table["doc_id"].to_pylist(), table["first"].to_pylist(), hashes):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], again[at:at + len(h)].astype(np.int8), [0]])))
            out += [(doc, first + a, first + b - 1 + length) for a, b in edges.reshape(-1, 2).tolist()]
            at += len(h)
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("doc_id", "first", "end"), zip(*out) if out else [[]] * 3, (pa.int64(), pa.int32(), pa.int32()))})

    spark = docs.sparkSession
    found = scratch_path(spark, "runs")
    docs.mapInArrow(describe, "doc_id long, key long, first int, end int, twice boolean").write.parquet(found)
    every = spark.read.parquet(found)
    again = every.groupBy("key").agg(F.count(F.lit(1)).alias("places"), F.max("twice").alias("twice"))
    shared = every.join(again.where((F.col("places") > 1) | F.col("twice")).select("key"), "key")
    parts = shared.groupBy("doc_id").agg(F.collect_list(F.struct("key", "first", "end")).alias("parts"))
    tasks = max(1, every.count() // task_runs)
    spans = (docs.join(parts, "doc_id").select("doc_id", "text", "parts")
             .mapInArrow(cut, "doc_id long, key long, first int, bytes binary")
             .groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks))).applyInArrow(compare, "doc_id long, first int, end int"))
    stored = scratch_path(spark, "spans")
    spans.write.parquet(stored)
    return spark.read.parquet(stored).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without their repeated passages.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept, the bytes left.  Null texts count as empty.  Texts are judged as
    they came, so no copy of a passage stays, and texts that are copies of
    each other go whole; only one of them is compared with other texts.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    same = F.xxhash64("text").alias("a"), F.sha2("text", 256).alias("b")
    copies = (rows.select("doc_id", F.octet_length("text").alias("size"), *same).where(F.col("size") >= length)
              .groupBy("a", "b").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")))
    spans = repeated_spans(rows.join(copies.select("doc_id"), "doc_id", "left_semi"), length)
    whole = rows.select("doc_id", *same).join(copies.where("copies > 1").select("a", "b"), ["a", "b"]).select("doc_id", F.lit(True).alias("copied"))
    marked = whole.join(spans, "doc_id", "full")

    def remove(batches):
        for batch in batches:
            out = []
            for doc, value, copied, parts in zip(*(c.to_pylist() for c in batch.columns)):
                data = value.encode()
                kept, removed, n = kept_bytes(data, [(0, len(data))] if copied else [(p["first"], p["end"]) for p in parts or []])
                out.append((doc, len(data), removed, n, kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, kinds)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(marked, "doc_id", "left").select("doc_id", "text", "copied", "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
