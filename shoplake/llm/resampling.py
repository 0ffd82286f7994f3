"""Choosing the documents that resemble a target collection, by importance resampling.

Every n-gram of up to three words falls in one of 10,000 buckets.  A bucket
gains what it is likelier to occur in the target texts than in all documents,
and a document weighs the sum over its n-grams.  Gumbel noise on the weights
makes the highest sums a draw without replacement, in proportion to importance.

N-grams are counted in Arrow kernels: words become dictionary indices, and
neighbouring indices form n-grams, so that only the distinct n-grams of a
slice of texts are ever spelled and hashed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import append_columns, byte_slices, release_memory
from shoplake.operators.ranking import global_position
from shoplake.session import scratch_path

# What parts words: all of ASCII but digits and letters, once A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST = 3
SLICE_BYTES = 4 << 20
TABLE_BYTES = 64


def zero_byte_tables() -> np.ndarray:
    """[n, k, v]: what a CRC-32 of byte v at place k becomes when n zero bytes follow.

    A checksum is linear, so the checksum of two joined strings is that of the
    first, moved on by the length of the second, xor that of the second.
    """
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    tables = np.empty((TABLE_BYTES, 4, 256), dtype=np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    for n in range(1, TABLE_BYTES):
        tables[n] = (tables[n - 1] >> 8) ^ step[tables[n - 1] & 0xFF]
    return tables


def joined_hashes(first: np.ndarray, second: np.ndarray, length: np.ndarray, spelled: list[bytes], which: np.ndarray) -> np.ndarray:
    """Checksums of strings joined from one with checksum ``first`` and one of
    ``length`` bytes with checksum ``second``, spelled in ``spelled[which]``."""
    n = np.minimum(length, TABLE_BYTES - 1)
    out = second.copy()
    for k in range(4):
        out ^= MOVED[n, k, (first >> np.uint32(8 * k)) & np.uint32(0xFF)]
    for i in np.flatnonzero(length >= TABLE_BYTES).tolist():  # very long words, one by one
        out[i] = zlib.crc32(spelled[which[i]], int(first[i]))
    return out


def ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n-grams of one word, of two and of three: the text that holds each
    and its bucket.  Null and empty texts hold none."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(words, "")
    text = text.filter(filled).to_numpy()
    words = words.filter(filled).dictionary_encode()
    word = words.indices.to_numpy().astype(np.int64)
    spelled = [w.encode() for w in words.dictionary.to_pylist()]
    further = [b" " + w for w in spelled]
    behind, length = np.array([zlib.crc32(w) for w in further], dtype=np.uint32), np.array([len(w) for w in further], dtype=np.int64)
    hashes, first, gram = np.array([zlib.crc32(w) for w in spelled], dtype=np.uint32), np.arange(len(word)), word
    for width in range(1, LONGEST + 1):
        yield text[first], (hashes % BUCKETS).astype(np.int64)[gram]
        if width == LONGEST:
            return
        # An n-gram and the word behind it, both by number, make the next longer one.
        more = first + width < len(word)
        first, gram = first[more], gram[more]
        more = text[first + width] == text[first]
        first, gram = first[more], gram[more]
        pairs = pa.array(gram * max(1, len(spelled)) + word[first + width]).dictionary_encode()
        gram = pairs.indices.to_numpy().astype(np.int64)  # numbers of longer n-grams outgrow 32 bits
        start, end = np.divmod(pairs.dictionary.to_numpy(), max(1, len(spelled)))
        hashes = joined_hashes(hashes[start], behind[end], length[end], further, end)


MOVED = zero_byte_tables()


def bucket_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """bucket and n, its number of n-grams over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in byte_slices(batch, 0, SLICE_BYTES):
                for _, buckets in ngram_buckets(part.column(0)):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])
        release_memory()

    return texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text") -> np.ndarray:
    """Thousandths of log odds of the target by bucket, rounded down.  One row
    per bucket reaches the driver, whatever the size of the tables."""
    both = (docs.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket")
            .join(bucket_counts(docs, text).withColumnRenamed("n", "s"), "bucket", "left")
            .join(bucket_counts(target, text).withColumnRenamed("n", "t"), "bucket", "left")
            .select("bucket", F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("t", F.lit(0)).alias("t")).toPandas())
    s, t = (both.sort_values("bucket")[c].to_numpy(dtype=np.float64) for c in ("s", "t"))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` without their texts, with n_words, n_features and weight."""
    at = docs.columns.index(text)

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            sums = []
            for part in byte_slices(batch, at, SLICE_BYTES):
                words, features, weight = np.zeros((3, part.num_rows), dtype=np.int64)
                for width, (owner, buckets) in enumerate(ngram_buckets(part.column(at)), 1):
                    held = np.bincount(owner, minlength=part.num_rows)
                    words += held if width == 1 else 0
                    features += held
                    # Sums of whole numbers this small are exact in doubles.
                    weight += np.bincount(owner, weights=gains[buckets], minlength=part.num_rows).astype(np.int64)
                sums.append((words, features, weight))
            return [pa.array(np.concatenate(c)) for c in zip(*sums)] if sums else [[], [], []]

        return compute

    fields = [T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight")]
    return append_columns(docs, fields, start, without=(text,))


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from a hash of the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draws ``percent`` of the documents of at least ``least_words`` words.

    Returns every document's doc_id, n_features, weight, score and rank (null
    if not drawn); equal scores go by doc_id.  Null, empty and wordless texts
    weigh 0 and are never drawn; without target texts, all weights come from
    how common a document's n-grams are.  Other columns of ``docs`` are left
    out.  Repeated rows are weighed and drawn one by one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    weighed = weigh(rows, bucket_gains(rows, target.select(F.col(text).alias("text"))))
    stored = scratch_path(spark, "importance")
    weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).write.parquet(stored)
    scored = spark.read.parquet(stored).withColumn("able", F.col("n_words") >= least_words)
    drawn = scored.where("able").count() * percent // 100
    placed = global_position(scored, [F.col("able").desc(), F.col("score").desc(), F.col("doc_id").asc()], "place")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
