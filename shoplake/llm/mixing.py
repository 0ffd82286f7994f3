"""Mixing sources of documents to target weights, by systematic sampling.

A source's target says how many copies of its documents the mix should hold on
average.  These expected copies are summed up along the source's documents
from a random offset, and a document is taken once for every whole number that
its own step crosses.  Copies of a document thus differ from the expected
number by less than one.  As the documents are laid out by length, long and
short ones are taken in the same proportion, and the words that a source gives
stay within about one long document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.ranking import global_position
from shoplake.session import scratch_path

WORDS = r"[^\x20\x09-\x0D]++"
# Offsets are multiples of this, so that sums of whole steps stay exact.
OFFSETS = 1024


def target_sizes(sources: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """``sources`` (source, source_size and more) with ``target``: shares of the
    total size by weight, where no target exceeds ``most_copies`` times its source.

    Weights repeat along the sources in code-point order, null last.  What a
    full source can't take goes to the others by weight until none is full;
    each round is one sum over the small table of sources.
    """
    spark = sources.sparkSession
    cycle = F.array(*[F.lit(w).cast("long") for w in weights])
    stored = scratch_path(spark, "sources")
    (global_position(sources, [F.col("source").asc_nulls_last()], "nth")
     .withColumn("weight", F.element_at(cycle, (F.col("nth") % len(weights) + 1).cast("int")))
     .withColumn("most", F.col("source_size") * most_copies).drop("nth").write.parquet(stored))
    weighted = spark.read.parquet(stored)
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while total:
        taken = F.col("most") <= F.col("weight") * level
        count, given, free = weighted.agg(F.count_if(taken), F.sum(F.when(taken, F.col("most")).otherwise(0)),
                                          F.sum(F.when(taken, 0).otherwise(F.col("weight")))).first()
        if count == full or not free:
            break
        full, level = count, (total - given) / free
    return weighted.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * level)).drop("most", "weight")


def copies(place: Column, step: Column, offset: Column, most_copies: int) -> Column:
    """Whole numbers that the document at ``place`` crosses, each being one copy."""
    crossed = F.floor((place + 1) * step + offset) - F.floor(place * step + offset)
    return F.least(crossed, F.lit(most_copies)).cast("long")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 42,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often each document belongs in the mix.

    Columns: doc_id, source, size (words), source_size, target (words that the
    source should give), copies and taken (words that the document gives).
    Null and empty texts have size 0 and give nothing.  Documents without a
    source are a source of their own.  The same table and seed always give the
    same mix; repeated rows are documents of their own.  Other columns of
    ``docs`` are left out.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "sizes")
    (docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                 F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
     .write.parquet(stored))
    # One sort lays out all sources, so a source of any size is spread over many tasks.
    placed = global_position(spark.read.parquet(stored),
                             [F.col("source").asc_nulls_last(), F.col("size").asc(), F.col("doc_id").asc()], "place")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("start"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(OFFSETS)) / OFFSETS
    step = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = target_sizes(sources, weights, most_copies).withColumn("offset", offset).withColumn("step", step)
    times = copies(F.col("place") - F.col("start"), F.col("step"), F.col("offset"), most_copies)
    return (placed.alias("d").join(known.alias("k"), F.col("d.source").eqNullSafe(F.col("k.source")))
            .select("doc_id", F.col("d.source").alias("source"), "size", "source_size", "target", times.alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))
