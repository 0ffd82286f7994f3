"""Documents whose word n-grams overlap, by an exact Jaccard join.

A document is the set of its distinct n-grams.  Documents that may be similar
are gathered in blocks; a block is laid out in tiles of limited size by the
sizes of its sets, and only tiles whose sizes allow the similarity meet in a
task.  There, hashed bitmaps bound every overlap from above by counting bits,
and the pairs that are left are decided by intersecting the sorted arrays.

Blocks come from signatures of small parts of a set.  Two sets of the wanted
similarity differ in so few n-grams that all of their parts differ less than
once in ten million pairs.  Parts of one or two n-grams do not count: phrases
that unrelated texts share would join ever larger blocks as a corpus grows.
Very small sets have a signature for everything
that a similar set may share with them, which misses none.
"""

from __future__ import annotations

import hashlib
import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import broadcast_few, release_memory, text_of
from shoplake.operators.graph import connected_components
from shoplake.session import scratch_path

FIRST_BAND = 7          # smaller sets meet by what they may share with each other
LEAST_IN_PART = 3       # one or two n-grams are common to many unrelated texts
BITMAP_BITS = 4096
REMEMBERED_WORDS = 400_000
ODD = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> SHIFT)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams.  Only A-Z is lower-cased
    and only ASCII white space parts words, as bytes do both; a shorter text
    is one n-gram."""
    words = text_of(text).encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(n, len(ids))
    out = np.full(len(ids) - width + 1, width, dtype=np.uint64)
    for j in range(width):
        out = mix(out * ODD + ids[j:len(ids) - width + 1 + j])
    return np.unique(out)


def parts_needed(similarity: float, missed: float = 1e-8) -> int:
    """Parts of which at least one is equal in two sets of this similarity, and
    holds enough n-grams to count, but for a share ``missed`` of pairs."""
    def equal(grams: float) -> float:
        """Chance of such a part where one holds this many n-grams on average."""
        union = grams * 2 / (1 + similarity)
        both = union * similarity
        too_few = sum(math.exp(-both) * both**k / math.factorial(k) for k in range(LEAST_IN_PART))
        return math.exp(both - union) * (1 - too_few)

    # The chance is least at an end of what parts hold on average.
    return math.ceil(math.log(missed) / math.log(1 - min(equal(FIRST_BAND), equal(FIRST_BAND / 2 * similarity))))


def shared_signatures(grams: np.ndarray, similarity: float) -> np.ndarray:
    """Signatures of all subsets that a similar set may have in common with this one."""
    least = max(1, math.ceil(similarity * len(grams) - 1e-9))
    mixed = mix(grams ^ ODD)
    sums = [mixed[list(kept)].sum(dtype=np.uint64) for n in range(least, len(grams) + 1) for kept in combinations(range(len(grams)), n)]
    return mix(np.array(sums, dtype=np.uint64) * ODD - np.uint64(1))


def part_signatures(grams: np.ndarray, similarity: float, wanted_parts: int) -> np.ndarray:
    """Signatures by which similar sets meet: those of the set's own size band
    and, near its upper end, of the next one."""
    size, out = len(grams), []
    if 0 < size < FIRST_BAND:
        out.append(shared_signatures(grams, similarity))
    band = int(np.log2(size / FIRST_BAND)) if size >= FIRST_BAND else -1
    for b in (band, band + 1):
        if b < 0 or size < similarity * FIRST_BAND * 2**b:
            continue
        parts = 2 ** (b + 1)
        rounds = -(-wanted_parts // parts)
        seeds = np.arange(1, rounds + 1, dtype=np.uint64)[:, None] * ODD
        mixed = mix(grams[None, :] ^ seeds)
        part = (mixed >> SHIFT) % np.uint64(parts) + np.arange(rounds, dtype=np.uint64)[:, None] * np.uint64(parts)
        wanted = part < wanted_parts
        sums = np.zeros(wanted_parts, dtype=np.uint64)
        np.add.at(sums, part[wanted].astype(np.int64), mix(mixed[wanted]))
        filled = np.flatnonzero(np.bincount(part[wanted].astype(np.int64), minlength=wanted_parts) >= LEAST_IN_PART)
        out.append(mix(sums[filled] * ODD + (filled + b * wanted_parts).astype(np.uint64)))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def sketches(docs: DataFrame, n: int, similarity: float) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and parts."""
    wanted = parts_needed(similarity)

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t, n, hashes) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([part_signatures(s, similarity, wanted).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "parts"])
        del hashes
        release_memory()

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, parts array<long>")


def shingle_bytes(docs: DataFrame, n: int) -> DataFrame:
    """``docs`` (doc_id, text first) with text replaced by its packed set."""
    names = ["doc_id", "grams", *docs.columns[2:]]

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            grams = pa.array([shingle_set(t, n, hashes).tobytes() for t in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), grams, *batch.columns[2:]], names=names)
        del hashes
        release_memory()

    from pyspark.sql.types import BinaryType, StructField, StructType
    fields = docs.schema.fields
    return docs.mapInArrow(run, StructType([fields[0], StructField("grams", BinaryType()), *fields[2:]]))


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    bits = np.zeros((len(sets), BITMAP_BITS), dtype=np.uint8)
    for i, s in enumerate(sets):
        bits[i, (s % np.uint64(BITMAP_BITS)).astype(np.int64)] = 1
    return np.packbits(bits, axis=1).view(np.uint64)


def links(ids: list[int], sets: list[np.ndarray], cells: np.ndarray, copies: np.ndarray, percent: int) -> list[tuple[int, int, int]]:
    """For each set of a task that is similar to others there: its id, the id
    that stands for all sets connected with it, and its number of links, where
    a set counts as often as it has ``copies``.  ``cells`` tells two tiles
    apart; pairs within one of them belong to that tile's own task."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    maps = bitmaps(sets)
    held = np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    # N-grams by number, so that a table of marks tells which ones a set has.
    names, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(numbers.astype(np.int32), np.cumsum(sizes)[:-1])
    marks = np.zeros(len(names), dtype=bool)
    group, count = np.arange(len(sets)), np.zeros(len(sets), dtype=np.int64)
    one_tile = not cells.any()
    for i in range(len(sets)):
        later = np.arange(i + 1, len(sets))
        later = later[one_tile | (cells[later] != cells[i])]
        later = later[100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i])]
        if not len(later):
            continue
        # Each bit that only one set has stands for an n-gram the other lacks.
        bits = np.bitwise_count(maps[later] & maps[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[i] - (held[i] - bits), sizes[later] - (held[later] - bits))
        later = later[(100 + percent) * most >= percent * (sizes[i] + sizes[later])]
        if not len(later):
            continue
        marks[numbered[i]] = True
        both = np.array([np.count_nonzero(marks[numbered[j]]) for j in later.tolist()], dtype=np.int64)
        marks[numbered[i]] = False
        linked = later[(100 + percent) * both >= percent * (sizes[i] + sizes[later])]
        if len(linked):
            count[i] += copies[linked].sum()
            count[linked] += copies[i]
            joined = np.unique(group[linked])
            if len(joined) > 1 or joined[0] != group[i]:
                group[np.isin(group, joined)] = group[i]
    return [(ids[i], ids[group[i]], int(count[i])) for i in np.flatnonzero(count).tolist()]


def similar_groups(docs: DataFrame, percent: int = 85, n: int = 4, doc_id: str = "doc_id", text: str = "text",
                   tile_sets: int = 1_000) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Columns: doc_id, n_shingles, component_id, the smallest doc_id that links
    lead to, and n_links, the number of other documents that are this similar.
    A text without words is linked with nothing.  Equal sets are compared
    once, for the smallest of their ids.
    """
    spark, similarity = docs.sparkSession, percent / 100
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    stored = scratch_path(spark, "sketches")
    sketches(rows, n, similarity).write.parquet(stored)
    sketch = spark.read.parquet(stored)
    first = sketch.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))

    # Dealt out by part once, for the count and for the join with it.
    parts = (sketch.where(F.size("parts") > 0).join(first, F.col("doc_id") == F.col("first_id"), "left_semi")
             .select("doc_id", F.explode("parts").alias("part")).repartition("part"))
    shared = parts.groupBy("part").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    near = parts.join(shared, "part").where("doc_id != least").select(F.col("doc_id").alias("src"), F.col("least").alias("dst"))
    blocks = connected_components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))

    found = scratch_path(spark, "links")
    tiled = tiles(blocks.join(sketch.select("doc_id", "n_shingles"), "doc_id"), similarity, tile_sets)
    copied = first.where("copies > 1").select(F.col("first_id").alias("doc_id"), "copies")
    tiled = tiled.join(copied, "doc_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    # Most texts are in no block; they are left out before the others are shuffled.
    met = rows.join(broadcast_few(blocks.select("doc_id")), "doc_id", "left_semi")
    sets = shingle_bytes(met.join(tiled, "doc_id").select("doc_id", "text", "block", "tasks", "copies"), n)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        grams = [np.frombuffer(g, dtype=np.uint64) for g in table["grams"].to_pylist()]
        got = links(table["doc_id"].to_pylist(), grams, table["place"].to_numpy(), table["copies"].to_numpy(), percent)
        return pa.table({name: pa.array([row[k] for row in got], pa.int64()) for k, name in enumerate(("src", "dst", "links"))})

    (sets.select("doc_id", "grams", "block", "copies", F.explode("tasks").alias("task"))
     .select("doc_id", "grams", "block", "copies", "task.first", "task.second", "task.place")
     .groupBy("block", "first", "second").applyInArrow(compare, "src long, dst long, links long").write.parquet(found))
    linked = spark.read.parquet(found)
    groups = connected_components(linked.where("src != dst").select("src", "dst")).select(F.col("node").alias("first_id"), "component")
    counts = linked.groupBy(F.col("src").alias("first_id")).agg(F.sum("links").alias("links"))
    named = (first.join(groups, "first_id", "left").join(counts, "first_id", "left")
             .select("set_key", F.coalesce("component", "first_id").alias("component_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (sketch.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def tiles(members: DataFrame, similarity: float, tile_sets: int) -> DataFrame:
    """For each member of a block, the tasks it takes part in.

    A small block is one tile.  A larger one is parted by set size, in bands
    so wide that similar sets lie in the same or the next one, and each band
    by a hash of the id into tiles of about ``tile_sets``.  A task is a pair
    of tiles; ``place`` is 0 in its first tile and 1 in its second.
    """
    band = F.floor(F.log("n_shingles") / -F.log(F.lit(similarity)) + 1e-9).cast("int")
    whole = members.groupBy("block").agg(F.count(F.lit(1)).alias("sets"))
    placed = members.join(whole, "block").withColumn("band", F.when(F.col("sets") <= tile_sets, 0).otherwise(band))
    bands = (placed.groupBy("block", "band").agg(F.ceil(F.count(F.lit(1)) / tile_sets).cast("int").alias("tiles"))
             .groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("band", "tiles"))).alias("tiles")))
    tile = lambda b, i: F.struct(b.alias("band"), i.cast("int").alias("tile"))
    own = F.pmod(F.xxhash64("doc_id"), F.element_at("tiles", F.col("band"))).cast("int")
    count = lambda b: F.coalesce(F.try_element_at("tiles", b), F.lit(0))
    every = lambda b: F.when(count(b) > 0, F.sequence(F.lit(0), count(b) - 1)).otherwise(F.expr("cast(array() as array<int>)"))
    here, below, above = F.col("band"), F.col("band") - 1, F.col("band") + 1
    me = tile(here, F.col("own"))
    task = lambda a, b, place: F.struct(a.alias("first"), b.alias("second"), place.cast("int").alias("place"))
    tasks = F.concat(
        F.transform(every(here), lambda i: F.when(i >= F.col("own"), task(me, tile(here, i), F.lit(0)))
                    .otherwise(task(tile(here, i), me, F.lit(1)))),
        F.transform(every(above), lambda i: task(me, tile(above, i), F.lit(0))),
        F.transform(every(below), lambda i: task(tile(below, i), me, F.lit(1))))
    return placed.join(bands, "block").withColumn("own", own).select("doc_id", "block", tasks.alias("tasks"))
