"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Such words differ little in how often they use each letter: the
squared distance of their letter counts is 1 or 2.  Blocked matrix products
give these distances for whole blocks of words at once, and only pairs that
pass are compared letter by letter.

One change leaves either the first or the second half of a word as it was, so
words meet in blocks of equal halves and adjacent lengths, and the work grows
with the words and not with their square.  Blocks of many words are parted into tiles
that meet in pairs, each pair in a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import release_memory
from shoplake.session import checkpoint_dir, scratch_path

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[a-z\u00C0-\u00FF]++"
TILE_WORDS = 4_096
BLOCK_WORDS = 256  # rows of one matrix product
# Column of each letter, by its Latin-1 code, in a table of letter counts.
KINDS = [*range(0x61, 0x7B), *range(0xC0, 0x100)]
KIND_OF = np.zeros(256, dtype=np.int64)
KIND_OF[KINDS] = range(len(KINDS))


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row for each run of letters of the text, lower-cased
    in A-Z only, in ``run`` in place of the text."""
    others = [c for c in docs.columns if c != text]
    lowered = F.translate(F.col(text), CAPITALS, SMALL)
    return docs.select(*others, F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("run"))


def with_slips(doc_id: Column, run: Column, one_in: int = 97) -> Column:
    """``run``, where one in ``one_in`` runs lacks a letter, chosen by a hash of
    document and run."""
    slip = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run))
    at = (slip % F.length(run)).cast("int")
    return F.when(slip % one_in == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def word_counts(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """word and n for the words of that length that occur that often."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def meeting_groups(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """A row for each group in which a word is compared: word, n, task, side,
    own and tile.

    The words of length b and b + 1 meet where they share their first b // 2
    letters (side 0) or their last b - b // 2 (side 1).  ``own`` marks those of
    length b.  A group of two tiles tells them apart by ``tile``; pairs within
    a tile belong to that tile's own group, where it is null.
    """
    length, half = F.length("word"), F.floor(F.col("b") / 2).cast("int")
    sides = F.array(F.struct(F.lit(0).alias("side"), F.substring(F.col("word"), F.lit(1), half).alias("part")),
                    F.struct(F.lit(1).alias("side"), F.substring(F.col("word"), length - F.col("b") + half + 1, length).alias("part")))
    keyed = (words.select("word", "n", F.explode(F.array(length - 1, length)).alias("b"))
             .select("word", "n", "b", F.explode(sides).alias("x")).select("word", "n", "b", "x.side", "x.part"))
    key = ["b", "side", "part"]
    large = (keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > tile_words)
             .select(*key, F.ceil(F.col("words") / tile_words).cast("int").alias("tiles")))
    tiles = F.coalesce("tiles", F.lit(1))
    tiled = keyed.join(large, key, "left").withColumn("mine", F.pmod(F.xxhash64("word"), tiles).cast("int"))
    return (tiled.withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
            .select("word", "n", F.concat_ws(" ", "b", "side", F.least("mine", "other"), F.greatest("mine", "other"), "part").alias("task"),
                    "side", (length == F.col("b")).alias("own"),
                    F.when(F.col("mine") != F.col("other"), F.col("mine") > F.col("other")).alias("tile")))


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters of the words in a row, each word's start and its length."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


def one_change(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether one change turns each row of letters ``short`` into that of
    ``long``, which is as wide or one letter wider."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + behind >= short.shape[1]


def near_rows(words: list[str], group: np.ndarray, side: np.ndarray, own: np.ndarray, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of near words of one group, where the rows of a
    group follow each other."""
    letters, first, length = letters_of(words)
    row = np.repeat(np.arange(len(words)), length)
    counts = np.bincount(row * len(KINDS) + KIND_OF[letters], minlength=len(words) * len(KINDS))
    counts = counts.reshape(len(words), len(KINDS)).astype(np.float32)
    squares = (counts**2).sum(axis=1)
    group_end = np.searchsorted(group, group, side="right")
    found = []
    for start in range(0, len(words), BLOCK_WORDS):
        end = min(start + BLOCK_WORDS, len(words))
        last = group_end[end - 1]
        distance = squares[start:end, None] + squares[start:last] - 2 * (counts[start:end] @ counts[start:last].T)
        i, j = np.nonzero(distance <= 2)
        i, j = i + start, j + start
        fits = (i < j) & (group[i] == group[j]) & (own[i] | own[j]) & ((tile[i] < 0) | (tile[i] != tile[j]))
        found.append(np.stack([i[fits], j[fits]]))
    i, j = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
    i, j = np.where(length[i] <= length[j], i, j), np.where(length[i] <= length[j], j, i)
    near = np.zeros(len(i), dtype=bool)
    for short, long in np.unique(np.stack([length[i], length[j]]), axis=1).T:
        at = np.flatnonzero((length[i] == short) & (length[j] == long))
        a = letters[first[i[at], None] + np.arange(short)]
        b = letters[first[j[at], None] + np.arange(long)]
        # Pairs that share both halves are those of the first half's group.
        repeated = (side[i[at]] == 1) & (a[:, :short // 2] == b[:, :short // 2]).all(axis=1)
        near[at] = one_change(a, b) & ~repeated
    return i[near], j[near]


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches in tables that never part a group."""
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if kept is None else pa.concat_tables([kept, table])
        cut = pc.index(table["task"], table["task"][-1]).as_py()
        if cut:
            yield table.slice(0, cut)
        kept = table.slice(cut)
    if kept is not None:
        yield kept


def near_words(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Each pair of near words once: a, b and their counts n_a and n_b."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            group = table["task"].combine_chunks().dictionary_encode().indices.to_numpy()
            tile = pc.fill_null(table["tile"].cast(pa.int8()), -1).to_numpy()
            i, j = near_rows(table["word"].to_pylist(), group, table["side"].to_numpy(), table["own"].to_numpy(), tile)
            ends = [table[c].take(pa.array(k)).combine_chunks() for c in ("word", "n") for k in (i, j)]
            yield pa.RecordBatch.from_arrays(ends, names=["a", "b", "n_a", "n_b"])
        release_memory()

    return (meeting_groups(words, tile_words).repartition("task").sortWithinPartitions("task")
            .mapInArrow(compare, "a string, b string, n_a long, n_b long"))


def roots(forms: DataFrame) -> DataFrame:
    """word and root for words with a form: where forms lead to in the end.

    Every round doubles the steps taken.  A form occurs at least twice as often
    as its word, so no chain is longer than the logarithm of the commonest
    word's count, and a few rounds do.
    """
    checkpoint_dir(forms.sparkSession)
    at = forms.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = at.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        at = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return at


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The words of all texts with the word that each is a variant of.

    Columns: word, form, root, n, n_near and form_n.  The form is the
    commonest near word (ties: first in code-point order) if it occurs at
    least ``times`` as often as the word, else null; the root is where forms
    lead to in the end, the word itself if it has none.  One in 97 runs of
    letters is read with a letter missing, so that variants of every word can
    be studied.  Null texts and texts without letters have no words, repeated
    rows count each time, and other columns of ``docs`` play no part.
    """
    spark = docs.sparkSession
    runs = letter_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    stored = scratch_path(spark, "words")
    word_counts(runs.select(with_slips(F.col("doc_id"), F.col("run")).alias("word")), least_letters, least_count).write.parquet(stored)
    words = spark.read.parquet(stored)

    near = near_words(words)
    other = lambda word, n: F.struct((-F.col(n)).alias("less"), F.col(word).alias("form"))
    best = (near.select(F.explode(F.array(F.struct(F.col("a").alias("word"), other("b", "n_b").alias("near")),
                                          F.struct(F.col("b").alias("word"), other("a", "n_a").alias("near")))).alias("x"))
            .select("x.*").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best")))
    enough = -F.col("best.less") >= times * F.col("n")
    formed = scratch_path(spark, "forms")
    (words.join(best, "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"),
             F.when(enough, -F.col("best.less")).alias("form_n")).write.parquet(formed))
    forms = spark.read.parquet(formed)
    return (forms.join(roots(forms), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
