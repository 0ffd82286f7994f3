"""Passages of benchmark items inside documents.

Every document is compared with every item through windows as long as the
item.  A window's SimHash is looked up in a multi-index of the items'
fingerprints, which finds all of them within a Hamming radius; the similarity
of the weighted shingles then decides exactly.  Windows that cannot reach the
similarity, as too few of their shingles occur in any item, are passed over
before they are hashed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import release_memory, text_of

WORD = re.compile(r"\w+").findall
FIELDS = "doc_id long, item_id long, first_word int, n_words int, similarity double"
BLOCKS, BLOCK_BITS = 4, 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingles(ids: np.ndarray, k: int) -> np.ndarray:
    """64-bit hashes of each run of ``k`` word ids."""
    out = np.zeros(max(0, len(ids) - k + 1), dtype=np.uint64)
    for j in range(k):
        out = (out ^ ids[j:len(ids) - k + 1 + j]) * MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values stand in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def bit_votes(hashes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def fingerprints(votes: np.ndarray) -> np.ndarray:
    """One row of ``BLOCKS`` 16-bit blocks for each row of 64 summed votes."""
    return np.packbits(votes > 0, axis=1).view("<u2")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard; a shingle weighs as often as it occurs."""
    names, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(where[:len(a)], minlength=len(names)), np.bincount(where[len(a):], minlength=len(names))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """Fingerprints of a bounded block of items.

    By the pigeonhole principle, two fingerprints within ``radius`` agree in
    one of the blocks up to ``radius // BLOCKS`` bits, so each item is filed
    under all block values that near.
    """

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, threshold: float, radius: int):
        self.threshold, self.radius = threshold, radius
        self.words: dict[str, int] = {}
        spelled = []
        for item_id, text in items:
            words = WORD(text_of(text).lower())
            if words:
                spelled.append((item_id, np.array([self.words.setdefault(w, len(self.words) + 1) for w in words], dtype=np.uint64)))
        self.ids = [i for i, _ in spelled]
        self.lengths = np.array([len(w) for _, w in spelled], dtype=np.int64)
        self.size_of = {int(n): min(shingle_words, int(n)) for n in np.unique(self.lengths)}
        self.item_shingles = [shingles(w, self.size_of[len(w)]) for _, w in spelled]
        self.known = {k: np.unique(np.concatenate([s for s, n in zip(self.item_shingles, self.lengths) if self.size_of[int(n)] == k]))
                      for k in set(self.size_of.values())}
        self.known_at = {n: np.unique(np.concatenate([s for s, m in zip(self.item_shingles, self.lengths) if m == n])) for n in self.size_of}
        self.prints = np.concatenate([fingerprints(bit_votes(s).sum(axis=0, keepdims=True)) for s in self.item_shingles]) \
            if spelled else np.zeros((0, BLOCKS), dtype="<u2")
        near = np.array([sum(1 << b for b in bits) for n in range(radius // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)], dtype=np.uint16)
        self.filed = []
        for block in range(BLOCKS):
            keys = (self.prints[:, block, None] ^ near).ravel()
            order = np.argsort(keys, kind="stable")
            starts = np.searchsorted(keys[order], np.arange(2**BLOCK_BITS + 1))
            self.filed.append((starts, (order // len(near)).astype(np.int32)))

    def within_radius(self, print_: np.ndarray) -> np.ndarray:
        found = [items[starts[v]:starts[v + 1]] for v, (starts, items) in zip(print_.tolist(), self.filed)]
        found = np.unique(np.concatenate(found))
        return found[np.bitwise_count(self.prints[found] ^ print_).sum(axis=1) <= self.radius]

    def find(self, text: str) -> list[tuple[int, int, int, float]]:
        """For each item in the text: item id, first word, words and similarity
        of its best window (the first one on ties)."""
        words = np.fromiter(map(self.words.get, WORD(text.lower()), repeat(0)), dtype=np.uint64)
        best: dict[int, tuple[float, int]] = {}
        hashed = {}
        for k, known in self.known.items():
            if len(words) < k:
                continue
            hashes = shingles(words, k)
            held = np.cumsum(np.concatenate([[0], words != 0]))
            whole = np.flatnonzero(held[k:] - held[:-k] == k)
            hit = whole[among(hashes[whole], known)]
            if len(hit):
                hashed[k] = hashes, hit
        for length, k in self.size_of.items():
            if k not in hashed or len(words) < length:
                continue
            hashes, hit = hashed[k]
            n = length - k + 1
            if len(hit) < self.threshold * n - 1e-9:
                continue
            hits = np.zeros(len(hashes) + 1, dtype=np.int64)
            hits[hit[among(hashes[hit], self.known_at[length])] + 1] = 1
            hits = np.cumsum(hits)
            starts = np.flatnonzero(hits[n:] - hits[:-n] >= self.threshold * n - 1e-9)
            for part in np.split(starts, np.flatnonzero(np.diff(starts) > n) + 1):
                for at in range(0, len(part), 4096):
                    self.compare(part[at:at + 4096], hashes, length, n, best)
        return [(self.ids[i], start, int(self.lengths[i]), s) for i, (s, start) in sorted(best.items())]

    def compare(self, starts: np.ndarray, hashes: np.ndarray, length: int, n: int, best: dict) -> None:
        if not len(starts):
            return
        first = starts[0]
        sums = np.cumsum(np.concatenate([np.zeros((1, 64), np.int32), bit_votes(hashes[first:starts[-1] + n])]), axis=0)
        prints = fingerprints(sums[starts - first + n] - sums[starts - first])
        for start, print_ in zip(starts.tolist(), prints):
            for i in self.within_radius(print_).tolist():
                if self.lengths[i] == length and best.get(i, (0.0, 0))[0] < 1.0:
                    s = similarity(hashes[start:start + n], self.item_shingles[i])
                    if s >= self.threshold and s > best.get(i, (0.0, 0))[0]:
                        best[i] = s, start


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, shingle_words: int = 5,
                 radius: int = 19, block_items: int = 2_000, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and item whose passage it holds.

    Columns: doc_id, item_id, first_word and n_words of the best window and
    its similarity.  Words are compared in lower case without punctuation;
    items shorter than a shingle count as one.  Null and empty texts hold and
    match nothing.  Fingerprints of 64 bits differ by more than ``radius`` in
    about one of a thousand passages at the threshold, which are missed.  Items
    are sent to the tasks in blocks of about ``block_items``, with one pass
    over the documents for each block.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = None
    for items in item_blocks(benchmark, block_items, item_id, item_text):
        part = rows.mapInArrow(search_for(items, shingle_words, threshold, radius), FIELDS)
        found = part if found is None else found.unionByName(part)
    return found


def item_blocks(benchmark: DataFrame, block_items: int, item_id: str, item_text: str) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks small enough to send to every task; at least one."""
    blocks = max(1, -(-benchmark.count() // block_items))
    for block in range(blocks):
        yield [tuple(r) for r in benchmark.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)) == block)
               .select(F.col(item_id).cast("long"), item_text).distinct().collect()]


def search_for(items: list[tuple[int, str]], shingle_words: int, threshold: float, radius: int):
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
    names = ["doc_id", "item_id", "first_word", "n_words", "similarity"]

    def search(batches):
        index = ItemIndex(items, shingle_words, threshold, radius)
        for batch in batches:
            hits = [(d, *hit) for d, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for hit in (index.find(t) if t and index.ids else ())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*hits) if hits else [[]] * 5, kinds)], names=names)
        del index
        release_memory()

    return search


def without_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, shingle_words: int = 5,
                         radius: int = 19, block_items: int = 2_000, text: str = "text",
                         item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` less those that hold a passage of any item, with their columns
    as they are.  Rows are judged where they lie, so nothing is shuffled."""
    at = docs.columns.index(text)

    def keep(items):
        def run(batches):
            index = ItemIndex(items, shingle_words, threshold, radius)
            for batch in batches:
                yield batch.filter(pa.array([not (t and index.ids and index.find(t)) for t in batch.column(at).to_pylist()], pa.bool_()))
            del index
            release_memory()
        return run

    for items in item_blocks(benchmark, block_items, item_id, item_text):
        docs = docs.mapInArrow(keep(items), docs.schema)
    return docs
