"""Nearest neighbours by cosine with vantage-point trees.

Rows are dealt over shards of bounded size.  Each shard gets a vantage-point
tree over unit vectors, on which Euclidean distance is a metric that orders
like the cosine.  A search visits the far side of a ball only if the triangle
inequality leaves room for a nearer vector; ``relaxation`` below one shrinks
that room and trades recall for speed, and one restores exact search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

LEAF_ROWS = 256
# Cosines that agree to so many decimals are ties; their last digits depend on rounding.
TIE_DECIMALS = 12


def usable(vector: str) -> Column:
    """True for a vector that has a direction and only finite components."""
    c = F.col(vector)
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(c.isNotNull() & finite & F.exists(c, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


class VantageTree:
    """Balls around vantage points; a leaf holds up to ``LEAF_ROWS`` rows."""

    def __init__(self, units: np.ndarray, rows: np.ndarray | None = None, seed: int = 1):
        self.units = units
        rows = np.arange(len(units)) if rows is None else rows
        self.rows, self.inner = rows, None
        if len(rows) <= LEAF_ROWS:
            return
        self.point = units[rows[seed * 7919 % len(rows)]]
        away = distance(units[rows], self.point[None])[:, 0]
        self.radius = float(np.median(away))
        within = away <= self.radius
        if within.all():  # more than half of the rows lie on the border
            within = away < self.radius
        if not within.any():
            return
        self.inner = VantageTree(units, rows[within], seed + 1)
        self.outer = VantageTree(units, rows[~within], seed + 1)

    def search(self, queries: np.ndarray, which: np.ndarray, best: Best, relaxation: float) -> None:
        if not len(which):
            return
        if self.inner is None:
            for start in range(0, len(self.rows), 4096):
                best.offer(which, self.rows[start:start + 4096], queries[which] @ self.units[self.rows[start:start + 4096]].T)
            return
        away = distance(queries[which], self.point[None])[:, 0]
        within = away <= self.radius
        self.inner.search(queries, which[within], best, relaxation)
        self.outer.search(queries, which[~within], best, relaxation)
        room = np.abs(away - self.radius) <= relaxation * best.reach(which)
        self.outer.search(queries, which[within & room], best, relaxation)
        self.inner.search(queries, which[~within & room], best, relaxation)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


class Best:
    """The greatest cosines found so far for each query, and their rows.  Ties go
    to the row that comes first."""

    def __init__(self, queries: int, keep: int):
        self.cosines = np.full((queries, keep), -np.inf)
        self.rows = np.full((queries, keep), -1, dtype=np.int64)

    def offer(self, which: np.ndarray, rows: np.ndarray, cosines: np.ndarray) -> None:
        keep = self.rows.shape[1]
        cosines = np.concatenate([self.cosines[which], cosines], axis=1)
        found = np.concatenate([self.rows[which], np.broadcast_to(rows, (len(which), len(rows)))], axis=1)
        top = np.lexsort((found, -np.round(cosines, TIE_DECIMALS)), axis=1)[:, :keep]
        self.cosines[which] = np.take_along_axis(cosines, top, axis=1)
        self.rows[which] = np.take_along_axis(found, top, axis=1)

    def reach(self, which: np.ndarray) -> np.ndarray:
        """Distance to the farthest of the kept rows; without limit until enough are found."""
        least = self.cosines[which].min(axis=1)
        return np.where(np.isinf(least), np.inf, np.sqrt(np.maximum(0.0, 2.0 - 2.0 * least)))


def smallest_ids(rows: DataFrame, keep: int) -> DataFrame:
    """One row per distinct vector with its ``keep`` smallest ids.

    Copies are thinned within each task first, so a vector that fills a third
    of the table reaches the shuffle a few times per task only.
    """
    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch.columns, names=["id", "vector"]).to_pandas()
            table["key"] = [v.tobytes() for v in table["vector"]]
            ids = table.sort_values("id").groupby("key", sort=False).agg(ids=("id", lambda x: list(x[:keep])), vector=("vector", "first"))
            yield pa.RecordBatch.from_arrays([pa.array(ids["ids"], pa.list_(pa.int64())), pa.array(ids["vector"], pa.list_(pa.float64()))],
                                             names=["ids", "vector"])

    thinned = rows.mapInArrow(thin, "ids array<long>, vector array<double>")
    return (thinned.groupBy("vector")
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, keep).alias("ids")))


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 5, relaxation: float = 0.7,
            id_column: str = "vec_id", vector: str = "embedding",
            shard_rows: int = 20_000, query_rows: int = 4_000) -> DataFrame:
    """The ``k`` nearest candidates of each query, never the row itself.

    Columns: query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id.  Null or zero vectors and those
    with null or non-finite components take no part, and vectors meet only
    those of their own length.  Every task holds one shard and one group of
    queries, both of bounded size.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return df.where(usable(vector)).select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    distinct = smallest_ids(prepared(candidates), k + 1)
    shards = max(1, -(-candidates.count() // shard_rows))
    groups = max(1, -(-queries.count() // query_rows))
    key = [F.size("vector").alias("width"), "shard", "queries"]
    left = (distinct.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)))
            .withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    right = (prepared(queries).withColumn("queries", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if rows.num_rows and asked.num_rows:
            rows = rows.take(pc.sort_indices(pc.list_element(rows["ids"], 0)))
            units = unit(matrix(rows["vector"].combine_chunks()))
            wanted = unit(matrix(asked["vector"].combine_chunks()))
            ids, query_ids = rows["ids"].to_pylist(), asked["id"].to_pylist()
            best = Best(len(wanted), min(k + 1, len(units)))
            VantageTree(units).search(wanted, np.arange(len(wanted)), best, relaxation)
            for i, found in enumerate(best.rows):
                found = found[found >= 0]
                scores = (units[found] * wanted[i]).sum(axis=1)
                near = sorted((-round(s, TIE_DECIMALS), j, s) for s, r in zip(scores.tolist(), found.tolist()) for j in ids[r] if j != query_ids[i])[:k]
                out["query_id"] += [query_ids[i]] * len(near)
                out["vec_id"] += [j for _, j, _ in near]
                out["score"] += [s for _, _, s in near]
        return pa.table({n: pa.array(v, t) for (n, v), t in zip(out.items(), (pa.int64(), pa.int64(), pa.float64()))})

    found = (left.select("ids", "vector", *key).groupBy("width", "shard", "queries")
             .cogroup(right.select("id", "vector", *key).groupBy("width", "shard", "queries"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = W.partitionBy("query_id").orderBy(F.desc(F.round("score", TIE_DECIMALS)), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
