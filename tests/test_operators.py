"""Operators checked against brute-force versions on small built inputs."""

import datetime as dt
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from shoplake.functions.columns import batch_date, parse_review_date
from shoplake.operators.graph import bipartite_components, pagerank
from shoplake.operators.ranking import global_position


def test_bipartite_components_match_union_find(spark):
    edges = [(1, "a"), (2, "a"), (3, "b"), (4, "c"), (4, "b"), (5, "d"), (6, None), (None, "e")]
    df = spark.createDataFrame(edges, "l long, r string")
    got = {(r.side, r.node): r.component for r in bipartite_components(df, "l", "r").collect()}
    assert got == {("left", "1"): 1, ("left", "2"): 1, ("right", "a"): 1,
                   ("left", "3"): 3, ("left", "4"): 3, ("right", "b"): 3, ("right", "c"): 3,
                   ("left", "5"): 5, ("right", "d"): 5}


def test_pagerank_matches_power_iteration(spark):
    nodes = [1, 2, 3, 4, 5]
    und = {(1, 2): 3.0, (2, 3): 1.0, (1, 3): 2.0, (3, 4): 1.0}   # node 5 has no edges
    edges = [(a, b, w) for (a, b), w in und.items()] + [(b, a, w) for (a, b), w in und.items()]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame([(n,) for n in nodes], "node long"),
                                            spark.createDataFrame(edges, "src long, dst long, w double"),
                                            rounds=20).collect()}
    n = len(nodes)
    rank = {v: 1 / n for v in nodes}
    W = Counter()
    for a, b, w in edges:
        W[a] += w
    for _ in range(20):
        dangling = sum(rank[v] for v in nodes if W[v] == 0)
        new = {}
        for v in nodes:
            inflow = sum(rank[a] * w / W[a] for a, b, w in edges if b == v)
            new[v] = 0.15 / n + 0.85 * (inflow + dangling / n)
        rank = new
    assert all(abs(got[v] - rank[v]) < 1e-9 for v in nodes)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_global_position_is_the_sorted_index(spark):
    rnd = random.Random(5)
    vals = [(i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(vals, "id long, v long")
    got = {r.id: r.pos for r in global_position(df, [F.col("v").desc(), F.col("id")], partitions=7).collect()}
    want = {i: p for p, (i, _) in enumerate(sorted(vals, key=lambda t: (-t[1], t[0])))}
    assert got == want


def test_batch_date_and_review_date_parsing(spark):
    # Made-up file names and date texts, including malformed ones.
    files = ["order_items_12062025.json", "customers_01062024.json", "a_b_31022024.json",
             "orders_1206202.json", "orders_12062025.csv", None]
    got = [r[0] for r in spark.createDataFrame([(f,) for f in files], "f string")
           .select(batch_date("f")).collect()]
    assert got == [dt.date(2025, 6, 12), dt.date(2024, 6, 1), None, None, None, None]
    texts = [" 2024-02-29 ", "2023-02-29", "2024-03-05T10:11:12Z", "05/03/2024", "31/02/2024",
             "", None, "March 5", "2024/03/05"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_review_date("t")).collect()]
    assert got == [dt.date(2024, 2, 29), None, dt.date(2024, 3, 5), dt.date(2024, 3, 5), None,
                   None, None, None, None]
