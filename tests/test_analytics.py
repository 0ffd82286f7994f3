"""Queries without a plain SQL statement, checked against brute force,
error bounds or held-out accuracy."""

import math
import os
from collections import Counter, defaultdict

import pytest

from shoplake.plans import graphs, sales
from tests.conftest import data_root
from tests.oracle_compare import duck

SETS = ["sf0.001", "odd"]


def _dir(which):
    return os.path.join(data_root(), which)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return groups


@pytest.mark.parametrize("which", SETS)
def test_identity_resolution_matches_union_find(spark, which):
    con = duck(_dir(which))
    rows = con.execute("SELECT customer_id, lower(trim(email)) FROM customers WHERE customer_id IS NOT NULL").fetchall()
    edges = [(("c", c), ("e", e)) for c, e in rows if e]
    groups = _components(edges + [(("c", c), ("c", c)) for c, _ in rows])
    want = {}
    for g in groups.values():
        ids = sorted(x[1] for x in g if x[0] == "c")
        for i in ids:
            want[i] = (ids[0], len(ids))
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in graphs.customer_identity_resolution(spark, _dir(which)).collect()}
    assert got == want


@pytest.mark.parametrize("which", SETS)
def test_supplier_components_match_union_find(spark, which):
    con = duck(_dir(which))
    rows = con.execute("SELECT supplier_id, product_id FROM product_suppliers "
                       "WHERE supplier_id IS NOT NULL AND product_id IS NOT NULL").fetchall()
    groups = _components([(("supplier", s), ("product", p)) for s, p in rows])
    want = {}
    for g in groups.values():
        comp = min(x[1] for x in g if x[0] == "product")
        np_ = sum(1 for x in g if x[0] == "product")
        ns = sum(1 for x in g if x[0] == "supplier")
        for kind, node in g:
            want[(kind, node)] = (comp, np_, ns)
    got = {(r.node_kind, r.node_id): (r.component_id, r.component_products, r.component_suppliers)
           for r in graphs.supplier_product_components(spark, _dir(which)).collect()}
    assert got == want


SALE_LINES = """
WITH li AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC,
              strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') DESC) = 1),
     lo AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
              strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') DESC) = 1)
SELECT li.order_id, li.product_id, li.price * li.quantity AS amount, lo.customer_id, lo.order_date
FROM li JOIN lo ON li.order_id = lo.order_id
WHERE li.product_id IS NOT NULL AND li.price IS NOT NULL AND li.quantity > 0
"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approximate_aggregates_stay_in_bounds(spark, which):
    con = duck(_dir(which))
    lines = con.execute(SALE_LINES).fetchall()
    # distinct customers per day
    exact = defaultdict(set)
    for (c, d) in con.execute("""SELECT customer_id, CAST(order_date AS DATE) FROM shop_orders
                                 QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
                                 strptime(substr(landing_file, length(landing_file) - 12, 8), '%d%m%Y') DESC) = 1""").fetchall():
        if c is not None:
            exact[d].add(c)
    got = {r.day: r.approx_customers for r in sales.approx_daily_customers(spark, _dir(which)).collect()}
    assert set(got) == set(exact)
    for d, s in exact.items():
        n = len(s)
        assert abs(got[d] - n) <= (1 if n < 20 else 0.05 * n)
    # heavy hitters
    L = len(lines)
    counts = Counter(p for _, p, _, _, _ in lines)
    got = {r.product_id: r.approx_lines for r in sales.approx_heavy_products(spark, _dir(which)).collect()}
    for p, n in counts.items():
        if n >= 0.01 * L:
            assert p in got
        if n < 0.009 * L:
            assert p not in got
    for p, n in got.items():
        assert abs(n - counts[p]) <= 0.001 * L
    # order value quantiles by rank
    orders = defaultdict(lambda: [0, None])
    for o, p, a, c, d in lines:
        orders[o][0] += a
        orders[o][1] = d
    by_month = defaultdict(list)
    for v, d in orders.values():
        by_month[d.date().replace(day=1) if d else None].append(float(v))
    got = {r.month: r for r in sales.approx_order_value_quantiles(spark, _dir(which)).collect()}
    assert set(got) == set(by_month)
    for m, vals in by_month.items():
        vals.sort()
        n = len(vals)
        assert got[m].orders == n
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_sampled_revenue_within_bound(spark):
    which = "sf0.01"
    con = duck(_dir(which))
    rows = con.execute("SELECT CAST(date_trunc('month', updated_at) AS DATE), price * quantity FROM order_items "
                       "WHERE price IS NOT NULL AND quantity IS NOT NULL").fetchall()
    total, sq = defaultdict(float), defaultdict(float)
    for m, a in rows:
        total[m] += float(a)
        sq[m] += float(a) ** 2
    for r in sales.sampled_revenue_estimate(spark, _dir(which)).collect():
        assert abs(r.est_revenue - total[r.month]) <= 4 * math.sqrt(99 * sq[r.month])
        assert r.sampled_lines > 0


def test_key_states(spark):
    """Made-up rows of two sides: copies, NULL keys and values, several rows of a key."""
    from shoplake.plans.reconciliation import key_states
    side = lambda rows: spark.createDataFrame(rows, "k long, v string")
    source = side([(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "x"), (None, "n"), (6, "p"), (6, "q")])
    silver = side([(1, "a"), (2, "b"), (3, None), (5, "x"), (None, "n"), (6, "p")])
    got = {r.k: r.state for r in key_states(source, silver, ["k"], ["k", "v"]).collect()}
    assert got == {1: "equal", 2: "different", 3: "equal", 4: "missing", 5: "gone", None: "equal", 6: "different"}
