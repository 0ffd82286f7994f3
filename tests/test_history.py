import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake import specs as S
from shoplake.operators.history import scd2_merge, reduce_batches, expand_multiplicity, START, END, ACTIVE
from shoplake.plans.silver import build_history, history_input
from tests import brute


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _naive(ts):
    return ts.replace(tzinfo=None) if isinstance(ts, dt.datetime) and ts.tzinfo else ts


def _counter(df, cols):
    return Counter(tuple(_naive(r[c]) for c in cols) for r in df.collect())


@pytest.mark.parametrize("spec", S.HISTORY_TABLES, ids=lambda s: s.name)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_replay_matches_batch_by_batch_model(spark, small_dir, odd_dir, spec, which):
    data_dir = small_dir if which == "small" else odd_dir
    landed = history_input(spark, data_dir, spec)
    got = build_history(landed, spec)
    cols = spec.columns
    want = brute.history([{k: _naive(v) for k, v in r.items()} for r in _rows(landed)],
                         list(spec.keys), cols, list(spec.tracked), dedup=spec.dedup,
                         latest_col=spec.change_col if spec.latest_per_key else None)
    assert _counter(got, cols + [START, END, ACTIVE]) == want


def test_null_safe_customers_matches_model(spark, odd_dir):
    spec = S.CUSTOMERS
    landed = history_input(spark, odd_dir, spec)
    got = build_history(landed, spec, null_safe=True)
    want = brute.history([{k: _naive(v) for k, v in r.items()} for r in _rows(landed)],
                         list(spec.keys), spec.columns, list(spec.tracked), dedup=True,
                         latest_col="updated_at", null_safe=True)
    assert _counter(got, spec.columns + [START, END, ACTIVE]) == want


def _toy(spark, rows):
    return spark.createDataFrame(rows, "k long, a string, b long, batch_date date")


def test_transition_cases(spark):
    d1, d2 = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    t1, t2 = dt.datetime(2024, 6, 1, 6), dt.datetime(2024, 6, 2, 6)
    rows = [
        (1, "x", 1, d2),                      # new key
        (2, "x", 1, d1), (2, "x", 1, d2),     # unchanged
        (3, "x", 1, d1), (3, "y", 2, d2),     # changed
        (4, None, 1, d1), (4, "y", 1, d2),    # only a NULL changes: no change
        (5, None, 1, d1), (5, "y", 2, d2),    # NULL and another change
        (6, "x", 1, d1),                      # absent from the later batch
        (None, "x", 1, d1), (None, "x", 1, d2),  # NULL key: inserted every time
        (9, "x", 1, d2), (9, "y", 2, d2),     # two versions of a new key
    ]
    df = _toy(spark, rows)
    got = build_from(df, dedup=False)
    want = Counter({
        (1, "x", 1, t2, t2, True): 1,
        (2, "x", 1, t1, t1, True): 1,
        (3, "x", 1, t1, t2, False): 1, (3, "y", 2, t2, t2, True): 1,
        (4, None, 1, t1, t1, True): 1,
        (5, None, 1, t1, t2, False): 1, (5, "y", 2, t2, t2, True): 1,
        (6, "x", 1, t1, t1, True): 1,
        (None, "x", 1, t1, t1, True): 1, (None, "x", 1, t2, t2, True): 1,
        (9, "x", 1, t2, t2, True): 1, (9, "y", 2, t2, t2, True): 1,
    })
    assert got == want


def build_from(df, dedup, null_safe=False):
    from shoplake.operators.history import replay_history
    h = replay_history(df, ["k"], ["k", "a", "b"], ["a", "b"], dedup=dedup,
                       latest_col=None, null_safe=null_safe)
    return _counter(h, ["k", "a", "b", START, END, ACTIVE])


def test_copies_kept_or_dropped(spark):
    d1 = dt.date(2024, 6, 1)
    t1 = dt.datetime(2024, 6, 1, 6)
    df = _toy(spark, [(8, "x", 1, d1), (8, "x", 1, d1)])
    assert build_from(df, dedup=True) == Counter({(8, "x", 1, t1, t1, True): 1})
    assert build_from(df, dedup=False) == Counter({(8, "x", 1, t1, t1, True): 2})


def test_older_row_supersedes_newer(spark):
    d1, d2 = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    t1, t2 = dt.datetime(2024, 6, 1, 6), dt.datetime(2024, 6, 2, 6)
    df = _toy(spark, [(7, "y", 2, d1), (7, "x", 1, d2)])
    assert build_from(df, dedup=True) == Counter({(7, "y", 2, t1, t2, False): 1,
                                                  (7, "x", 1, t2, t2, True): 1})


def test_merge_batch_by_batch_equals_replay(spark, small_dir):
    """Applying batches one at a time with scd2_merge gives the replayed history."""
    spec = S.ORDER_ITEMS
    landed = history_input(spark, small_dir, spec).where(F.col("batch_date") <= dt.date(2024, 6, 5))
    cols = spec.columns
    dates = sorted(r[0] for r in landed.select("batch_date").distinct().collect())
    current = None
    closed = []
    for d in dates:
        batch = reduce_batches(landed.where(F.col("batch_date") == d), list(spec.keys), cols,
                               dedup=True, latest_col="updated_at")
        batch = expand_multiplicity(batch).select(*cols)
        run = F.lit(dt.datetime.combine(d, dt.time(6)))
        if current is None:
            current = batch.withColumn(START, run)
        else:
            c, current = scd2_merge(current, batch, list(spec.keys), list(spec.tracked), run)
            closed.append(c)
        current = current.cache()
    from functools import reduce as _r
    allrows = _r(lambda a, b: a.unionByName(b), closed,
                 current.withColumn(END, F.col(START)).withColumn(ACTIVE, F.lit(True)))
    want = build_history(landed, spec)
    names = cols + [START, END, ACTIVE]
    assert _counter(allrows.select(*names), names) == _counter(want, names)
