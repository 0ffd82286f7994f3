"""Random small landings: the one-job replay equals the batch-by-batch model,
including NULL values, NULL keys, copies and several versions per batch."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.operators.history import ACTIVE, END, START, replay_history
from tests import brute

DATES = [dt.date(2024, 6, 1), dt.date(2024, 6, 2), dt.date(2024, 6, 3)]
ROW = st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["x", "y", None]),
                st.sampled_from([1, 2, None]), st.sampled_from(DATES))


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(ROW, min_size=1, max_size=14), dedup=st.booleans(), latest=st.booleans(),
       null_safe=st.booleans())
def test_replay_equals_model(spark, rows, dedup, latest, null_safe):
    df = spark.createDataFrame(rows, "k long, a string, b long, batch_date date")
    got = replay_history(df, ["k"], ["k", "a", "b"], ["a", "b"], dedup=dedup,
                         latest_col="b" if latest else None, null_safe=null_safe)
    have = Counter(tuple(r) for r in got.select("k", "a", "b", START, END, ACTIVE).collect())
    want = brute.history([dict(k=k, a=a, b=b, batch_date=d) for k, a, b, d in rows], ["k"], ["k", "a", "b"],
                         ["a", "b"], dedup=dedup, latest_col="b" if latest else None, null_safe=null_safe)
    assert have == want
    # Closed rows always end after they start, at a later batch's run time.
    assert all(r[4] > r[3] for r in have if not r[5])


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(ROW, min_size=1, max_size=12), dedup=st.booleans())
def test_batch_by_batch_merge_equals_replay(spark, rows, dedup):
    """The daily path (one scd2_merge per batch) gives the replayed history."""
    from functools import reduce

    from pyspark.sql import functions as F

    from shoplake.operators.history import expand_multiplicity, reduce_batches, scd2_merge

    df = spark.createDataFrame(rows, "k long, a string, b long, batch_date date")
    cols = ["k", "a", "b"]
    current, closed = None, []
    for d in sorted({r[3] for r in rows}):
        batch = expand_multiplicity(reduce_batches(df.where(F.col("batch_date") == d), ["k"], cols,
                                                   dedup=dedup, latest_col="b")).select(*cols)
        run = F.lit(dt.datetime.combine(d, dt.time(6)))
        if current is None:
            current = batch.withColumn(START, run)
        else:
            c, current = scd2_merge(current, batch, ["k"], ["a", "b"], run)
            closed.append(c.select(*cols, START, END, ACTIVE))
        current = current.cache()
    rows_now = reduce(lambda x, y: x.unionByName(y), closed,
                      current.withColumn(END, F.col(START)).withColumn(ACTIVE, F.lit(True)).select(*cols, START, END, ACTIVE))
    have = Counter(tuple(r) for r in rows_now.collect())
    want = Counter(tuple(r) for r in replay_history(df, ["k"], cols, ["a", "b"], dedup=dedup, latest_col="b")
                   .select(*cols, START, END, ACTIVE).collect())
    assert have == want
