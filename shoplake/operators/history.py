"""Type-2 history (SCD2) as DataFrame operators.

Rule, per batch of a table with run time R: a current row is closed
(``is_active`` false, ``effective_end_date`` R) when an applying row has its
key and a differing tracked value; then every applying row whose key has no
current row left is inserted as current with start = end = R.  Comparison
is ``!=`` by default, so a change to or from NULL alone is no change;
``null_safe=True`` counts it.  A NULL key never matches, so such rows are
always inserted.

Two ways to apply the rule give the same rows:

* ``replay_history`` folds every landed batch in one job.  Rows are first
  collapsed to (version, multiplicity) with a map-side partial aggregate,
  then gathered per key; the fold over a key's batches runs JVM-side with
  Spark's higher-order functions.  A key holds at most one entry per batch
  and distinct version, so no group grows with the table.
* ``scd2_merge`` applies one batch to the current rows with a semi join
  (closed rows), an anti join (kept rows) and an anti join of the batch
  (inserted rows): the daily incremental path and the streaming path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.columns import batch_run_ts
from shoplake.sources.tables import partitions_for

START, END, ACTIVE = "effective_start_date", "effective_end_date", "is_active"


def _changed(old: Column, new: Column, tracked: list[str], null_safe: bool) -> Column:
    """True when a tracked column differs (``!=`` or null-safe)."""
    if null_safe:
        conds = [~old[c].eqNullSafe(new[c]) for c in tracked]
    else:
        conds = [F.coalesce(old[c] != new[c], F.lit(False)) for c in tracked]
    return reduce(lambda a, b: a | b, conds)


def _null_key(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def reduce_batches(df: DataFrame, keys: list[str], cols: list[str], *, dedup: bool,
                   latest_col: str | None, batch_col: str = "batch_date") -> DataFrame:
    """Rows that apply from each batch, with their multiplicity ``_m``.

    ``dedup`` counts exact copies once; ``latest_col`` keeps, per key and
    batch, only the rows with its greatest value.  Copies are collapsed by
    a hash aggregate whose partial step runs before the shuffle.
    """
    counted = df.groupBy(*cols, batch_col).agg(F.count(F.lit(1)).alias("_m"))
    if dedup:
        counted = counted.withColumn("_m", F.lit(1).cast("long"))
    if latest_col:
        w = Window.partitionBy(*keys, batch_col)
        counted = (counted.withColumn("_mx", F.max(latest_col).over(w))
                   .where(F.col(latest_col) == F.col("_mx")).drop("_mx"))
    return counted


def replay_history(df: DataFrame, keys: list[str], cols: list[str], tracked: list[str], *,
                   dedup: bool, latest_col: str | None, null_safe: bool = False,
                   batch_col: str = "batch_date", run_hour: int = 6) -> DataFrame:
    """History of every landed batch, applied in ascending ``batch_col`` order.

    ``df`` holds the landed rows with ``cols`` and ``batch_col``: either the
    date of the batch, which runs at ``run_hour``:00 UTC that day, or its run
    time itself.  Returns ``cols`` + effective_start_date, effective_end_date,
    is_active.
    """
    vals = [c for c in cols if c not in keys]
    nk = _null_key(keys)
    timed = isinstance(df.schema[batch_col].dataType, T.TimestampType)
    run = F.col(batch_col) if timed else batch_run_ts(F.col(batch_col), run_hour)

    def count(rows: DataFrame) -> DataFrame:
        counted = rows.groupBy(*cols, batch_col).agg(F.count(F.lit(1)).alias("_m"))
        if dedup:
            counted = counted.withColumn("_m", F.lit(1).cast("long"))
        return counted.withColumn("_r", run)

    # Copies are rare, so rows are dealt out by key once and all later steps stay there.
    counted = count(df.where(~nk).repartition(*partitions_for(df), *[F.col(k) for k in keys]))

    # Rows with a NULL key never match a current row: each one is inserted.
    nulls = count(df.where(nk))
    if latest_col:
        w = Window.partitionBy(*keys, batch_col)
        nulls = (nulls.withColumn("_mx", F.max(latest_col).over(w))
                 .where(F.col(latest_col) == F.col("_mx")).drop("_mx"))
    null_rows = nulls.select(*cols, F.col("_r").alias(START), F.col("_r").alias(END),
                             F.lit(True).alias(ACTIVE), "_m")

    elem = F.struct(F.col(batch_col).alias("b"), F.col("_r").alias("r"),
                    F.col("_m").alias("m"), F.struct(*vals).alias("v"))
    grouped = (counted.groupBy(*keys)
               .agg(F.array_sort(F.collect_list(elem)).alias("_e")))
    b_expr, fold_expr = _fold_sql(vals, tracked, latest_col, null_safe)
    folded = (grouped.select(*keys, "_e", F.expr(b_expr).alias("_b"))
              .select(*keys, F.explode(F.expr(fold_expr)).alias("_x"))
              .select(*[F.col(k) for k in keys],
                      *[F.col("_x.v").getField(c).alias(c) for c in vals],
                      F.col("_x.s").alias(START), F.col("_x.e").alias(END),
                      F.col("_x.a").alias(ACTIVE), F.col("_x.m").alias("_m")))
    both = folded.select(*cols, START, END, ACTIVE, "_m").unionByName(null_rows)
    return expand_multiplicity(both).select(*cols, START, END, ACTIVE)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _fold_sql(vals: list[str], tracked: list[str], latest_col: str | None,
              null_safe: bool) -> tuple[str, str]:
    """SQL text of the per-key fold (built once as text, so the expression
    reaches the JVM in one call).

    ``_e`` holds a key's (b = batch date, r = run time, m = multiplicity,
    v = values) entries sorted by batch.  The first expression groups them
    into batches, or is NULL when the key landed in one batch only; the
    second applies the batches in order and returns the key's versions as
    (s = start, e = end, m, v, a = active).
    """
    if null_safe:
        changed = " OR ".join(f"NOT (c.v.{_q(t)} <=> a.v.{_q(t)})" for t in tracked)
    else:
        changed = " OR ".join(f"coalesce(c.v.{_q(t)} != a.v.{_q(t)}, false)" for t in tracked)
    rows = "filter(_e, x -> x.b = bb.b)"
    if latest_col:
        lc = _q(latest_col)
        rows = f"filter({rows}, x -> x.v.{lc} = array_max(transform({rows}, y -> y.v.{lc})))"
    single_batch = "size(array_distinct(transform(_e, x -> x.b))) = 1"
    batches = (f"CASE WHEN {single_batch} THEN NULL ELSE transform("
               f"array_distinct(transform(_e, x -> named_struct('b', x.b, 'r', x.r))), "
               f"bb -> named_struct('b', bb.b, 'r', bb.r, 'rows', {rows})) END")
    single_rows = "_e"
    if latest_col:
        single_rows = f"filter(_e, x -> x.v.{lc} = array_max(transform(_e, y -> y.v.{lc})))"
    single = (f"transform({single_rows}, x -> named_struct('s', x.r, 'e', x.r, 'm', x.m, 'v', x.v, 'a', true))")
    hit = f"exists(bt.rows, a -> {changed})"
    first = "element_at(_b, 1)"
    start = (f"named_struct('cur', transform({first}.rows, a -> named_struct('s', {first}.r, 'm', a.m, 'v', a.v)), "
             f"'out', transform(filter({first}.rows, a -> false), "
             f"a -> named_struct('s', {first}.r, 'e', {first}.r, 'm', a.m, 'v', a.v)))")
    merge = (f"(st, bt) -> named_struct("
             f"'cur', CASE WHEN size(filter(st.cur, c -> NOT {hit})) = 0 "
             f"THEN transform(bt.rows, a -> named_struct('s', bt.r, 'm', a.m, 'v', a.v)) "
             f"ELSE filter(st.cur, c -> NOT {hit}) END, "
             f"'out', concat(st.out, transform(filter(st.cur, c -> {hit}), "
             f"c -> named_struct('s', c.s, 'e', bt.r, 'm', c.m, 'v', c.v))))")
    finish = ("acc -> concat("
              "transform(acc.out, o -> named_struct('s', o.s, 'e', o.e, 'm', o.m, 'v', o.v, 'a', false)), "
              "transform(acc.cur, c -> named_struct('s', c.s, 'e', c.s, 'm', c.m, 'v', c.v, 'a', true)))")
    fold = (f"CASE WHEN _b IS NULL THEN {single} ELSE "
            f"aggregate(slice(_b, 2, size(_b) - 1), {start}, {merge}, {finish}) END")
    return batches, fold


def expand_multiplicity(df: DataFrame, col: str = "_m") -> DataFrame:
    """One row per unit of multiplicity (a generator in the same stage)."""
    return (df.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col(col).cast("int"))))
            .drop("_i", col))


def scd2_changes(current: DataFrame, batch: DataFrame, keys: list[str], tracked: list[str],
                 run_ts: Column, *, null_safe: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What one reduced batch does to the current rows.

    ``current`` holds active rows (source columns + effective_start_date) of at
    least the batch's keys; ``batch`` the applying rows (source columns).
    Returns ``(closed, remaining, added)``: the rows this batch ends, with their
    end date and ``is_active`` false; the current rows it leaves; and the rows
    it inserts.  Keys never match when NULL.
    """
    cols = [c for c in batch.columns]
    t, s = current.alias("t"), batch.alias("s")
    key_eq = reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys])
    hit = key_eq & _changed(F.struct(*[F.col(f"t.{c}").alias(c) for c in tracked]),
                            F.struct(*[F.col(f"s.{c}").alias(c) for c in tracked]), tracked, null_safe)
    closing = t.join(s, hit, "left_semi")
    remaining = t.join(s, hit, "left_anti").select(*cols, START)
    r = remaining.select(*keys).alias("k")
    key_eq2 = reduce(lambda a, b: a & b, [F.col(f"k.{k}") == F.col(f"s.{k}") for k in keys])
    added = (s.join(r, key_eq2, "left_anti")
             .select(*[F.col(f"s.{c}").alias(c) for c in cols], run_ts.alias(START)))
    return closing.select(*cols, START, run_ts.alias(END), F.lit(False).alias(ACTIVE)), remaining, added


def scd2_merge(current: DataFrame, batch: DataFrame, keys: list[str], tracked: list[str],
               run_ts: Column, *, null_safe: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(closed, new_current)`` after one reduced batch: the rows it ends, and
    the kept and inserted rows (source columns + effective_start_date)."""
    closed, remaining, added = scd2_changes(current, batch, keys, tracked, run_ts, null_safe=null_safe)
    return closed, remaining.unionByName(added)


def open_rows(current: DataFrame) -> DataFrame:
    """Current rows in history form: end = start, ``is_active`` true."""
    return current.withColumn(END, F.col(START)).withColumn(ACTIVE, F.lit(True))
