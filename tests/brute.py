"""Plain-Python models of the history rule, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict


def _ne(a, b, null_safe):
    if null_safe:
        return not (a == b) if (a is not None and b is not None) else (a is None) != (b is None)
    if a is None or b is None:
        return False
    return a != b


def history(rows, keys, cols, tracked, *, dedup, latest_col, null_safe=False):
    """Apply batches one by one with the type-2 rule; returns a Counter of
    tuples (cols..., start, end, active)."""
    by_batch = defaultdict(list)
    for r in rows:
        by_batch[r["batch_date"]].append(tuple(r[c] for c in cols))
    ki = [cols.index(k) for k in keys]
    ti = [cols.index(t) for t in tracked]
    li = cols.index(latest_col) if latest_col else None
    current = defaultdict(list)   # key -> list of (row, start)
    null_current = []
    closed = []
    for b in sorted(by_batch):
        run = dt.datetime.combine(b, dt.time(6, 0))
        batch = by_batch[b]
        if dedup:
            batch = list(dict.fromkeys(batch))
        if li is not None:
            best = {}
            for r in batch:
                k = tuple(r[i] for i in ki)
                if r[li] is not None and (k not in best or r[li] > best[k]):
                    best[k] = r[li]
            batch = [r for r in batch if r[li] is not None and r[li] == best[tuple(r[i] for i in ki)]]
        groups = defaultdict(list)
        for r in batch:
            k = tuple(r[i] for i in ki)
            if any(v is None for v in k):
                null_current.append((r, run))
            else:
                groups[k].append(r)
        for k, applying in groups.items():
            cur = current.get(k, [])
            keep, ended = [], []
            for c, start in cur:
                if any(any(_ne(c[i], a[i], null_safe) for i in ti) for a in applying):
                    ended.append((c, start))
                else:
                    keep.append((c, start))
            for c, start in ended:
                closed.append(c + (start, run, False))
            if not keep:
                keep = [(a, run) for a in applying]
            current[k] = keep
    out = Counter(closed)
    for k, cur in current.items():
        for c, start in cur:
            out[c + (start, start, True)] += 1
    for c, start in null_current:
        out[c + (start, start, True)] += 1
    return out
