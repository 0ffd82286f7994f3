"""The daily refresh writes every silver table and mart; a rerun rewrites the same rows."""

import tempfile
import threading
from collections import Counter
from functools import partial

from shoplake.plans import silver
from shoplake.plans.refresh import  Run, refresh
from shoplake.session import side_by_side
from shoplake.sources.landing import append_log
from tests.oracle_compare import norm


def _rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_tables_are_built_side_by_side(spark, tmp_path):
    run = Run(spark, str(tmp_path), None)
    met = threading.Barrier(2)
    together = lambda name: met.wait(timeout=30)  # fails unless both steps run at once
    run.attempt([("a", together), ("b", together)])
    assert run.failed == []


def test_side_by_side_appends_keep_every_row(spark, tmp_path):
    schema, path = "n long", str(tmp_path / "log")
    side_by_side([partial(append_log, spark, [(n,)], schema, path) for n in range(8)])
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == list(range(8))
