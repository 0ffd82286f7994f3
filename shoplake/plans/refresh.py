"""The daily refresh: landed batches to eight silver tables and five gold marts,
switched to all at once.

``refresh_landed`` is the daily job.  It reads the committed batches that the
published tables do not hold yet, works them into the stored histories,
replaces full-load tables that landed anew, and rebuilds the marts from the
stored silver tables.  ``refresh`` builds everything from the first batch on.

Silver tables are written first and the marts read them back from storage, so
each mart starts from a short lineage.  If any table fails, the run fails as a
whole and readers keep the previous version of every table; a rerun finds the
batches that reached a history before the failure and continues behind them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import specs as S
from shoplake.functions.columns import batch_date
from shoplake.operators.history_store import HistoryStore
from shoplake.plans import gold as G
from shoplake.plans.ingest import read_audit
from shoplake.plans.reports import quarantined_rows
from shoplake.plans.silver import build_history, build_snapshot, silver_form
from shoplake.plans.store import (Version, applied_batches, create_table_if_absent, last_entry, read_published, switch,
                                  write_version)
from shoplake.session import scratch_path, side_by_side
from shoplake.sources import landing as L
from shoplake.sources.tables import read_landing, with_batch

SILVER = ["silver_customers", "silver_orders", "silver_order_items", "silver_product_suppliers",
          "silver_customer_reviews", "silver_categories", "silver_products", "silver_suppliers"]
GOLD = ["sales_summary", "customer_engagement", "product_performance", "supplier_analysis",
        "customer_reviews_summary"]
FLAGGED = ["silver_categories", "silver_products", "silver_suppliers", "silver_customers"]


def bronze(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Typed views of every landed table (with their batch date)."""
    return {spec.name: with_batch(read_landing(spark, data_dir, spec), spec) for spec in S.ALL}


def silver_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The eight silver tables of a landing folder, unwritten."""
    b = bronze(spark, data_dir)
    out = {}
    for spec in S.HISTORY_TABLES:
        out[spec.silver_name] = build_history(b[spec.name], spec)
    for spec in S.SNAPSHOT_TABLES:
        out[spec.silver_name] = build_snapshot(b[spec.name].drop("batch_date"), spec)
    return out


def gold_frames(silver: dict[str, DataFrame], as_of: str) -> dict[str, DataFrame]:
    """The five daily marts over the given silver tables."""
    s = silver
    return {
        "sales_summary": G.sales_summary(s["silver_orders"], s["silver_order_items"], s["silver_products"],
                                         s["silver_categories"]),
        "customer_engagement": G.customer_engagement(s["silver_customers"], s["silver_orders"],
                                                     s["silver_order_items"], as_of),
        "product_performance": G.product_performance(s["silver_products"], s["silver_categories"],
                                                     s["silver_product_suppliers"], s["silver_suppliers"],
                                                     s["silver_order_items"], s["silver_customer_reviews"]),
        "supplier_analysis": G.supplier_analysis(s["silver_suppliers"], s["silver_product_suppliers"],
                                                 s["silver_order_items"]),
        "customer_reviews_summary": G.customer_reviews_summary(s["silver_products"], s["silver_customer_reviews"]),
    }


@dataclass(frozen=True)
class Landing:
    """Where ingestion puts what it lands: a folder of batches per table
    (``folders`` by table name, else the name itself), the audit table that
    commits them, the review snapshots and the archive."""

    root: str
    audit: str
    snapshots: str
    archive: str | None = None
    folders: dict[str, str] = field(default_factory=dict)

    def table_dir(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.folders.get(table, table)}"


class Run:
    """One refresh: what it has written so far, and what failed."""

    def __init__(self, spark: SparkSession, warehouse: str, run_at: dt.datetime | None):
        self.spark, self.warehouse = spark, warehouse.rstrip("/")
        self.at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.written: dict[str, Version] = {}
        self.silver: dict[str, DataFrame] = {}
        self.changes: dict[str, tuple[int, int]] = {}
        self.failed: list[str] = []

    def attempt(self, steps: list[tuple]) -> None:
        """Runs steps (table name, function, arguments) side by side; failures are
        noted, so that the report names every table that failed."""
        def one(name: str, step, *args) -> str | None:
            try:
                step(name, *args)
            except Exception as exc:
                return f"{name}: {(str(exc).splitlines() or [type(exc).__name__])[0][:300]}"

        self.failed += filter(None, side_by_side([partial(one, *step) for step in steps]))

    def put(self, name: str, df: DataFrame, batches: list[str] = []) -> None:
        location, rows = write_version(df, self.warehouse, name, written_at=self.at)
        self.written[name] = Version(location, rows, None, batches)
        self.silver[name] = self.spark.read.parquet(location)

    def new_store(self, spec: S.TableSpec) -> HistoryStore:
        return HistoryStore(self.spark, f"{self.warehouse}/{spec.silver_name}/h={self.at:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}", spec)

    def keep(self, name: str, store: HistoryStore, since: int) -> None:
        """Notes a history as it stands, with what its layers after ``since`` changed."""
        self.silver[name] = silver_form(store.history(), store.spec)
        layers = [e for e in store.log() if e.seq > since and not e.compacted]
        self.changes[name] = sum(e.current for e in layers), sum(e.closed for e in layers)
        self.written[name] = Version(store.root, self.silver[name].count(), store.version(), sorted({b for e in layers for b in e.batches}))

    def finish(self, as_of: str) -> DataFrame:
        """Builds the marts from the silver tables and switches all tables."""
        if not self.failed:
            self.attempt([(f"quarantine_{name.removeprefix('silver_')}", self.put, quarantined_rows(self.silver[name])) for name in FLAGGED]
                         + [(name, self.put, df) for name, df in gold_frames(dict(self.silver), as_of).items()])
        if self.failed:
            raise RuntimeError("refresh failed: " + "; ".join(self.failed))
        switch(self.spark, self.warehouse, self.written, written_at=self.at)
        rows = [(name, self.written[name].row_count, *self.changes.get(name, (None, None))) for name in SILVER + GOLD if name in self.written]
        return self.spark.createDataFrame(rows, "table_name string, row_count long, inserted_rows long, closed_rows long")


def refresh(spark: SparkSession, data_dir: str, warehouse: str, *, as_of: str = G.AS_OF,
            run_at: dt.datetime | None = None, until: dt.date | None = None) -> DataFrame:
    """Builds every table from all landed batches (up to ``until``, if given)
    and returns (table_name, row_count) per written table."""
    run = Run(spark, warehouse, run_at)
    landed = bronze(spark, data_dir)

    def history(name: str, spec: S.TableSpec) -> None:
        rows = landed[spec.name] if until is None else landed[spec.name].where(F.col("batch_date") <= F.lit(until))
        days = sorted(r[0] for r in rows.select("batch_date").distinct().collect() if r[0])
        store = run.new_store(spec)
        if days:
            store.load(rows, [f"{spec.name} {d}" for d in days], store.run_of(days[-1]))
        run.keep(name, store, 0)

    run.attempt([(spec.silver_name, history, spec) for spec in S.HISTORY_TABLES]
                + [(spec.silver_name, run.put, build_snapshot(landed[spec.name].drop("batch_date"), spec)) for spec in S.SNAPSHOT_TABLES])
    return run.finish(as_of).select("table_name", "row_count")


def refresh_landed(spark: SparkSession, landing: Landing, warehouse: str, *, as_of: str = G.AS_OF,
                   run_at: dt.datetime | None = None) -> DataFrame:
    """Applies what has landed since the last refresh.

    Only committed attempts that no published table holds are read.  One that is
    older than what a history holds is worked in as if it had been in time.
    Returns table_name, row_count, inserted_rows and closed_rows (null for
    tables that are no history) for every table the run wrote.
    """
    run = Run(spark, warehouse, run_at)
    audit = read_audit(spark, landing.audit)

    def history(name: str, spec: S.TableSpec) -> None:
        entry = last_entry(spark, warehouse, name)
        store = HistoryStore(spark, entry["location"], spec) if entry else run.new_store(spec)
        if spec is S.CUSTOMER_REVIEWS:
            everything = lambda: L.read_snapshots(spark, landing.snapshots, spec).withColumnRenamed("load_date", "batch_date")
            arrived = {L.attempt_name(path): path for _, path in L.snapshot_paths(spark, landing.snapshots)}
            day_of = lambda path: dt.date.fromisoformat(path.split("/")[-2].removeprefix("load_date="))
            read = lambda paths: everything().where(F.col("batch_date").isin([day_of(p) for p in paths]))
        else:
            folder = landing.table_dir(spec.name)
            everything = lambda: (L.read_all_landed(spark, folder, spec, spec.name, audit, landing.archive)
                                  .withColumn("batch_date", batch_date("source_file")))
            arrived = {L.attempt_name(path): path for path in L.committed_attempts(spark, folder, spec.name, audit, landing.archive)}
            day_of = lambda path: L.batch_date_of(path.split("/")[-2])
            read = lambda paths: L.typed_batch(L.read_json_batches(spark, paths, spec), spec).withColumn("batch_date", batch_date("source_file"))
        new = {name: path for name, path in arrived.items() if name not in store.applied()}
        if new:
            rows = read(list(new.values())).select(*spec.columns, "batch_date")
            store.take(rows, [day_of(p) for p in new.values()], everything, names=list(new))
        run.keep(name, store, entry["layer"] if entry else 0)

    def snapshot(name: str, spec: S.TableSpec) -> None:
        attempts = L.committed_attempts(spark, landing.table_dir(spec.name), spec.name, audit, landing.archive)
        names = [L.attempt_name(a) for a in attempts]
        if names and names[-1] not in applied_batches(spark, warehouse, name):
            rows = L.typed_batch(L.read_json_batches(spark, attempts[-1:], spec), spec)
            run.put(name, build_snapshot(rows.withColumnRenamed("source_file", "landing_file"), spec), names)
        else:
            create_table_if_absent(spark, warehouse, name, T.StructType([*spec.schema.fields, T.StructField("is_quarantined", T.BooleanType())]))
            run.silver[name] = read_published(spark, warehouse, name)

    run.attempt([(spec.silver_name, history, spec) for spec in S.HISTORY_TABLES]
                + [(spec.silver_name, snapshot, spec) for spec in S.SNAPSHOT_TABLES])
    return run.finish(as_of)


def archive_applied(spark: SparkSession, landing: Landing, warehouse: str, archived_at: dt.datetime) -> DataFrame:
    """Archives the landed attempts that the published tables hold, and no
    others.  Returns their rows of the archive log."""
    audit = read_audit(spark, landing.audit)

    def archive(spec: S.TableSpec) -> DataFrame:
        applied = applied_batches(spark, warehouse, spec.silver_name)
        attempts = [a for a in L.committed_attempts(spark, landing.table_dir(spec.name), spec.name, audit, landing.archive)
                    if L.attempt_name(a) in applied]
        files = sorted({a.split("/")[-2] for a in attempts})
        return L.archive_batches(spark, landing.table_dir(spec.name), landing.archive, files, archived_at, attempts)

    return reduce(lambda a, b: a.unionByName(b), side_by_side([partial(archive, spec) for spec in S.BATCH_TABLES]))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows, copies counted, in one shuffle."""
    one = lambda df, n: df.select(*a.columns, F.lit(n).alias("_n"))
    differing = one(a, 1).unionByName(one(b, -1)).groupBy(*a.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    return differing.isEmpty()


def compare_with_replay(spark: SparkSession, data_dir: str, warehouse: str, *, as_of: str = G.AS_OF) -> DataFrame:
    """table_name and equals_replay: whether each published table equals what all
    landed batches of ``data_dir`` give from the first one on."""
    def replayed(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        path = scratch_path(spark, f"replay-{name}")
        df.write.parquet(path)  # read by its own comparison and by the marts
        return name, spark.read.parquet(path)

    compare = lambda name, df: (name, same_rows(df, read_published(spark, warehouse, name)))
    silver = dict(side_by_side([partial(replayed, *table) for table in silver_frames(spark, data_dir).items()]))
    rows = side_by_side([partial(compare, *table) for table in {**silver, **gold_frames(silver, as_of)}.items()])
    return spark.createDataFrame(rows, "table_name string, equals_replay boolean")


def medallion_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The whole refresh into ``warehouse`` (a new folder under the session's
    checkpoint directory when not given)."""
    return refresh(spark, data_dir, warehouse or scratch_path(spark, "warehouse"))
