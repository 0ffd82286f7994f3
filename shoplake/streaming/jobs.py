"""Streaming jobs over landing files.

The file source is read with ``maxFilesPerTrigger=1`` so that each
micro-batch holds exactly one landing file; files are taken oldest first.
``run`` drives a query to the end of the files currently present
(``availableNow``), which is how a scheduled job or a test runs it; a
long-running deployment would use a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import specs as S
from shoplake.functions.columns import batch_date, line_amount
from shoplake.operators.history_store import HistoryStore
from shoplake.plans.ingest import AUDIT_STORE_SCHEMA
from shoplake.sources.landing import attempt_name, batch_date_of, committed_attempts, read_json_batches, typed_batch
from shoplake.streaming.state import EpochTable


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   files_per_trigger: int | None = 1) -> DataFrame:
    """Landing files of one table as a stream, oldest first; one file per
    micro-batch unless ``files_per_trigger`` allows more (None: all new files)."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run(writer, checkpoint: str) -> None:
    """Starts a stream writer, processes every file present, and stops."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def committed_batches(spark: SparkSession, audit_path: str, table_dir: str, spec: S.TableSpec, apply: Callable[[DataFrame, str], None],
                      checkpoint: str) -> None:
    """Hands every newly committed batch of a table to ``apply(rows, attempt)``.

    The stream reads the audit table, whose rows commit batches, and then the
    whole batch that a row names.  Its progress is thus a position in the audit
    table: a batch is never seen in parts, nor before its extract was audited.
    A replayed micro-batch hands over the same attempts again, by the same names.
    """
    def read(audited: DataFrame, epoch: int) -> None:
        for path in committed_attempts(spark, table_dir, spec.name, audited):
            rows = typed_batch(read_json_batches(spark, [path], spec), spec)
            apply(rows, attempt_name(path))

    audit = spark.readStream.schema(AUDIT_STORE_SCHEMA).parquet(audit_path)
    run(audit.writeStream.foreachBatch(read), checkpoint)


# ----------------------------------------------------------------- history


def order_items_history(spark: SparkSession, folder: str, store_root: str, checkpoint: str) -> HistoryStore:
    """Keeps the order-line history current: each landing batch is merged by the
    history rule with the run time of its date.  Part files of a batch that
    arrive after it was applied are worked in as if they had come with it.  The
    history table is the only state; its log skips a replayed micro-batch."""
    spec = S.ORDER_ITEMS
    store = HistoryStore(spark, store_root, spec)
    schema = T.StructType(spec.schema.fields + [T.StructField("landing_file", T.StringType())])

    def landed() -> DataFrame:
        return spark.read.schema(schema).parquet(folder).withColumn("batch_date", batch_date("landing_file"))

    def apply(df: DataFrame, epoch: int) -> None:
        days = [batch_date_of(r[0]) for r in df.select("landing_file").distinct().collect()]
        rows = df.select(*spec.columns, batch_date("landing_file").alias("batch_date"))
        store.take(rows, sorted(set(days)), landed, names=[f"epoch {epoch}"])

    run(landing_stream(spark, folder, schema, files_per_trigger=None).writeStream.foreachBatch(apply), checkpoint)
    return store


# ----------------------------------------------------------------- upsert


UPSERT_SCHEMA = T.StructType(S.CUSTOMERS.schema.fields + [T.StructField("_file_date", T.DateType())])


def winner(df: DataFrame) -> DataFrame:
    """Per customer, the row with the greatest (updated_at, file date, name,
    email); strings compare by bytes and NULL is lowest."""
    rank = F.struct("updated_at", "_file_date", "name", "email")
    best = df.groupBy("customer_id").agg(F.max_by(F.struct(*[c for c in UPSERT_SCHEMA.names]), rank).alias("_w"))
    return best.select("_w.*")


def customer_upsert(spark: SparkSession, folder: str, target_root: str, checkpoint: str) -> EpochTable:
    """Merges every arriving customers file into a table with one row per
    customer holding its newest values."""
    target = EpochTable(spark, target_root, UPSERT_SCHEMA)
    schema = T.StructType(S.CUSTOMERS.schema.fields + [T.StructField("landing_file", T.StringType())])

    def merge(df: DataFrame, epoch: int) -> None:
        if target.committed(epoch):
            return
        arriving = df.select(*S.CUSTOMERS.columns, batch_date("landing_file").alias("_file_date"))
        target.write(epoch, winner(target.latest_before(epoch).unionByName(arriving)))

    run(landing_stream(spark, folder, schema).writeStream.foreachBatch(merge), checkpoint)
    return target


# ----------------------------------------------------------------- hourly sales


HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("lines", T.LongType()), T.StructField("units", T.LongType()),
                              T.StructField("revenue", T.DecimalType(38, 2)),
                              T.StructField("high", T.TimestampType())])


def hourly_sales(spark: SparkSession, folder: str, state_root: str, emitted_root: str, checkpoint: str,
                 delay_hours: int = 48) -> tuple[EpochTable, EpochTable]:
    """Event-time hourly sales of order lines.

    A row is dropped when its ``updated_at`` is more than ``delay_hours``
    older than the greatest ``updated_at`` of all earlier batches; a micro-batch
    may hold many batches, and a batch many part files.  Window
    totals are kept in a per-epoch table (one row per hour of the time
    span, so its size is bounded by the calendar); a window is emitted to
    ``emitted_root`` once the delay has passed its end, when no later row
    can change it.
    """
    state = EpochTable(spark, state_root, HOURLY_SCHEMA)
    emitted = EpochTable(spark, emitted_root, HOURLY_SCHEMA)
    schema = T.StructType(S.ORDER_ITEMS.schema.fields + [T.StructField("landing_file", T.StringType())])

    def step(df: DataFrame, epoch: int) -> None:
        if state.committed(epoch) and emitted.committed(epoch):
            return
        prev = state.latest_before(epoch)
        high_row = prev.agg(F.max("high")).first()
        high = high_row[0] if high_row else None
        # One row per batch: the greatest time of all batches before it.
        dated = df.withColumn("_day", batch_date("landing_file"))
        earlier = F.max("_top").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
        limits = (dated.groupBy("_day").agg(F.max("updated_at").alias("_top"))
                  .select(F.col("_day").alias("_of"), (F.greatest(earlier, F.lit(high).cast("timestamp"))
                                                      - F.expr(f"INTERVAL {delay_hours} HOURS")).alias("_least")))
        rows = (dated.join(F.broadcast(limits), F.col("_day").eqNullSafe(F.col("_of")))
                .where(F.col("_least").isNull() | (F.col("updated_at") >= F.col("_least"))))
        new = (rows.groupBy(F.window("updated_at", "1 hour").start.alias("window_start"))
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                    F.sum(line_amount()).cast("decimal(38,2)").alias("revenue")))
        batch_high = df.agg(F.max("updated_at")).first()[0]
        new_high = max([h for h in (high, batch_high) if h is not None], default=None)
        merged = (prev.select("window_start", "lines", "units", "revenue").unionByName(new)
                  .groupBy("window_start")
                  .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                       F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
                  .withColumn("high", F.lit(new_high).cast("timestamp")))
        if not state.committed(epoch):  # a run may have stopped between the two writes
            state.write(epoch, merged)
        if new_high is not None:
            cut = new_high - dt.timedelta(hours=delay_hours)
            old_cut = (high - dt.timedelta(hours=delay_hours)) if high is not None else None
            closed = state.latest_before(epoch + 1).where(
                (F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(cut))
                & ((F.lit(old_cut).isNull()) | (F.col("window_start") + F.expr("INTERVAL 1 HOUR") > F.lit(old_cut))))
            emitted.write(epoch, closed)

    run(landing_stream(spark, folder, schema, files_per_trigger=None).writeStream.foreachBatch(step), checkpoint)
    return state, emitted


def hourly_result(state: EpochTable) -> DataFrame:
    """Window totals after the last processed file."""
    return state.latest_before().select("window_start", "lines", "units",
                                        F.col("revenue").cast("double").alias("revenue"))


# ----------------------------------------------------------------- first seen reviews


def reviews_first_seen(spark: SparkSession, folder: str, out: str, checkpoint: str) -> DataFrame:
    """Emits each review id once, from the first snapshot that holds it
    (streaming de-duplication on the id; state holds the ids seen)."""
    schema = T.StructType(S.CUSTOMER_REVIEWS.schema.fields + [T.StructField("load_date", T.DateType())])
    stream = (landing_stream(spark, folder, schema).dropDuplicates(["id"])
              .withColumnRenamed("load_date", "first_load_date"))
    run(stream.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema(T.StructType(S.CUSTOMER_REVIEWS.schema.fields
                                          + [T.StructField("first_load_date", T.DateType())])).parquet(out)


# ----------------------------------------------------------------- batch audit


AUDIT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("landing_file", T.StringType()),
                             T.StructField("record_count", T.LongType()),
                             T.StructField("high_watermark", T.TimestampType())])


def batch_audit(spark: SparkSession, folder: str, spec: S.TableSpec, audit_root: str,
                checkpoint: str, files_per_trigger: int | None = None) -> EpochTable:
    """Appends one audit row per arriving landing file: rows and highest
    change time.  Rows are grouped by file, so a micro-batch may hold many
    files; an epoch's rows are committed once, so a replayed epoch adds
    nothing."""
    from shoplake.functions.columns import batch_table
    schema = T.StructType(spec.schema.fields + [T.StructField("landing_file", T.StringType())])
    table = EpochTable(spark, f"{audit_root.rstrip('/')}/{spec.name}", AUDIT_SCHEMA)

    def audit(df: DataFrame, epoch: int) -> None:
        if table.committed(epoch):
            return
        rows = (df.groupBy("landing_file")
                .agg(F.count(F.lit(1)).alias("record_count"), F.max(spec.change_col).alias("high_watermark"))
                .select(batch_table("landing_file").alias("table_name"), "landing_file", "record_count",
                        "high_watermark"))
        table.write(epoch, rows)

    run(landing_stream(spark, folder, schema, files_per_trigger).writeStream.foreachBatch(audit), checkpoint)
    return table
