"""The landing zone: dated JSON batches, review snapshots, archive, bronze scans.

Layout under a landing root (any file system Spark can reach)::

    <targetpath>/<table>_DDMMYYYY.json/run_id=<run>/part-*.json   one batch attempt
    <snapshot root>/load_date=YYYY-MM-DD/run=<id>/part-*.parquet review snapshots
    <archive root>/<table>/year=/month=/day=/batch=/attempt=/run=/part-*.txt   archived attempts

Batches are written by executors, never collected.  A batch attempt becomes
visible only when its audit row is appended (the commit); an attempt of a
run that stopped before auditing stays invisible and the rerun lands a new
attempt.  Review snapshots work the same way: each write is a new run
folder, and the snapshot log makes the newest run of a day the snapshot.

Archiving works attempt by attempt, so a second extract of a day stays in
landing until it has been applied too.  It copies an attempt into the dated
archive and then appends it to the archive log; readers of the landing zone
skip logged attempts.  Nothing is deleted here: physical clean-up of superseded
and archived attempts is left to the storage's retention rules.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.columns import BATCH_FILE_PATTERN
from shoplake.specs import TableSpec

ARCHIVE_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()), T.StructField("attempt", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("run", T.StringType()),
    T.StructField("archived_at", T.TimestampType())])


_APPENDING = threading.Lock()


def append_log(spark: SparkSession, rows: list[tuple], schema: T.StructType, path: str) -> DataFrame:
    """Appends rows to a small log table as one file and returns them.  Tables
    that are worked on side by side share their logs, and two appends to one
    folder at a time would remove each other's unfinished files."""
    entries = spark.createDataFrame(rows, schema)
    with _APPENDING:
        entries.coalesce(1).write.mode("append").parquet(path)
    return entries


def batch_name(table: str, run_date: dt.date) -> str:
    """``<table>_DDMMYYYY.json``."""
    return f"{table}_{run_date:%d%m%Y}.json"


def to_wire(df: DataFrame, exact_times: bool = False) -> DataFrame:
    """Timestamps as epoch milliseconds (truncated), or as ISO text in
    microseconds with ``exact_times``; other columns unchanged."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            time = F.col(f.name).cast("timestamp")
            out.append((F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") if exact_times else F.unix_millis(time)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def write_json_batch(df: DataFrame, path: str, watermark_col: str | None = None,
                     exact_times: bool = False) -> tuple[int, object]:
    """Writes a batch as JSON lines (every field present, NULL as null) and
    returns (rows written, greatest ``watermark_col``) measured during the
    write, so the source is read once."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if watermark_col:
        aggs.append(F.max(F.col(watermark_col)).alias("high"))
    obs = Observation("landing_batch")
    observed = df.observe(obs, *aggs)
    (to_wire(observed, exact_times).write.mode("errorifexists").option("ignoreNullFields", False)
     .option("compression", "none").json(path))
    m = obs.get
    return int(m.get("rows", 0)), m.get("high")


def wire_schema(spec: TableSpec) -> T.StructType:
    """Landing wire schema: every column read as text, so nothing is coerced
    silently; typed afterwards with exact (ANSI) casts."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in spec.schema.fields])


def _typed(col: str, dtype: T.DataType):
    c = F.col(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.when(c.rlike("^-?[0-9]+$"), F.timestamp_millis(c.cast("long"))).otherwise(c.cast("timestamp")).alias(col)
    if isinstance(dtype, T.LongType):
        return c.cast("long").alias(col)
    if isinstance(dtype, T.DecimalType):  # a cast would round digits away
        exact = c.isNull() | (c.cast("decimal(38,18)") == c.cast(dtype))
        return F.when(exact, c.cast(dtype)).otherwise(
            F.raise_error(F.concat(F.lit(f"{col} does not fit {dtype.simpleString()}: "), c)).cast(dtype)).alias(col)
    return c.cast(dtype).alias(col)


def read_json_batches(spark: SparkSession, paths: list[str] | str, spec: TableSpec,
                      renamed: dict[str, str] | None = None) -> DataFrame:
    """Raw landed rows (all text) plus ``source_file`` = the batch file name.

    ``paths`` are batch folders or a glob such as ``<dir>/*.json``; only
    ``*.json`` part files are read.  Records that are not valid JSON fail
    the job.  ``renamed`` maps names that the source gave to columns later to
    the names they have here; batches may use either.
    """
    renamed = renamed or {}
    schema = T.StructType([*wire_schema(spec).fields, *(T.StructField(n, T.StringType()) for n in renamed)])
    reader = (spark.read.schema(schema).option("mode", "FAILFAST")
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.json"))
    df = reader.json(paths)
    for later, name in renamed.items():
        df = df.withColumn(name, F.coalesce(name, later)).drop(later)
    return df.withColumn("source_file", F.regexp_extract(F.col("_metadata.file_path"),
                                                         r"/([^/]+\.json)/(?:[^/]+/)*[^/]+$", 1))


def typed_batch(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Landed rows with the declared types (timestamps from epoch milliseconds or ISO text)."""
    return raw.select(*[_typed(f.name, f.dataType) for f in spec.schema.fields], "source_file")


def bronze_json_table(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Bronze form: ids, quantities and prices typed exactly, change times
    kept as epoch-millisecond text."""
    cols = []
    for f in spec.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.col(f.name).cast("decimal(38,0)").cast("string").alias(f"{f.name}_ms"))
        else:
            cols.append(_typed(f.name, f.dataType))
    return raw.select(*cols, "source_file")


SNAPSHOT_LOG_SCHEMA = T.StructType([T.StructField("load_date", T.DateType()),
                                   T.StructField("run", T.StringType()),
                                   T.StructField("written_at", T.TimestampType())])


def write_snapshot(df: DataFrame, root: str, load_date: dt.date,
                   written_at: dt.datetime | None = None) -> str:
    """Writes one review snapshot under ``load_date=<date>/run=<id>/`` and then
    records it in the snapshot log.  A rerun on the same day writes a new
    run folder that replaces the earlier one for readers; other days are
    untouched and nothing is deleted."""
    spark = df.sparkSession
    written_at = written_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = f"{written_at:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/load_date={load_date:%Y-%m-%d}/run={run}"
    df.write.mode("errorifexists").parquet(path)
    (spark.createDataFrame([(load_date, run, written_at)], SNAPSHOT_LOG_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root.rstrip('/')}/_snapshots"))
    return path


def snapshot_paths(spark: SparkSession, root: str) -> list[tuple[dt.date, str]]:
    """(load_date, folder) of the newest run of every snapshot day."""
    log = f"{root.rstrip('/')}/_snapshots"
    if not path_exists(spark, log):
        return []
    rows = (spark.read.schema(SNAPSHOT_LOG_SCHEMA).parquet(log)
            .groupBy("load_date").agg(F.max_by("run", F.struct("written_at", "run")).alias("run")).collect())
    return sorted((r[0], f"{root.rstrip('/')}/load_date={r[0]:%Y-%m-%d}/run={r[1]}") for r in rows)


def read_snapshots(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Every snapshot day (its newest run), cast to the declared schema, with ``load_date``."""
    from functools import reduce
    parts = []
    for d, path in snapshot_paths(spark, root):
        df = spark.read.parquet(path)
        parts.append(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields],
                               F.lit(d).cast("date").alias("load_date")))
    if not parts:
        return spark.createDataFrame([], T.StructType(spec.schema.fields + [T.StructField("load_date", T.DateType())]))
    return reduce(lambda a, b: a.unionByName(b), parts)


# ----------------------------------------------------------------- listing and archive


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (driver-side metadata listing)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def file_size(spark: SparkSession, path: str) -> int:
    """Bytes under a path (file-system metadata)."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def batch_date_of(name: str) -> dt.date | None:
    """Date of a batch file name ``<table>_DDMMYYYY.json``, or None."""
    import re
    m = re.match(BATCH_FILE_PATTERN, name)
    if not m:
        return None
    d = m.group(2)
    try:
        return dt.date(int(d[4:]), int(d[2:4]), int(d[:2]))
    except ValueError:
        return None


def read_archive_log(spark: SparkSession, archive_root: str) -> DataFrame:
    """The archive log: one row per archived batch."""
    log = f"{archive_root.rstrip('/')}/_archive_log"
    if not path_exists(spark, log):
        return spark.createDataFrame([], ARCHIVE_LOG_SCHEMA)
    return spark.read.schema(ARCHIVE_LOG_SCHEMA).parquet(log)


def attempt_name(path: str) -> str:
    """``<file>/run_id=<run>`` of an attempt's folder, which names it in every log."""
    return "/".join(path.rstrip("/").split("/")[-2:])


def archived_attempts(spark: SparkSession, archive_root: str | None) -> set[str]:
    """Names of all archived attempts."""
    if not archive_root:
        return set()
    return {f"{r[0]}/{r[1]}" for r in read_archive_log(spark, archive_root).select("file_name", "attempt").collect()}


def archive_batches(spark: SparkSession, table_dir: str, archive_root: str, batch_dirs: list[str],
                    archived_at: dt.datetime, attempts: list[str] | None = None) -> DataFrame:
    """Copies batches of one table into the archive, partitioned by year, month
    and day (from the DDMMYYYY in the name), batch and attempt, then appends
    one row per attempt to the archive log and returns these rows.

    With ``attempts``, only those folders of the batches are taken.  Attempts in
    the log are skipped, and a retried run writes under its own ``run=`` folder,
    so rows are never doubled; ``read_archive`` returns only logged copies.
    Names not ending in ``.json`` are neither archived nor listed.
    """
    names = [n for n in batch_dirs if n.endswith(".json") and batch_date_of(n)]
    if attempts is None:
        attempts = [f"{table_dir.rstrip('/')}/{n}/{a}" for n in names for a in list_names(spark, f"{table_dir.rstrip('/')}/{n}")]
    done = archived_attempts(spark, archive_root)
    paths = {attempt_name(a): a for a in attempts if a.split("/")[-2] in names and attempt_name(a) not in done}
    if not paths:
        return spark.createDataFrame([], ARCHIVE_LOG_SCHEMA)
    run = f"{archived_at:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    folder = lambda i: F.element_at(F.split(F.col("_metadata.file_path"), "/"), i)
    text = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(list(paths.values()))
            .select("value", folder(-3).alias("batch"), folder(-2).alias("attempt"), F.lit(run).alias("run")))
    digits = F.regexp_extract("batch", BATCH_FILE_PATTERN, 2)
    dated = text.select("value", F.substring(digits, 5, 4).cast("int").alias("year"), F.substring(digits, 3, 2).cast("int").alias("month"),
                        F.substring(digits, 1, 2).cast("int").alias("day"), "batch", "attempt", "run")
    target = f"{archive_root.rstrip('/')}/{names[0].rsplit('_', 1)[0]}"
    dated.write.mode("append").partitionBy("year", "month", "day", "batch", "attempt", "run").text(target)
    # Counts come from the written archive, so the log matches it; an empty attempt left no file.
    counts = {}
    if path_exists(spark, target) and list_names(spark, target) not in ([], ["_SUCCESS"]):
        counts = {f"{b}/{a}": n for b, a, n in spark.read.text(target).where(F.col("run") == run)
                  .groupBy("batch", "attempt").agg(F.count(F.lit(1))).collect()}
    rows = []
    for name in sorted(paths):
        file, attempt = name.split("/")
        d = batch_date_of(file)
        rows.append((file.rsplit("_", 1)[0], file, d.year, d.month, d.day, attempt, counts.get(name, 0), run, archived_at))
    return append_log(spark, rows, ARCHIVE_LOG_SCHEMA, f"{archive_root.rstrip('/')}/_archive_log")


def read_archive(spark: SparkSession, archive_root: str, table: str) -> DataFrame:
    """Archived landing lines of a table (``value``) with year, month, day and
    batch; only the logged copy of each attempt is returned."""
    log = read_archive_log(spark, archive_root).select(F.col("file_name").alias("batch"), "attempt", "run")
    df = spark.read.text(f"{archive_root.rstrip('/')}/{table}")
    return df.join(F.broadcast(log), ["batch", "attempt", "run"]).drop("attempt", "run")


def committed_attempts(spark: SparkSession, table_dir: str, table: str, audit: DataFrame,
                       archive_root: str | None = None) -> list[str]:
    """Folders of a table's audited batch attempts, oldest first, without
    archived ones.

    Attempts of runs that stopped before auditing are left out.  A full load
    that ran twice on one day counts once, with its last run; incremental
    runs of one day hold different changes and all count.
    """
    rows = (audit.where((F.col("tablename") == table) & (F.col("status") == "SUCCESS"))
            .where(F.col("landing_file").isNotNull() & F.col("run_id").isNotNull())
            .select("load_timestamp", "run_id", "landing_file", F.lower("load_type").alias("load_type"))
            .distinct().collect())
    archived = archived_attempts(spark, archive_root)
    runs: dict[str, list[str]] = {}
    for _, run_id, name, load_type in sorted(rows, key=lambda r: (r[0], r[1])):
        earlier = runs.get(name, []) if load_type == "incremental" else []
        runs[name] = [*earlier, f"{name}/run_id={run_id}"]
    return [f"{table_dir.rstrip('/')}/{attempt}" for name in sorted(runs, key=batch_date_of)
            for attempt in runs[name] if attempt not in archived]


def read_all_landed(spark: SparkSession, table_dir: str, spec: TableSpec, table: str, audit: DataFrame,
                    archive_root: str | None = None) -> DataFrame:
    """Typed rows of all committed batches, those in the archive included."""
    rows = read_landed(spark, table_dir, spec, table, audit, archive_root)
    if not archive_root or not path_exists(spark, f"{archive_root.rstrip('/')}/{table}"):
        return rows
    lines = read_archive(spark, archive_root, table)
    parsed = lines.select(F.from_json("value", wire_schema(spec), {"mode": "FAILFAST"}).alias("r"), F.col("batch").alias("source_file"))
    return rows.unionByName(typed_batch(parsed.select("r.*", "source_file"), spec))


def read_landed(spark: SparkSession, table_dir: str, spec: TableSpec, table: str, audit: DataFrame,
                archive_root: str | None = None) -> DataFrame:
    """Typed rows of a table's committed, unarchived batches, with ``source_file``."""
    paths = committed_attempts(spark, table_dir, table, audit, archive_root)
    if not paths:
        return spark.createDataFrame([], T.StructType(spec.schema.fields + [T.StructField("source_file", T.StringType())]))
    return typed_batch(read_json_batches(spark, paths, spec), spec)


def landing_inventory(spark: SparkSession, table_dir: str, spec: TableSpec, table: str, audit: DataFrame,
                      archive_root: str) -> DataFrame:
    """Every committed batch of a table, wherever it lies: table_name, file_name,
    row_count and archive_path, which is null while any part of it is in landing."""
    landed = (read_landed(spark, table_dir, spec, table, audit, archive_root).groupBy(F.col("source_file").alias("file_name"))
              .agg(F.count(F.lit(1)).alias("row_count")).withColumn("archive_path", F.lit(None).cast("string")))
    dated = F.format_string("archive/%s/%04d/%02d/%02d/%s", "table_name", "year", "month", "day", "file_name")
    archived = (read_archive_log(spark, archive_root).where(F.col("table_name") == table)
                .select("file_name", "row_count", dated.alias("archive_path")))
    return (landed.unionByName(archived).groupBy("file_name")
            .agg(F.sum("row_count").alias("row_count"), F.max("archive_path").alias("path"),
                 F.bool_or(F.col("archive_path").isNull()).alias("waits"))
            .select(F.lit(table).alias("table_name"), "file_name", "row_count", F.when(~F.col("waits"), F.col("path")).alias("archive_path")))
