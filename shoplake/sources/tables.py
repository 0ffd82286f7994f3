"""Readers of the landed tables.

The landing area holds, per source table, every landed batch in one table
with a ``landing_file`` column naming the batch file (``<table>_DDMMYYYY.json``);
review snapshots carry ``load_date``.  ``read_landing`` returns them with the
declared types, and ``latest_state`` reduces a table to the newest row of
each source key.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import specs as S
from shoplake.functions.columns import batch_date


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table's Parquet dataset."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table as stored, one Parquet dataset per table."""
    return spread_small_input(spark.read.parquet(table_path(data_dir, name)))


SPREAD_MIN_BYTES = 2 << 20
PARTITION_BYTES = 16 << 20  # of stored rows; a task needs many times as much to group them


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spreads a scan that yields far fewer splits than the cluster has cores.

    A large table arrives as many files and row groups and is left as it is;
    a sizeable table stored as one unsplittable file would otherwise run
    every map-side step in one task.  The round-robin shuffle is only taken
    when the scan has under half as many splits as the default parallelism
    and holds at least ``SPREAD_MIN_BYTES`` (below that one task is faster
    than a shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) * 2 >= cores or df.rdd.getNumPartitions() * 2 >= cores:
        return df
    from shoplake.sources.landing import file_size
    if sum(file_size(df.sparkSession, f) for f in files) >= SPREAD_MIN_BYTES:
        return df.repartition(cores)
    return df


def partitions_for(df: DataFrame) -> list[int]:
    """The number of partitions that keeps a task's memory the same as tables
    grow, in a list; empty if the session's own number is enough."""
    from shoplake.sources.landing import file_size, path_exists
    files = [unquote(f) for f in df.inputFiles()]
    wanted = -(-sum(file_size(df.sparkSession, f) for f in files if path_exists(df.sparkSession, f)) // PARTITION_BYTES)
    return [wanted] if wanted > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def read_landing(spark: SparkSession, data_dir: str, spec: S.TableSpec) -> DataFrame:
    """Landed rows of a source table with declared types plus ``landing_file``
    (``load_date`` for review snapshots)."""
    df = read_table(spark, data_dir, spec.landing_name)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    extra = "load_date" if spec is S.CUSTOMER_REVIEWS else "landing_file"
    return df.select(*cols, F.col(extra))


def with_batch(df: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Adds ``batch_date``: the file's DDMMYYYY date, or the snapshot's load date."""
    if spec is S.CUSTOMER_REVIEWS:
        return df.withColumn("batch_date", F.col("load_date"))
    return df.withColumn("batch_date", batch_date("landing_file"))


def latest_full_load(df: DataFrame) -> DataFrame:
    """Rows of the landing file with the latest date (a full-load table keeps
    only its last extract).

    The latest date is a one-row aggregate; the filter against it is a
    broadcast of a single value, so the table is scanned twice but never
    shuffled.
    """
    dated = df.withColumn("_bd", batch_date("landing_file"))
    last = dated.agg(F.max("_bd").alias("_last"))
    return (dated.join(F.broadcast(last), F.col("_bd") == F.col("_last"))
            .drop("_bd", "_last"))


def latest_state(df: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Per source key, the landed row with the greatest change timestamp.

    Rows tied on key and timestamp should be identical apart from the batch
    file; if they are not, the row of the later batch wins.  ``max_by`` is a
    hash aggregate with a map-side partial step, so a key landed many times
    is reduced before the shuffle.
    """
    cols = spec.columns
    value = F.struct(*[F.col(c) for c in cols])
    order = F.struct(F.col(spec.change_col), batch_date("landing_file"))
    agg = (df.groupBy(*spec.keys)
           .agg(F.max_by(value, order).alias("_v")))
    return agg.where(F.col("_v").isNotNull()).select(*[F.col(f"_v.{c}").alias(c) for c in cols])
