"""Global positions in a total order without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
``global_position`` range-partitions and sorts the rows instead, counts
the rows of each partition, and adds the count of all earlier partitions
to the row's index inside its partition.  The sorted rows are written to
the checkpoint folder first so the partition counts and row indexes come
from the same data even when a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import checkpoint_dir


def global_position(df: DataFrame, order: list[Column], name: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 0-based position of the row in ``order`` (a total order)."""
    checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
               .checkpoint())
    counts = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny by construction.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (sorted_.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_idx")).drop("_pid", "_idx", "_off"))
