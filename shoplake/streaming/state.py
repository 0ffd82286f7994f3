"""Per-epoch committed tables for ``foreachBatch`` sinks.

``EpochTable.write(epoch, df)`` stores the table's full state after an
epoch under a fresh attempt folder and then appends (epoch, attempt) to a
commit log.  ``latest_before(epoch)`` returns the state committed by the
newest earlier epoch, so replaying an epoch recomputes it from the same
starting point and never applies it twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sources.landing import path_exists

COMMIT_SCHEMA = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType()),
                              T.StructField("committed_at", T.TimestampType())])


class EpochTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._cache: dict[int, str] | None = None

    def _commits(self) -> list[tuple[int, str]]:
        """Committed (epoch, attempt), read once per object and then kept in step
        with ``write``; the first commit of an epoch wins."""
        if self._cache is None:
            log = f"{self.root}/_commits"
            rows = []
            if path_exists(self.spark, log):
                rows = (self.spark.read.schema(COMMIT_SCHEMA).parquet(log)
                        .select("epoch", "attempt", "committed_at").collect())
            self._cache = {}
            for e, a, _ in sorted(rows, key=lambda r: (r[0], r[2])):
                self._cache.setdefault(e, a)
        return sorted(self._cache.items())

    def committed(self, epoch: int) -> bool:
        return any(e == epoch for e, _ in self._commits())

    def latest_before(self, epoch: int | None = None) -> DataFrame:
        done = [(e, a) for e, a in self._commits() if epoch is None or e < epoch]
        if not done:
            return self.spark.createDataFrame([], self.schema)
        e, a = done[-1]
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/epoch={e}/attempt={a}")

    def all_committed(self) -> DataFrame:
        """Union of the rows written by every committed epoch."""
        paths = [f"{self.root}/epoch={e}/attempt={a}" for e, a in self._commits()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, epoch: int, df: DataFrame) -> None:
        attempt = uuid.uuid4().hex[:12]
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("errorifexists").parquet(f"{self.root}/epoch={epoch}/attempt={attempt}")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (self.spark.createDataFrame([(epoch, attempt, now)], COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_commits"))
        self._commits()
        self._cache.setdefault(epoch, attempt)
