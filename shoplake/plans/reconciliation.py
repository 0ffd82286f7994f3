"""Comparison of the current silver rows with the sources, key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake import specs as S
from shoplake.operators.history import ACTIVE
from shoplake.plans.silver import silver_history
from shoplake.session import scratch_path
from shoplake.sources.tables import latest_state, read_landing

STATES = ("equal", "different", "missing", "gone")


def key_states(source: DataFrame, silver: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The keys of both sides with ``state``: equal (the same set of rows on
    both), different, missing (only in the source) or gone (only in silver).

    Copies count once and NULL equals NULL.  Rows are dealt out by key once;
    both aggregates then run where the rows lie.
    """
    sided = lambda df, source: df.select(*cols, F.lit(source).alias("_source"))
    rows = (sided(source, True).unionByName(sided(silver, False)).repartition(*[F.col(k) for k in keys])
            .groupBy(*cols).agg(F.bool_or("_source").alias("_in_source"), F.bool_or(~F.col("_source")).alias("_in_silver")))
    state = (F.when(~F.bool_or("_in_silver"), "missing").when(~F.bool_or("_in_source"), "gone")
             .when(F.bool_and(F.col("_in_source") & F.col("_in_silver")), "equal").otherwise("different"))
    return rows.groupBy(*keys).agg(state.alias("state"))


def source_state(spark: SparkSession, data_dir: str, spec: S.TableSpec) -> DataFrame:
    """What the source holds now: the newest row of each key, or for reviews
    the newest snapshot."""
    landed = read_landing(spark, data_dir, spec)
    if spec.change_col:
        return latest_state(landed, spec)
    newest = landed.agg(F.max("load_date").alias("_newest"))
    return landed.join(F.broadcast(newest), F.col("load_date") == F.col("_newest")).select(*spec.columns)


def reconcile(spark: SparkSession, data_dir: str, unequal_root: str) -> DataFrame:
    """Number of keys by state for each history table.  The keys that are not
    equal are written to a folder per table under ``unequal_root`` in the same pass."""
    rows = []
    for spec in S.HISTORY_TABLES:
        silver = silver_history(spark, data_dir, spec).where(ACTIVE)
        states = key_states(source_state(spark, data_dir, spec), silver, list(spec.keys), spec.columns)
        counted = Observation(f"reconciled_{spec.name}")
        (states.observe(counted, *[F.count_if(F.col("state") == s).alias(s) for s in STATES])
         .where("state != 'equal'").write.parquet(f"{unequal_root.rstrip('/')}/{spec.silver_name}"))
        rows.append((spec.silver_name, *(counted.get.get(s, 0) for s in STATES)))
    return spark.createDataFrame(rows, "table_name string, equal_keys long, different_keys long, missing_keys long, gone_keys long")


def source_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciles all histories with the sources; unequal keys go to a new
    folder under the session's checkpoint directory."""
    return reconcile(spark, data_dir, scratch_path(spark, "unequal-keys"))
