"""Queries over the ingestion control tables read as they are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.ingest import watermarks
from shoplake.sources.config import config_problems
from shoplake.sources.tables import read_table


def watermark_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower bound of the next incremental extract of every enabled table."""
    return watermarks(read_table(spark, data_dir, "ingest_config"), read_table(spark, data_dir, "audit_log"))


def config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the hand-edited config, one row per (config row, problem)."""
    return config_problems(read_table(spark, data_dir, "ingest_config"))
