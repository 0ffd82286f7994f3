"""Data quality flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_any(required: list[str] | tuple[str, ...]) -> Column:
    """True when any required column is NULL; empty or blank strings pass."""
    if not required:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])


def quarantine_flag(df: DataFrame, required, name: str = "is_quarantined") -> DataFrame:
    """Flags, but keeps, rows with a required column missing."""
    return df.withColumn(name, missing_any(required))
