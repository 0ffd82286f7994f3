"""Jobs whose tasks must not grow with the most frequent key, or with the tables."""

import re

import pytest

from shoplake.plans import margins, reports, silver
from shoplake.sources import tables


@pytest.fixture
def sorted_joins(spark):
    """Joins as they are planned for tables too large to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_of_a_product_meet_its_costs_in_parts(spark, small_dir, sorted_joins):
    assert re.search(r"hashpartitioning\(product_id#\d+L?, month#\d+, part#\d+,", plan(margins.margin_at_sale(spark, small_dir)))


def test_copies_are_counted_after_dealing_rows_out(spark, small_dir):
    assert "REPARTITION_BY_COL" in plan(reports.duplicate_row_report(spark, small_dir))
