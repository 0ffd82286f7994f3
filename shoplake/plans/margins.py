"""Margins at the supply prices in force when an order was placed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake import specs as S
from shoplake.functions.columns import batch_date, month_start
from shoplake.plans.sales import sale_lines
from shoplake.sources.tables import latest_full_load, read_landing

SALE_PARTS = 16


def least_supply_prices(bridge: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """The least price over all suppliers of a product as steps in time, cut at
    months: product_id, month, since, until (null: to the month's end), unit_cost.

    ``bridge`` holds the landed supply prices.  Only months from ``first`` to
    ``last`` are covered.  Cutting spreads a product with many suppliers over
    the months, and a sale meets the steps of its own month only.
    """
    landed = (bridge.groupBy("product_id", "supplier_id", "last_updated")
              .agg(F.max_by("supply_price", batch_date("landing_file")).alias("price"))
              .where(F.col("last_updated") <= F.lit(last)))
    following = F.lead("last_updated").over(Window.partitionBy("product_id", "supplier_id").orderBy("last_updated"))
    spans = (landed.select("product_id", "price", F.greatest("last_updated", F.lit(first)).alias("since"),
                           F.coalesce(following, F.lit(last) + F.expr("INTERVAL 1 DAY")).alias("until"))
             .where("since < until"))
    months = spans.withColumn("month", F.explode(F.sequence(month_start("since"), month_start("until"), F.expr("INTERVAL 1 MONTH"))))
    parts = (months.withColumn("since", F.greatest("since", F.col("month").cast("timestamp")))
             .withColumn("until", F.least("until", F.add_months("month", 1).cast("timestamp"))).where("since < until"))

    p, s = parts.select("product_id", "month", "since").distinct().alias("p"), parts.where("price IS NOT NULL").alias("s")
    steps = (p.join(s, F.expr("p.product_id = s.product_id AND p.month = s.month AND s.since <= p.since AND p.since < s.until"), "left")
             .groupBy("p.product_id", "p.month", "p.since").agg(F.min("s.price").alias("unit_cost")))
    return steps.withColumn("until", F.lead("since").over(Window.partitionBy("product_id", "month").orderBy("since")))


def margin_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, cost and margin per category, each sale costed at the
    cheapest supply price of its moment, so later price changes leave past
    months alone.  Sales without a known price count as revenue only.

    Lines are summed per month and product before the catalogue is joined.
    """
    lines = (sale_lines(spark, data_dir).where(F.col("order_date").isNotNull())
             .select("product_id", "quantity", "amount", "order_date", month_start("order_date").alias("month")))
    orders = read_landing(spark, data_dir, S.ORDERS)
    first, last = orders.agg(F.min("order_date"), F.max("order_date")).first()
    steps = least_supply_prices(read_landing(spark, data_dir, S.PRODUCT_SUPPLIERS), first, last)
    at_sale = F.expr("l.product_id = c.product_id AND l.month = c.month AND l.part = c.part AND l.order_date >= c.since "
                     "AND (c.until IS NULL OR l.order_date < c.until)")
    costed = F.when(F.col("unit_cost").isNotNull(), F.col("amount"))
    # A product that sells very often meets copies of its steps in several tasks.
    lines = lines.withColumn("part", F.pmod(F.xxhash64("order_date"), F.lit(SALE_PARTS)).cast("int"))
    steps = steps.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALE_PARTS - 1))))
    sums = (lines.alias("l").join(steps.alias("c"), at_sale, "left").groupBy("l.product_id", "l.month")
            .agg(F.sum("amount").alias("revenue"), F.sum(costed).alias("costed_revenue"),
                 F.sum(F.col("unit_cost") * F.col("quantity")).alias("cost")))
    products = latest_full_load(read_landing(spark, data_dir, S.PRODUCTS)).select("product_id", "category_id")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,2)").alias(name)
    return (sums.join(products, "product_id", "left").groupBy(F.col("month").alias("order_month"), "category_id")
            .agg(total("revenue"), total("costed_revenue"), total("cost"))
            .withColumn("margin", (F.col("costed_revenue") - F.col("cost")).cast("decimal(38,2)")))
