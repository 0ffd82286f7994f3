"""Analytics over sale lines: the latest state of each order line that can be
valued, with its order.

Sale lines are the newest landed version of every order line with a
product, a price and a positive quantity, inner-joined to the newest
landed version of its order.  Amount = price × quantity, kept as an exact
decimal until the final double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake import specs as S
from shoplake.functions.columns import days_since, line_amount, month_start
from shoplake.operators.pairs import pair_counts
from shoplake.operators.ranking import global_position
from shoplake.sources.tables import latest_full_load, latest_state, read_landing

AS_OF = "2024-07-01"


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest landed version of every order."""
    return latest_state(read_landing(spark, data_dir, S.ORDERS), S.ORDERS)


def latest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest landed version of every order line."""
    return latest_state(read_landing(spark, data_dir, S.ORDER_ITEMS), S.ORDER_ITEMS)


def sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """order_item_id, order_id, product_id, quantity, price, amount, customer_id, order_date."""
    items = (latest_items(spark, data_dir)
             .where(F.col("product_id").isNotNull() & F.col("price").isNotNull()
                    & (F.col("quantity") > 0)))
    orders = latest_orders(spark, data_dir).select("order_id", "customer_id", "order_date")
    return (items.select("order_item_id", "order_id", "product_id", "quantity", "price")
            .join(orders, "order_id")
            .withColumn("amount", line_amount()))


def _dbl(c):
    return c.cast("double")


def top_products_by_revenue(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue within each category (ties by product id).

    Per-product totals are a partial aggregate; the per-category ranking is
    a row_number filter, which Spark plans as a group limit applied before
    the category shuffle.
    """
    per_product = (sale_lines(spark, data_dir).groupBy("product_id")
                   .agg(F.sum("amount").alias("_rev"), F.sum("quantity").alias("units")))
    products = latest_full_load(read_landing(spark, data_dir, S.PRODUCTS)).select("product_id", "category_id")
    joined = per_product.join(products, "product_id", "left")
    w = Window.partitionBy("category_id").orderBy(F.col("_rev").desc(), F.col("product_id").asc())
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("category_id", F.col("rank").cast("int"), "product_id",
                         _dbl(F.col("_rev")).alias("revenue"), "units")


def customer_rfm(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile scores.

    Scores need each customer's position in a total order; positions come
    from a range-partitioned sort (``global_position``), not a one-task window.
    """
    lines = sale_lines(spark, data_dir).where(F.col("customer_id").isNotNull())
    base = (lines.groupBy("customer_id")
            .agg(F.max("order_date").alias("_last"), F.count_distinct("order_id").alias("frequency"),
                 F.sum("amount").alias("_money"))
            .select("customer_id", days_since("_last", as_of).alias("recency_days"), "frequency",
                    "_money"))
    _ckpt(spark)
    base = base.checkpoint()
    n = base.count()

    def score(df, order, name):
        p = global_position(df, order, "_p")
        return p.withColumn(name, (F.lit(1) + F.floor(F.col("_p") * 5 / F.lit(n))).cast("int")).drop("_p")

    r = score(base.select("customer_id", "recency_days"),
              [F.col("recency_days").desc(), F.col("customer_id").asc()], "r_score")
    f = score(base.select("customer_id", "frequency"),
              [F.col("frequency").asc(), F.col("customer_id").asc()], "f_score")
    m = score(base.select("customer_id", "_money"),
              [F.col("_money").asc(), F.col("customer_id").asc()], "m_score")
    return (base.join(r.drop("recency_days"), "customer_id").join(f.drop("frequency"), "customer_id")
            .join(m.drop("_money"), "customer_id")
            .select("customer_id", F.col("recency_days").cast("int"), "frequency",
                    _dbl(F.col("_money")).alias("monetary"), "r_score", "f_score", "m_score"))


def _ckpt(spark: SparkSession) -> None:
    """Make sure checkpoints go to the session's shared checkpoint folder."""
    from shoplake.session import checkpoint_dir
    checkpoint_dir(spark)


def _orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_orders(spark, data_dir).where(F.col("customer_id").isNotNull())


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly cohort (month of first order) ordering again in
    each later month, offsets 0 up to the last order month."""
    o = _orders_with_customer(spark, data_dir).select("customer_id", month_start("order_date").alias("m"))
    active = o.distinct()
    cohort = active.groupBy("customer_id").agg(F.min("m").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = o.agg(F.max("m")).first()[0]
    # Cohorts and offsets are months of the data's time span: a small grid.
    grid = sizes.withColumn("month_offset", F.explode(F.sequence(
        F.lit(0), F.months_between(F.lit(last), "cohort_month").cast("int"))))
    act = (active.join(cohort, "customer_id")
           .select("cohort_month", F.months_between("m", "cohort_month").cast("int").alias("month_offset"))
           .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers")))
    j = grid.join(act, ["cohort_month", "month_offset"], "left")
    return j.select("cohort_month", F.col("month_offset").cast("int"), "cohort_size",
                    F.coalesce(F.col("active_customers"), F.lit(0).cast("long")).alias("active_customers"),
                    (F.coalesce(F.col("active_customers"), F.lit(0)) / F.col("cohort_size")).cast("double")
                    .alias("retention"))


def category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units by category and month, with category subtotals
    (level 1) and a grand total (level 2)."""
    products = latest_full_load(read_landing(spark, data_dir, S.PRODUCTS)).select("product_id", "category_id")
    lines = (sale_lines(spark, data_dir).join(products, "product_id", "left")
             .withColumn("month", month_start("order_date")))
    r = (lines.rollup("category_id", "month")
         .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("_rev"),
              F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return r.select("category_id", "month", level.alias("level"), "units",
                    _dbl(F.col("_rev")).alias("revenue"))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (order_id, product_id) of the sale lines."""
    return sale_lines(spark, data_dir).select("order_id", "product_id").distinct()


def basket_pair_counts(spark: SparkSession, data_dir: str, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` baskets, with
    support and confidence both ways.

    Only products in at least ``min_orders`` baskets can be in such a pair,
    so other products are dropped before pairs are formed.
    """
    _ckpt(spark)
    b = baskets(spark, data_dir).checkpoint()
    per_product = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = per_product.where(F.col("orders") >= min_orders).select("product_id")
    pairs = pair_counts(b.join(frequent, "product_id"), "order_id", "product_id")
    pairs = pairs.where(F.col("pair_count") >= min_orders)
    pa = per_product.select(F.col("product_id").alias("item_a"), F.col("orders").alias("orders_a"))
    pb = per_product.select(F.col("product_id").alias("item_b"), F.col("orders").alias("orders_b"))
    j = pairs.join(pa, "item_a").join(pb, "item_b")
    return j.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                    F.col("pair_count").alias("pair_orders"), "orders_a", "orders_b",
                    (F.col("pair_count") / F.col("orders_a")).cast("double").alias("confidence_ab"),
                    (F.col("pair_count") / F.col("orders_b")).cast("double").alias("confidence_ba"))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and orders, every calendar day of the span, with a
    trailing seven-day revenue sum.

    After the daily aggregate there is one row per calendar day of the data's
    time span, so the trailing window runs on a small table.
    """
    lines = sale_lines(spark, data_dir).withColumn("day", F.to_date("order_date"))
    daily = lines.groupBy("day").agg(F.sum("amount").alias("_rev"),
                                     F.count_distinct("order_id").alias("_orders"))
    span = daily.agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    days = span.select(F.explode(F.sequence("_a", "_b")).alias("day"))
    zero = F.lit(0).cast("decimal(38,2)")
    full = (days.join(daily, "day", "left")
            .select("day", F.coalesce(F.col("_rev"), zero).alias("_rev"),
                    F.coalesce(F.col("_orders"), F.lit(0).cast("long")).alias("orders")))
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return full.select("day", _dbl(F.col("_rev")).alias("revenue"), "orders",
                       _dbl(F.sum("_rev").over(w)).alias("revenue_7d"))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin per product against its cheapest current supplier price."""
    bridge = latest_state(read_landing(spark, data_dir, S.PRODUCT_SUPPLIERS), S.PRODUCT_SUPPLIERS)
    cost = (bridge.groupBy("product_id").agg(F.min("supply_price").alias("_cost"))
            .where(F.col("_cost").isNotNull()))
    sales = (sale_lines(spark, data_dir).groupBy("product_id")
             .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("_rev")))
    j = sales.join(cost, "product_id")
    c = F.col("units") * F.col("_cost")
    margin = F.col("_rev") - c
    return j.select("product_id", "units", _dbl(F.col("_rev")).alias("revenue"), _dbl(c).alias("cost"),
                    _dbl(margin).alias("margin"),
                    F.when(F.col("_rev") != 0, _dbl(margin) / _dbl(F.col("_rev"))).alias("margin_share"))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the share of ordering customers who had ordered before."""
    o = _orders_with_customer(spark, data_dir)
    first = o.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    per_month = (o.select("customer_id", month_start("order_date").alias("month")).distinct()
                 .join(first, "customer_id"))
    r = per_month.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_first") < F.col("month").cast("timestamp")).alias("returning"))
    return r.select("month", "customers", "returning",
                    (F.col("returning") / F.col("customers")).cast("double").alias("repeat_rate"))


def approx_daily_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per UTC day (HyperLogLog++)."""
    o = _orders_with_customer(spark, data_dir)
    return (o.groupBy(F.to_date("order_date").alias("day"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of order value per month; ranks are
    within 1/``accuracy`` of the exact ones."""
    per_order = (sale_lines(spark, data_dir).groupBy("order_id")
                 .agg(F.sum("amount").alias("_v"), F.min("order_date").alias("_d")))
    m = per_order.groupBy(month_start("_d").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(_dbl(F.col("_v")), [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return m.select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_heavy_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sale lines, with line counts.

    Per-product counts are a hash aggregate whose partial step collapses a
    hot product before the shuffle, so the counts are exact and cost one
    shuffle of at most (partitions × products) rows; the threshold comes
    from the sum of the counts.
    """
    lines = sale_lines(spark, data_dir)
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = counts.agg(F.sum("approx_lines").alias("_total"))
    return (counts.join(F.broadcast(total), F.col("approx_lines") >= F.lit(share) * F.col("_total"))
            .drop("_total"))


def sampled_revenue_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                             seed: int = 17) -> DataFrame:
    """Monthly revenue estimated from a Bernoulli sample of order lines, with
    its standard error (Horvitz-Thompson)."""
    items = read_landing(spark, data_dir, S.ORDER_ITEMS).where(
        F.col("price").isNotNull() & F.col("quantity").isNotNull())
    kept = items.sample(withReplacement=False, fraction=fraction, seed=seed)
    amt = line_amount()
    inv = 1.0 / fraction
    g = kept.groupBy(month_start("updated_at").alias("month")).agg(
        F.sum(amt).alias("_s"), F.sum(amt * amt).alias("_s2"), F.count(F.lit(1)).alias("sampled_lines"))
    return g.select("month", (F.lit(inv) * _dbl(F.col("_s"))).alias("est_revenue"),
                    (F.lit(inv) * F.sqrt(F.lit(1 - fraction) * _dbl(F.col("_s2")))).alias("std_error"),
                    "sampled_lines")


def product_copurchase_rank(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """PageRank of products in the co-purchase graph (edge weight = orders
    holding both products)."""
    from shoplake.operators.graph import pagerank
    _ckpt(spark)
    b = baskets(spark, data_dir).checkpoint()
    pairs = pair_counts(b, "order_id", "product_id")
    edges = (pairs.select(F.col("item_a").alias("src"), F.col("item_b").alias("dst"), F.col("pair_count").alias("w"))
             .unionByName(pairs.select(F.col("item_b").alias("src"), F.col("item_a").alias("dst"),
                                       F.col("pair_count").alias("w"))))
    nodes = b.select(F.col("product_id").alias("node"))
    r = pagerank(nodes, edges.withColumn("w", F.col("w").cast("double")), rounds=rounds)
    return r.select(F.col("node").alias("product_id"), F.col("rank").cast("double"))
