"""Data quality and landing reports.

They read the landed tables as they are (all batches, copies included) and
describe what arrived: batch profiles, copies, late rows, dangling
references, quarantined rows and rows that cannot be valued.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import specs as S
from shoplake.functions.columns import batch_date, batch_table, email_norm, line_amount, parse_review_date
from shoplake.sources.tables import latest_state, read_landing, read_table


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def landing_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table and landing file: rows, distinct keys and the span of
    change timestamps."""
    parts = []
    for spec in S.BATCH_TABLES:
        df = read_landing(spark, data_dir, spec)
        key = F.struct(*spec.keys) if len(spec.keys) > 1 else F.col(spec.keys[0])
        parts.append(df.groupBy("landing_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"),
            F.min(spec.change_col).alias("min_change"), F.max(spec.change_col).alias("max_change")))
    return _union(parts).select(batch_table("landing_file").alias("table_name"), "landing_file",
                                batch_date("landing_file").alias("batch_date"), "rows", "distinct_keys",
                                "min_change", "max_change")


def quarantine_summary(silver_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and quarantined rows of each flagged silver table."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("total_rows"),
                              F.count_if(F.col("is_quarantined")).alias("quarantined_rows"))
             .select(F.lit(name).alias("table_name"), "total_rows", "quarantined_rows")
             for name, df in silver_tables.items()]
    return _union(parts).withColumn(
        "quarantined_share", F.try_divide(F.col("quarantined_rows").cast("double"), F.col("total_rows").cast("double")))


def quarantined_rows(df: DataFrame) -> DataFrame:
    """The rows of a flagged table set aside for review."""
    return df.where(F.col("is_quarantined"))


def build_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine summary of the flagged silver tables of ``data_dir``."""
    from shoplake.plans.silver import Silver
    s = Silver(spark, data_dir)
    return quarantine_summary({"silver_categories": s.categories, "silver_products": s.products,
                               "silver_suppliers": s.suppliers, "silver_customers": s.customers})


def late_arrival_report(spark: SparkSession, data_dir: str, first_batch: str = "2024-06-01",
                        extract_hour: int = 5) -> DataFrame:
    """Rows whose change time is older than the previous daily extract of
    their batch, per table and batch, with the longest delay in hours."""
    parts = []
    for spec in (S.CUSTOMERS, S.ORDERS, S.ORDER_ITEMS, S.PRODUCT_SUPPLIERS):
        df = read_landing(spark, data_dir, spec).select("landing_file", F.col(spec.change_col).alias("_chg"))
        parts.append(df)
    rows = _union(parts).withColumn("batch_date", batch_date("landing_file"))
    prev_extract = F.timestamp_seconds((F.unix_date("batch_date").cast("long") - 1) * 86400 + extract_hour * 3600)
    late = rows.where((F.col("batch_date") > F.to_date(F.lit(first_batch))) & (F.col("_chg") < prev_extract))
    delay = (F.unix_micros(prev_extract) - F.unix_micros("_chg")) / F.lit(3_600_000_000.0)
    return (late.groupBy(batch_table("landing_file").alias("table_name"), "batch_date")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max(delay).cast("double").alias("max_delay_hours")))


# (relation name, referencing spec, column, referenced spec, column)
RELATIONS = [
    ("order_items.order_id", S.ORDER_ITEMS, "order_id", S.ORDERS, "order_id"),
    ("order_items.product_id", S.ORDER_ITEMS, "product_id", S.PRODUCTS, "product_id"),
    ("product_suppliers.product_id", S.PRODUCT_SUPPLIERS, "product_id", S.PRODUCTS, "product_id"),
    ("customer_reviews.product_id", S.CUSTOMER_REVIEWS, "product_id", S.PRODUCTS, "product_id"),
    ("products.category_id", S.PRODUCTS, "category_id", S.CATEGORIES, "category_id"),
    ("shop_orders.customer_id", S.ORDERS, "customer_id", S.CUSTOMERS, "customer_id"),
    ("customer_reviews.customer_id", S.CUSTOMER_REVIEWS, "customer_id", S.CUSTOMERS, "customer_id"),
    ("product_suppliers.supplier_id", S.PRODUCT_SUPPLIERS, "supplier_id", S.SUPPLIERS, "supplier_id"),
]


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relation: NULL references, references to no row of the referenced
    table in any batch, and distinct dangling values.

    References are first counted per value (a partial aggregate), then
    anti-joined with the distinct referenced keys, so a hot value costs one
    row in the join.
    """
    parts = []
    for name, src, col, dst, dcol in RELATIONS:
        refs = read_landing(spark, data_dir, src).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        keys = read_landing(spark, data_dir, dst).select(F.col(dcol).alias("v")).where(F.col("v").isNotNull()).distinct()
        nulls = refs.where(F.col("v").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("null_rows"))
        dangling = (refs.where(F.col("v").isNotNull()).join(keys, "v", "left_anti")
                    .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("dangling_rows"),
                         F.count(F.lit(1)).alias("dangling_values")))
        # Both sides are single-row aggregates.
        parts.append(nulls.join(dangling, how="inner", on=F.lit(True))
                     .select(F.lit(name).alias("relation"), F.col("null_rows").cast("long"),
                             F.col("dangling_rows").cast("long"), "dangling_values"))
    return _union(parts)


def order_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stated total differs from the sum of their latest lines."""
    orders = latest_state(read_landing(spark, data_dir, S.ORDERS), S.ORDERS).where(F.col("total_amount").isNotNull())
    items = latest_state(read_landing(spark, data_dir, S.ORDER_ITEMS), S.ORDER_ITEMS)
    lines = items.groupBy("order_id").agg(F.sum(line_amount()).alias("_s"), F.count(F.lit(1)).alias("_n"))
    j = orders.select("order_id", "total_amount").join(lines, "order_id", "left")
    lines_total = F.coalesce(F.col("_s"), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)")
    return (j.select("order_id", "total_amount", lines_total.alias("lines_total"),
                     F.coalesce(F.col("_n"), F.lit(0).cast("long")).alias("line_count"))
            .where(F.col("total_amount") != F.col("lines_total"))
            .select("order_id", "total_amount", "lines_total",
                    (F.col("total_amount") - F.col("lines_total")).cast("decimal(38,2)").alias("difference"),
                    "line_count"))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing table: exact copies and copies re-sent in another batch."""
    parts = []
    for spec in S.ALL:
        df = read_table(spark, data_dir, spec.landing_name)
        batch_col = "load_date" if spec is S.CUSTOMER_REVIEWS else "landing_file"
        content = [c for c in df.columns if c != batch_col]
        # Copies are rare, so rows are dealt out by content once and counted there.
        per_row = df.repartition(*content).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_content = per_row.groupBy(*content).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
        agg = per_content.agg(F.sum("_n").alias("total_rows"), F.sum("_rows").alias("distinct_rows"),
                              F.count(F.lit(1)).alias("distinct_content"))
        parts.append(agg.select(F.lit(spec.landing_name).alias("table_name"),
                                F.col("total_rows").cast("long"), F.col("distinct_rows").cast("long"),
                                "distinct_content"))
    return _union(parts).select("table_name", "total_rows", "distinct_rows", "distinct_content",
                                (F.col("total_rows") - F.col("distinct_rows")).alias("exact_copies"),
                                (F.col("distinct_rows") - F.col("distinct_content")).alias("resent_copies"))


def shared_email_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of different customers sharing one email once case and
    surrounding blanks are ignored (latest state of each customer)."""
    c = latest_state(read_landing(spark, data_dir, S.CUSTOMERS), S.CUSTOMERS)
    e = c.select("customer_id", email_norm("email").alias("email_norm")).where(F.col("email_norm").isNotNull())
    g = e.groupBy("email_norm").agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
    return (g.select("email_norm", F.size("customer_ids").cast("long").alias("customer_count"), "customer_ids")
            .where(F.col("customer_count") >= 2))


def review_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with its free-text date parsed into a date."""
    r = read_landing(spark, data_dir, S.CUSTOMER_REVIEWS)
    return r.select("id", "load_date", "review_date", parse_review_date("review_date").alias("review_day"))


def invalid_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest order lines that cannot be valued, with the first reason."""
    i = latest_state(read_landing(spark, data_dir, S.ORDER_ITEMS), S.ORDER_ITEMS)
    reason = (F.when(F.col("product_id").isNull(), "no product")
              .when(F.col("price").isNull(), "no price")
              .when(F.col("quantity").isNull(), "no quantity")
              .when(F.col("quantity") <= 0, "non-positive quantity"))
    return (i.select("order_item_id", "order_id", "product_id", "quantity", "price", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed source table: its newest batch, how many batches landed,
    the last successful audit, and how many batches landed after it (landed
    but never audited, so invisible to the next watermark)."""
    parts = []
    for spec in S.BATCH_TABLES:
        df = read_landing(spark, data_dir, spec)
        parts.append(df.select("landing_file").distinct())
    files = _union(parts).select(batch_table("landing_file").alias("table_name"),
                                 batch_date("landing_file").alias("batch_date"))
    audited = (read_table(spark, data_dir, "audit_log").where(F.col("status") == "SUCCESS")
               .groupBy(F.col("tablename").alias("table_name")).agg(F.max("load_timestamp").alias("last_audited")))
    j = files.join(audited, "table_name", "left")
    late = F.col("last_audited").isNull() | (F.col("batch_date") > F.to_date("last_audited"))
    return (j.groupBy("table_name").agg(
        F.max("batch_date").alias("last_batch_date"), F.count(F.lit(1)).alias("batches"),
        F.max("last_audited").alias("last_audited"), F.count_if(late).alias("unaudited_batches")))
