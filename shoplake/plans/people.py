"""Customers as people: one record over all accounts of a person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import specs as S
from shoplake.functions.columns import line_amount
from shoplake.plans.graphs import customer_identity_resolution
from shoplake.plans.sales import latest_items, latest_orders
from shoplake.sources.tables import latest_state, read_landing


def _newest_filled(name: str) -> Column:
    """The value of the account that changed last (ties: least id) among those
    where it holds more than white space."""
    filled = F.col(name).rlike(r"\S")
    return F.max_by(name, F.when(filled, F.struct("updated_at", -F.col("customer_id")))).alias(name)


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person with accounts, newest name and email, orders, exact
    spending and reviews in the newest snapshot.

    Orders are summed per account before they meet the person, so an account
    with very many orders is one row in that join.
    """
    accounts = customer_identity_resolution(spark, data_dir).select("customer_id", F.col("cluster_id").alias("person_id"))

    spent = (latest_items(spark, data_dir).groupBy("order_id").agg(F.sum(line_amount()).alias("spent")))
    orders = latest_orders(spark, data_dir).where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
    per_account = (orders.join(spent, "order_id", "left").groupBy("customer_id")
                   .agg(F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order_date"), F.sum("spent").alias("spent")))

    reviews = read_landing(spark, data_dir, S.CUSTOMER_REVIEWS)
    newest = reviews.agg(F.max("load_date")).first()[0]
    reviewed = (reviews.where((F.col("load_date") == F.lit(newest)) & F.col("id").isNotNull()).select("id", "customer_id").distinct()
                .join(accounts, "customer_id").groupBy("person_id").agg(F.count_distinct("id").alias("reviews")))

    latest = latest_state(read_landing(spark, data_dir, S.CUSTOMERS), S.CUSTOMERS)
    people = (accounts.join(latest, "customer_id", "left").join(per_account, "customer_id", "left").groupBy("person_id")
              .agg(F.count(F.lit(1)).alias("accounts"), _newest_filled("name"), _newest_filled("email"),
                   F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.max("last_order_date").alias("last_order_date"),
                   F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(38,2)").alias("total_spent")))
    return (people.join(reviewed, "person_id", "left")
            .select("person_id", "accounts", "name", "email", "orders", "last_order_date", "total_spent",
                    F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews")))
