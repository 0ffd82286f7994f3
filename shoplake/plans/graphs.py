"""Connected groups: customers sharing emails, and supply clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import specs as S
from shoplake.functions.columns import email_norm
from shoplake.operators.graph import bipartite_components
from shoplake.sources.tables import read_landing


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer accounts linked transitively through a shared normalised
    email in any landed version; cluster = least customer id of the group."""
    c = read_landing(spark, data_dir, S.CUSTOMERS)
    nodes = c.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    edges = c.select("customer_id", email_norm("email").alias("email")).where(F.col("email").isNotNull())
    comp = (bipartite_components(edges, "customer_id", "email").where(F.col("side") == "left")
            .select(F.col("node").cast("long").alias("customer_id"), F.col("component").alias("cluster_id")))
    labelled = (nodes.join(comp, "customer_id", "left")
                .select("customer_id", F.coalesce("cluster_id", "customer_id").alias("cluster_id")))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def supplier_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of suppliers and products through the supply bridge;
    component = least product id in it."""
    b = read_landing(spark, data_dir, S.PRODUCT_SUPPLIERS)
    comp = bipartite_components(b.select("product_id", "supplier_id"), "product_id", "supplier_id")
    nodes = comp.select(F.when(F.col("side") == "left", "product").otherwise("supplier").alias("node_kind"),
                        F.col("node").cast("long").alias("node_id"), F.col("component").alias("component_id"))
    sizes = nodes.groupBy("component_id").agg(
        F.count_if(F.col("node_kind") == "product").alias("component_products"),
        F.count_if(F.col("node_kind") == "supplier").alias("component_suppliers"))
    return nodes.join(sizes, "component_id").select("node_kind", "node_id", "component_id",
                                                    "component_products", "component_suppliers")
