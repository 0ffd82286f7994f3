"""Silver tables: latest full loads with quarantine flags, and type-2 histories.

Each function takes the landing folder and returns the table's rows; the
refresh job (``shoplake.plans.refresh``) writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake import specs as S
from shoplake.operators.history import ACTIVE, END, START, replay_history
from shoplake.operators.quality import missing_any
from shoplake.sources.tables import latest_full_load, read_landing, with_batch

HISTORY_COLS = [START, END, ACTIVE]


def history_input(spark: SparkSession, data_dir: str, spec: S.TableSpec) -> DataFrame:
    """Landed rows of a history table with their batch date."""
    return with_batch(read_landing(spark, data_dir, spec), spec)


def silver_form(history: DataFrame, spec: S.TableSpec) -> DataFrame:
    """A history as its silver table: with a quarantine flag if the table has required columns."""
    if not spec.required:
        return history.select(*spec.columns, *HISTORY_COLS)
    return history.select(*spec.columns, missing_any(spec.required).alias("is_quarantined"), *HISTORY_COLS)


def build_history(landed: DataFrame, spec: S.TableSpec, *, null_safe: bool = False) -> DataFrame:
    """Type-2 history of ``spec`` over landed rows carrying ``batch_date``."""
    hist = replay_history(landed, list(spec.keys), spec.columns, list(spec.tracked),
                          dedup=spec.dedup,
                          latest_col=spec.change_col if spec.latest_per_key else None,
                          null_safe=null_safe)
    return silver_form(hist, spec)


def silver_history(spark: SparkSession, data_dir: str, spec: S.TableSpec, *,
                   null_safe: bool = False) -> DataFrame:
    """Type-2 history of ``spec`` over every landed batch of ``data_dir``."""
    return build_history(history_input(spark, data_dir, spec), spec, null_safe=null_safe)


def build_snapshot(landed: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Latest full load of a snapshot table, each row flagged when a required
    column is NULL."""
    latest = latest_full_load(landed)
    return latest.select(*spec.columns, missing_any(spec.required).alias("is_quarantined"))


def silver_snapshot(spark: SparkSession, data_dir: str, spec: S.TableSpec) -> DataFrame:
    """Latest full load of ``spec`` with quarantine flags."""
    return build_snapshot(read_landing(spark, data_dir, spec), spec)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer history with a flag for a missing id, name or email."""
    return silver_history(spark, data_dir, S.CUSTOMERS)


def silver_customers_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer history where a change to or from NULL is a change."""
    return silver_history(spark, data_dir, S.CUSTOMERS, null_safe=True)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history over all landed batches."""
    return silver_history(spark, data_dir, S.ORDERS)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line history over all landed batches."""
    return silver_history(spark, data_dir, S.ORDER_ITEMS)


def silver_product_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge history on (supplier_id, product_id); copies are kept."""
    return silver_history(spark, data_dir, S.PRODUCT_SUPPLIERS)


def silver_customer_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review history across feed snapshots; every row of a snapshot applies."""
    return silver_history(spark, data_dir, S.CUSTOMER_REVIEWS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the latest full load, flagged when id or name is missing."""
    return silver_snapshot(spark, data_dir, S.CATEGORIES)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the latest full load, flagged when name or category is missing."""
    return silver_snapshot(spark, data_dir, S.PRODUCTS)


def silver_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers of the latest full load, flagged when id or name is missing."""
    return silver_snapshot(spark, data_dir, S.SUPPLIERS)


class Silver:
    """The eight silver tables of one landing folder, each built once per
    instance (the marts share them)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        builders = {
            "customers": lambda: silver_customers(self.spark, self.data_dir),
            "orders": lambda: silver_orders(self.spark, self.data_dir),
            "order_items": lambda: silver_order_items(self.spark, self.data_dir),
            "product_suppliers": lambda: silver_product_suppliers(self.spark, self.data_dir),
            "customer_reviews": lambda: silver_customer_reviews(self.spark, self.data_dir),
            "categories": lambda: silver_categories(self.spark, self.data_dir),
            "products": lambda: silver_products(self.spark, self.data_dir),
            "suppliers": lambda: silver_suppliers(self.spark, self.data_dir),
        }
        if name not in builders:
            raise AttributeError(name)
        return self._get(name, builders[name])
