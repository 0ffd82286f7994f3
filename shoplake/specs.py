"""Declarative description of every source table.

One ``TableSpec`` per landing table replaces hand-written per-table SQL: the
history, quality and profile jobs read keys, tracked columns, required
columns and the change-timestamp column from here, so each operator works
on any table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class TableSpec:
    name: str                      # source table name (as in config and audit log)
    landing_name: str              # name of the landing table / folder
    schema: T.StructType           # source columns, without landing_file
    keys: tuple[str, ...]          # source key
    change_col: str | None         # change timestamp (watermark column)
    tracked: tuple[str, ...] = ()  # columns compared by the type-2 history
    required: tuple[str, ...] = () # NULL in any of these quarantines the row
    history: bool = False          # type-2 history (else latest full load)
    dedup: bool = True             # drop exact copies inside a batch
    latest_per_key: bool = True    # keep only the newest rows of a key in a batch
    database: str = "shop_db"
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def silver_name(self) -> str:
        return f"silver_{self.name}"


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CATEGORIES = TableSpec(
    name="categories", landing_name="categories",
    schema=_schema(("category_id", T.LongType()), ("name", T.StringType()),
                   ("updated_at", T.TimestampType())),
    keys=("category_id",), change_col="updated_at",
    required=("category_id", "name"))

PRODUCTS = TableSpec(
    name="products", landing_name="products",
    schema=_schema(("product_id", T.LongType()), ("name", T.StringType()),
                   ("category_id", T.LongType()), ("price", MONEY),
                   ("updated_at", T.TimestampType())),
    keys=("product_id",), change_col="updated_at",
    required=("category_id", "name"))

CUSTOMERS = TableSpec(
    name="customers", landing_name="customers",
    schema=_schema(("customer_id", T.LongType()), ("name", T.StringType()),
                   ("email", T.StringType()), ("updated_at", T.TimestampType())),
    keys=("customer_id",), change_col="updated_at",
    tracked=("name", "email", "updated_at"),
    required=("customer_id", "name", "email"), history=True)

ORDERS = TableSpec(
    name="orders", landing_name="shop_orders",
    schema=_schema(("order_id", T.LongType()), ("customer_id", T.LongType()),
                   ("order_date", T.TimestampType()), ("total_amount", MONEY),
                   ("updated_at", T.TimestampType())),
    keys=("order_id",), change_col="updated_at",
    tracked=("customer_id", "order_date", "total_amount", "updated_at"),
    history=True)

ORDER_ITEMS = TableSpec(
    name="order_items", landing_name="order_items",
    schema=_schema(("order_item_id", T.LongType()), ("order_id", T.LongType()),
                   ("product_id", T.LongType()), ("quantity", T.LongType()),
                   ("price", MONEY), ("updated_at", T.TimestampType())),
    keys=("order_item_id",), change_col="updated_at",
    tracked=("order_id", "product_id", "quantity", "price", "updated_at"),
    history=True)

SUPPLIERS = TableSpec(
    name="suppliers", landing_name="suppliers",
    schema=_schema(("supplier_id", T.LongType()), ("supplier_name", T.StringType()),
                   ("contact_name", T.StringType()), ("phone", T.StringType()),
                   ("email", T.StringType()), ("address", T.StringType()),
                   ("city", T.StringType()), ("country", T.StringType()),
                   ("created_at", T.TimestampType())),
    keys=("supplier_id",), change_col="created_at",
    required=("supplier_id", "supplier_name"), database="supply_db")

PRODUCT_SUPPLIERS = TableSpec(
    name="product_suppliers", landing_name="product_suppliers",
    schema=_schema(("supplier_id", T.LongType()), ("product_id", T.LongType()),
                   ("supply_price", MONEY), ("last_updated", T.TimestampType())),
    keys=("supplier_id", "product_id"), change_col="last_updated",
    tracked=("supply_price", "last_updated"), history=True, dedup=False,
    database="supply_db")

CUSTOMER_REVIEWS = TableSpec(
    name="customer_reviews", landing_name="customer_reviews",
    schema=_schema(("id", T.StringType()), ("customer_id", T.LongType()),
                   ("product_id", T.LongType()), ("rating", T.LongType()),
                   ("review_text", T.StringType()), ("review_date", T.StringType())),
    keys=("id",), change_col=None,
    tracked=("customer_id", "product_id", "rating", "review_text", "review_date"),
    history=True, dedup=False, latest_per_key=False, database="review_api")

ALL = (CATEGORIES, PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS, SUPPLIERS,
       PRODUCT_SUPPLIERS, CUSTOMER_REVIEWS)
BY_NAME = {s.name: s for s in ALL}
BY_LANDING = {s.landing_name: s for s in ALL}

# Landing tables that arrive as dated JSON batches (reviews arrive as snapshots).
BATCH_TABLES = (CATEGORIES, PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS, SUPPLIERS,
                PRODUCT_SUPPLIERS)
HISTORY_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCT_SUPPLIERS, CUSTOMER_REVIEWS)
SNAPSHOT_TABLES = (CATEGORIES, PRODUCTS, SUPPLIERS)

INGEST_CONFIG_SCHEMA = _schema(
    ("database", T.StringType()), ("datasource", T.StringType()),
    ("tablename", T.StringType()), ("loadtype", T.StringType()),
    ("watermark", T.StringType()), ("is_active", T.IntegerType()),
    ("targetpath", T.StringType()))

AUDIT_SCHEMA = _schema(
    ("tablename", T.StringType()), ("load_type", T.StringType()),
    ("record_count", T.LongType()), ("load_timestamp", T.TimestampType()),
    ("status", T.StringType()))

# Audit rows written by this library also carry the source and the highest
# change timestamp of the batch, so the next watermark never skips a change.
AUDIT_SCHEMA_EXT = _schema(
    ("tablename", T.StringType()), ("datasource", T.StringType()),
    ("load_type", T.StringType()), ("record_count", T.LongType()),
    ("high_watermark", T.TimestampType()), ("load_timestamp", T.TimestampType()),
    ("status", T.StringType()))

RUN_LOG_SCHEMA = _schema(
    ("timestamp", T.StringType()), ("event_type", T.StringType()),
    ("message", T.StringType()), ("table", T.StringType()))
