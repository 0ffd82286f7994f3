"""Plain SQL statements of what some queries return, used to test them.

Each statement reads the landed tables as views under their own names
(categories, products, customers, shop_orders, order_items, suppliers,
product_suppliers, customer_reviews, ingest_config, audit_log) and is
written for DuckDB.  The statements are kept in ``sql/<query>.sql`` next
to this module; joins are written plainly, so they check the Spark plans
(which aggregate before joining) independently.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


_INCLUDE = re.compile(r"\{\{\s*(_[a-z0-9_]+)\s*\}\}")


def _fragment(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(l for l in lines if not l.startswith("--")).strip()


def sql_text(name: str) -> str:
    """The statement stored for query ``name``, with ``{{ _fragment }}``
    references replaced by the shared CTE fragments of the same folder."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: _fragment(m.group(1)), text)


def available() -> list[str]:
    """Names of the stored statements."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
