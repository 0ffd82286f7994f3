"""A history over batches whose source changed its schema.  All rows are made up for the test."""

import json

import pytest

from shoplake import specs as S
from shoplake.plans.schema_changes import history_of_changed_source

AT = "2024-06-01T00:00:00.000001Z"
OLD = {"order_item_id": 1, "order_id": 1, "product_id": 1, "quantity": 2, "price": 1.5, "updated_at": AT}
NEW = {"order_item_id": 1, "order_id": 1, "product_id": 1, "quantity": "2", "unit_price": 1.5, "updated_at": AT, "channel": "web"}


def history(spark, root, batches):
    for name, rows in batches.items():
        folder = root / "landing" / name
        folder.mkdir(parents=True)
        (folder / "part-0.json").write_text("\n".join(map(json.dumps, rows)))
    found = history_of_changed_source(spark, f"{root}/landing", f"{root}/store", S.ORDER_ITEMS,
                                      added={"channel": "string"}, renamed={"unit_price": "price"})
    return sorted((r.order_item_id, r.quantity, float(r.price), r.channel, r.is_active) for r in found.collect())


def test_new_schema_changes_no_version(spark, tmp_path):
    got = history(spark, tmp_path, {"order_items_01062024.json": [OLD], "order_items_02062024.json": [NEW, {**NEW, "order_item_id": 2}]})
    assert got == [(1, 2, 1.5, None, True), (2, 2, 1.5, "web", True)]


def test_value_that_does_not_fit_fails(spark, tmp_path):
    with pytest.raises(Exception, match="two"):
        history(spark, tmp_path, {"order_items_01062024.json": [{**NEW, "quantity": "two"}]})
