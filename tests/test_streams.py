"""Streams over landing batches that arrive as several part files."""

import datetime as dt

from pyspark.sql import types as T

from shoplake import specs as S
from shoplake.streaming import jobs


def test_hourly_sales_take_a_batch_as_a_whole(spark, tmp_path):
    """Late rows are judged by earlier batches, not by other parts of their own."""
    columns = [*S.ORDER_ITEMS.columns, "landing_file"]

    def land(part, batch, times):
        row = {"order_item_id": 1, "order_id": 1, "product_id": 1, "quantity": 2, "price": None, "landing_file": f"order_items_{batch}.json"}
        schema = T.StructType([*S.ORDER_ITEMS.schema.fields, T.StructField("landing_file", T.StringType())])
        rows = [tuple({**row, "updated_at": t}[c] for c in columns) for t in times]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/{part}")

    land("a", "01062024", [dt.datetime(2024, 5, 31, 12)])
    land("b", "01062024", [dt.datetime(2024, 5, 20, 12)])
    land("c", "02062024", [dt.datetime(2024, 5, 20, 12), dt.datetime(2024, 5, 30, 12), dt.datetime(2024, 6, 1, 12)])
    state, _ = jobs.hourly_sales(spark, f"{tmp_path}/in/*", f"{tmp_path}/state", f"{tmp_path}/emitted", f"{tmp_path}/checkpoint")
    assert sorted((r.window_start.day, r.lines) for r in jobs.hourly_result(state).collect()) == [(1, 1), (20, 1), (30, 1), (31, 1)]
