"""Orders and items that arrive as streams."""

from __future__ import annotations

import datetime as dt

from merchlens.sources.schemas import ORDER_HEADERS, ORDER_LINES
from merchlens.streaming.order_match import read_matches, start_order_match

DAY = dt.date(2024, 1, 1)


def test_restarts_late_items_and_repeated_rows_change_nothing(spark, scratch):
    headers = [(1, 7, DAY, "delivered", None), (2, 8, DAY, None, None), (1, 7, DAY, "delivered", None)]
    lines = [(10, 1, 5, 2.0, 0.5), (11, 1, 5, 3.0, None), (12, 3, 5, 4.0, 1.0), (10, 1, 5, 2.0, 0.5)]
    folders = f"{scratch}/headers", f"{scratch}/lines"
    # Each round brings one row a table, items first for order 1, and then stops.
    for header, line in zip([None, *headers], lines):
        for folder, row, schema in zip(folders, (header, line), (ORDER_HEADERS, ORDER_LINES)):
            spark.createDataFrame([row] if row else [], schema).coalesce(1).write.mode("append").parquet(folder)
        query = start_order_match(spark, *folders, f"{scratch}/state")
        query.awaitTermination()
        assert query.exception() is None
    assert sorted(tuple(r) for r in read_matches(spark, f"{scratch}/state").collect()) == [
        (1, "complete", 7, DAY, "delivered", 2, 2.5), (2, "no items", 8, DAY, None, 0, 0.0), (3, "no order", None, None, None, 1, 5.0)]
