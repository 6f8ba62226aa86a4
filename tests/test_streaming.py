"""Streaming results must match batch regardless of arrival order, batch boundaries or restarts."""

import pytest

from tests import shops
from tests.support import rows_of
from tillstar.queries.streams import STREAM_JOBS

STREAMED_TABLES = {
    "clean_items": ["order_items_raw"],
    "fact_sales": ["order_items_raw", "orders_raw"],
    "daily_channel_revenue": ["order_items_raw"],
    "recent_order_feed": ["order_items_raw"],
    "rfm_metrics": ["orders_raw"],
    "order_upserts": ["order_updates"],
    "quality_counters": ["orders_raw"],
}


def test_running_stream_processes_new_files(spark, tmp_path):
    items = shops.make_worked_example_tables()["order_items_raw"]
    landing_dir = shops.append_landing_files(
        tmp_path / "landing", {"order_items_raw": items[:3]}
    )
    job = STREAM_JOBS["clean_items"](spark, landing_dir, str(tmp_path / "job"))
    query = job.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert job.read().count() == 2
        staging_file = tmp_path / "draft.parquet"
        shops.write_rows(staging_file, "order_items_raw", items[3:])
        staging_file.rename(
            tmp_path / "landing/order_items_raw.parquet/part-001.parquet"
        )
        query.processAllAvailable()
        assert job.read().count() == 8
    finally:
        query.stop()
