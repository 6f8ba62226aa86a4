"""The recent order feed, updated incrementally as items arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.reports.orders import FEED_LENGTH, format_feed_entries, get_latest_lines
from tillstar.schemas import DATE, INT, MONEY, TEXT, schema_of
from tillstar.sources.keyed_table import KeyedTable
from tillstar.streaming.job import StaticTable, StreamJob
from tillstar.warehouse.cleaning import repair_items
from tillstar.warehouse.fact import filter_valid_date_headers, add_line_sales
from tillstar.warehouse.incremental import item_table
from tillstar.warehouse.slicing import filter_delivered, join_dimensions

_FEED_LINE_SCHEMA = schema_of(
    order_item_id=TEXT,
    order_id=TEXT,
    order_date=DATE,
    order_status=TEXT,
    channel=TEXT,
    city=TEXT,
    category=TEXT,
    sales_amount=MONEY,
)


class RecentOrderFeed(StreamJob):
    """Maintains a feed of the latest delivered order lines from registered customers.

    Orders, customers and products are static. Replacing a line in the feed can bring back one that
    was evicted earlier, so all eligible lines are stored sorted in feed order and the feed is
    computed from that table's leading files.
    """

    @cached_property
    def _categories(self) -> StaticTable:
        return StaticTable(
            self.star.dim_products.select("product_id", "category"), "product_id"
        )

    @cached_property
    def _eligible_orders(self) -> StaticTable:
        headers = filter_delivered(filter_valid_date_headers(self.star.headers))
        headers_with_city = join_dimensions(headers, self.star, customer=["city"])
        feed_columns = [
            name
            for name in headers_with_city.columns
            if name in _FEED_LINE_SCHEMA.names
        ]
        return StaticTable(headers_with_city.select(*feed_columns), "order_id")

    @cached_property
    def _eligible_lines(self) -> KeyedTable:
        schema = schema_of(*_FEED_LINE_SCHEMA, age=INT)
        key = ["age", "order_item_id"]
        return KeyedTable(self.spark, f"{self.folder}/eligible_lines", schema, key)

    @cached_property
    def _feed(self) -> KeyedTable:
        schema = schema_of(*_FEED_LINE_SCHEMA, position=INT)
        return KeyedTable(self.spark, f"{self.folder}/feed", schema, ["order_item_id"])

    def source(self) -> DataFrame:
        return self.landed("order_items_raw")

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        items = item_table(self.spark, self.folder)
        upserted_items = items.upsert(version, batch_df, ["row_no"])
        replaced_items = items.read_keys(upserted_items, before=version)
        eligible_lines = self._eligible_lines
        eligible_lines.exchange(
            version,
            self._lines(replaced_items, version),
            self._lines(upserted_items, version),
        )
        candidate_lines = eligible_lines.read_first(FEED_LENGTH, before=version + 1)
        self._feed.replace(version, get_latest_lines(candidate_lines))

    def read(self) -> DataFrame:
        return format_feed_entries(self._feed.read())

    def _lines(self, items: DataFrame, version: int) -> DataFrame:
        items_with_category = lookup_join(
            items, self._categories.for_batch(items, version), "product_id"
        )
        lines = lookup_join(
            items_with_category,
            self._eligible_orders.for_batch(items, version),
            "order_id",
        )
        recency_key = (-F.unix_date("order_date")).alias("age")
        return add_line_sales(repair_items(lines)).select(
            *_FEED_LINE_SCHEMA.names, recency_key
        )
