"""Streaming jobs that maintain row-level tables: cleaned items, order headers and the sales fact."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.schemas import ORDER_LINE
from tillstar.sources.exports import read_raw
from tillstar.sources.keyed_table import KeyedTable
from tillstar.streaming.job import StreamJob
from tillstar.warehouse.cleaning import repair_items
from tillstar.warehouse.corrections import (
    header_precedence,
    header_versions,
    present_headers,
)
from tillstar.warehouse.incremental import Merger, header_table, item_table
from tillstar.warehouse.storage import open_or_create_warehouse


class CleanItems(StreamJob):
    """Deduplicates and repairs items, keeping the first in file order regardless of arrival time."""

    @cached_property
    def _items(self) -> KeyedTable:
        return item_table(self.spark, self.folder)

    def source(self) -> DataFrame:
        return self.landed("order_items_raw")

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        self._items.upsert(version, batch_df, ["row_no"])

    def read(self) -> DataFrame:
        return repair_items(self._items.read().drop("row_no"))


class CurrentHeaders(StreamJob):
    """Maintains one header per order by upserting corrections over the exported headers."""

    @cached_property
    def _headers(self) -> KeyedTable:
        return header_table(self.spark, self.folder)

    def source(self) -> DataFrame:
        return self.landed("order_updates")

    def start(self, every: str | None = None) -> StreamingQuery:
        """Load the exported headers as version 0 if not already loaded, then start the query."""
        if self._headers.is_empty():
            self._upsert(read_raw(self.spark, self.landing, "orders_raw"), 0)
        return super().start(every)

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        self._upsert(batch_df, version + 1)

    def read(self) -> DataFrame:
        return present_headers(self._headers.read())

    def _upsert(self, df: DataFrame, version: int) -> None:
        self._headers.upsert(version, header_versions(df), header_precedence())


class FactSales(StreamJob):
    """Builds the sales fact table from the header and item streams.

    Either side may arrive first, with no limit on the delay. The product catalogue is a snapshot
    taken when the first batch runs.
    """

    def source(self) -> DataFrame:
        items = self.landed("order_items_raw")
        orders = self.landed("orders_raw")
        return items.unionByName(orders, allowMissingColumns=True)

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        is_item = F.col("order_item_id").isNotNull()
        raw_tables = {
            "order_items_raw": batch_df.filter(is_item),
            "orders_raw": batch_df.filter(~is_item),
        }
        if version == 0:
            raw_tables["products_raw"] = read_raw(
                self.spark, self.landing, "products_raw"
            )
        Merger(self.spark, self.folder).merge(raw_tables)

    def read(self) -> DataFrame:
        return open_or_create_warehouse(self.spark, self.folder).lines.select(
            *ORDER_LINE.names
        )
