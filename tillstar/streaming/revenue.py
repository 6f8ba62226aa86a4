"""Daily orders, revenue and profit per channel, updated incrementally as items arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import money_sum
from tillstar.schemas import DATE, LONG, MONEY_TOTAL, TEXT, schema_of
from tillstar.session import run_concurrently
from tillstar.sources.keyed_table import REMOVED, KeyedTable
from tillstar.streaming.job import StaticTable, StreamJob
from tillstar.warehouse.cleaning import repair_items
from tillstar.warehouse.fact import filter_valid_date_headers, price_items
from tillstar.warehouse.incremental import item_table
from tillstar.warehouse.slicing import filter_delivered


class DailyChannelRevenue(StreamJob):
    """Adds each new item to the totals for its order date and retracts the item it replaces.

    Orders and products are static. Line counts are tracked per order so that each order is
    counted exactly once for as long as it has at least one line.
    """

    @cached_property
    def _costs(self) -> StaticTable:
        return StaticTable(
            self.star.dim_products.select("product_id", "cost_price"), "product_id"
        )

    @cached_property
    def _counted_orders(self) -> StaticTable:
        headers = filter_delivered(filter_valid_date_headers(self.star.headers))
        return StaticTable(
            headers.select("order_id", "order_date", "channel"), "order_id"
        )

    @cached_property
    def _line_counts(self) -> KeyedTable:
        schema = schema_of(order_id=TEXT, n_lines=LONG)
        return KeyedTable(
            self.spark, f"{self.folder}/line_counts", schema, ["order_id"]
        )

    @cached_property
    def _days(self) -> KeyedTable:
        schema = schema_of(
            order_date=DATE,
            channel=TEXT,
            orders=LONG,
            revenue=MONEY_TOTAL,
            profit=MONEY_TOTAL,
        )
        return KeyedTable(
            self.spark, f"{self.folder}/days", schema, ["order_date", "channel"]
        )

    def source(self) -> DataFrame:
        return self.landed("order_items_raw")

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        items = item_table(self.spark, self.folder)
        upserted_items = items.upsert(version, batch_df, ["row_no"])
        retractions = items.read_keys(upserted_items, before=version).withColumn(
            "sign", F.lit(-1)
        )
        signed_items = upserted_items.withColumn("sign", F.lit(1)).unionByName(
            retractions
        )
        order_deltas = self.stage(
            self._order_changes(signed_items, version), "order_changes"
        )
        commit_tasks = [
            lambda: self._line_counts.commit(version, order_deltas),
            lambda: self._days.commit(
                version, self._changed_days(order_deltas, version)
            ),
        ]
        run_concurrently(self.spark, commit_tasks)

    def read(self) -> DataFrame:
        return self._days.read()

    def _order_changes(self, signed_items: DataFrame, version: int) -> DataFrame:
        """Return each affected order's new `n_lines` and its orders, revenue and profit deltas."""
        sign = F.col("sign")
        old_count = F.zeroifnull("n_lines")
        new_count = old_count + F.col("added_lines")
        return (
            price_items(
                repair_items(signed_items), self._costs.for_batch(signed_items, version)
            )
            .groupBy("order_id")
            .agg(
                F.sum(sign).alias("added_lines"),
                money_sum(sign * F.col("sales_amount")).alias("revenue"),
                money_sum(sign * F.col("profit_amount")).alias("profit"),
            )
            .join(self._counted_orders.for_batch(signed_items, version), "order_id")
            .join(
                self._line_counts.read_keys(signed_items, before=version),
                "order_id",
                "left",
            )
            .withColumns(
                {
                    "n_lines": new_count,
                    "orders": (new_count > 0).cast(LONG) - (old_count > 0).cast(LONG),
                }
            )
        )

    def _changed_days(self, order_deltas: DataFrame, version: int) -> DataFrame:
        return (
            self._days.read_keys(order_deltas, before=version)
            .unionByName(order_deltas.select(*self._days.schema.names))
            .groupBy(*self._days.key)
            .agg(*(F.sum(name).alias(name) for name in ("orders", "revenue", "profit")))
            .withColumn(REMOVED, F.col("orders") == 0)
        )
