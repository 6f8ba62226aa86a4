"""Incrementally update each buyer's cohort and RFM measures as order headers arrive."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import days_until, month_label, month_number
from tillstar.functions.measures import has_status, money_sum
from tillstar.operators.joins import lookup_join
from tillstar.rules import AS_OF, DELIVERED
from tillstar.schemas import DATE, LONG, MONEY_TOTAL, TEXT, schema_of
from tillstar.sources.keyed_table import REMOVED, KeyedTable
from tillstar.streaming.job import StaticTable, StreamJob
from tillstar.warehouse.cleaning import clean_headers
from tillstar.warehouse.fact import roll_up_orders

# `order_date` is null for orders that are excluded from buyer metrics.
_ORDER_SCHEMA = schema_of(
    order_id=TEXT,
    row_no=LONG,
    customer_id=TEXT,
    order_date=DATE,
    sales_amount=MONEY_TOTAL,
)
_BUYER_SCHEMA = schema_of(
    customer_id=TEXT,
    first_order=DATE,
    last_order=DATE,
    frequency=LONG,
    monetary=MONEY_TOTAL,
)


def _to_buyer_totals(orders: DataFrame) -> DataFrame:
    """Convert each eligible order to a single-order partial aggregate for its buyer."""
    eligible = orders.dropna(subset=["order_date"])
    partial_aggs = eligible.select(
        "customer_id", "order_date", "order_date", F.lit(1), "sales_amount"
    )
    return partial_aggs.toDF(*_BUYER_SCHEMA.names)


class BuyerMetrics(StreamJob):
    """Incrementally aggregates orders into per-buyer totals. Items and products are static.

    Min and max dates cannot be retracted, so a buyer's totals are recomputed when a late header
    supersedes an eligible order. Order history is keyed by buyer, so only their orders are read.
    """

    @cached_property
    def _order_sales(self) -> StaticTable:
        totals = roll_up_orders(self.star.priced_items, ())
        return StaticTable(totals.select("order_id", "sales_amount"), "order_id")

    @cached_property
    def _orders(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/orders", _ORDER_SCHEMA, ["order_id"]
        )

    @cached_property
    def _histories(self) -> KeyedTable:
        key_cols = ["customer_id", "order_id"]
        return KeyedTable(
            self.spark, f"{self.folder}/orders_by_buyer", _ORDER_SCHEMA, key_cols
        )

    @cached_property
    def _buyers(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/buyers", _BUYER_SCHEMA, ["customer_id"]
        )

    def source(self) -> DataFrame:
        return self.landed("orders_raw")

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        is_eligible = has_status(DELIVERED) & F.col("sales_amount").isNotNull()
        sales = self._order_sales.for_batch(batch, version)
        headers = lookup_join(clean_headers(batch), sales, "order_id", "left")
        orders = headers.withColumn(
            "order_date", F.when(is_eligible, F.col("order_date"))
        )
        upserted = self._orders.upsert(version, orders, ["row_no"])
        partial_aggs = _to_buyer_totals(upserted)
        partial_aggs = partial_aggs.unionByName(
            self._buyers.read_keys(partial_aggs, before=version)
        )

        superseded = self._orders.read_keys(upserted, before=version).dropna(
            subset=["order_date"]
        )
        self._histories.exchange(
            version, superseded, upserted.dropna(subset=["order_date"])
        )
        if not superseded.isEmpty():
            superseded = self.stage(
                superseded.select("customer_id").distinct(), "recounted_buyers"
            )
            history = _to_buyer_totals(
                self._histories.read_keys(superseded, before=version + 1)
            )
            partial_aggs = (
                lookup_join(partial_aggs, superseded, "customer_id", "left_anti")
                .unionByName(history)
                .unionByName(superseded, allowMissingColumns=True)
            )

        totals = partial_aggs.groupBy("customer_id").agg(
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
            F.sum("frequency").alias("frequency"),
            money_sum("monetary").alias("monetary"),
        )
        self._buyers.commit(
            version, totals.withColumn(REMOVED, F.col("frequency").isNull())
        )

    def read(self, as_of: date = AS_OF) -> DataFrame:
        return self._buyers.read().select(
            "customer_id",
            month_label(month_number("first_order")).alias("cohort_month"),
            F.col("last_order").alias("last_order_date"),
            days_until("last_order", as_of).alias("recency_days"),
            "frequency",
            "monetary",
        )
