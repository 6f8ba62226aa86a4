"""Order-level and line-level reports, and the recent order feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import has_status, money_or_zero, money_sum, percent
from tillstar.operators.ranking import top_n
from tillstar.rules import CANCELLED, DELIVERED, RETURNED
from tillstar.schemas import MONEY
from tillstar.warehouse.fact import add_line_profit, cast_amounts
from tillstar.warehouse.slicing import filter_delivered, join_dimensions
from tillstar.warehouse.star import Star

FEED_LENGTH = 60


def order_totals(star: Star) -> DataFrame:
    """Return one row per order of any status, with shipping counted once and added to the total."""
    shipping = F.zeroifnull("shipping_cost").cast(MONEY)
    return star.orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "n_lines",
        "n_products",
        F.col("quantity").alias("units"),
        money_or_zero("sales_amount").alias("revenue"),
        money_or_zero("profit_amount").alias("profit"),
        shipping.alias("shipping_cost"),
        money_or_zero(F.col("sales_amount") + shipping).alias("order_total"),
    )


def payment_method_outcomes(star: Star) -> DataFrame:
    """Aggregate losses from returns and cancellations by payment method and channel."""

    def sum_sales(*statuses: str) -> Column:
        return money_sum(F.when(has_status(*statuses), F.col("sales_amount")))

    lost_orders = F.col("returned_orders") + F.col("cancelled_orders")
    return (
        star.orders.groupBy("payment_method", "channel")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(has_status(RETURNED)).alias("returned_orders"),
            F.count_if(has_status(CANCELLED)).alias("cancelled_orders"),
            sum_sales(DELIVERED).alias("delivered_revenue"),
            sum_sales(RETURNED, CANCELLED).alias("lost_revenue"),
        )
        .withColumn("lost_order_pct", percent(lost_orders, F.col("orders")))
    )


def wide_lines(star: Star) -> DataFrame:
    """Denormalize registered customers' order lines with common attributes for ad hoc analysis."""
    product_cols = ["product_name", "category", "brand"]
    customer_cols = ["city", "region"]
    calendar_cols = ["year", "quarter", "is_weekend", "is_festive_season"]
    price_cols = [F.col("unit_price").alias("catalogue_price"), "cost_price"]
    # Product columns are the widest, so join them last to avoid shuffling them with the lines.
    with_customer_df = join_dimensions(star.sold_items, star, customer=customer_cols)
    lines_df = join_dimensions(
        with_customer_df, star, [*product_cols, *price_cols], calendar=calendar_cols
    )
    return cast_amounts(add_line_profit(lines_df)).select(
        *(
            "order_item_id",
            "order_id",
            "customer_id",
            "product_id",
            "order_date",
            "order_status",
        ),
        F.col("unit_price").alias("sale_price"),
        *(
            "sales_amount",
            "profit_amount",
            *product_cols,
            "catalogue_price",
            *customer_cols,
            *calendar_cols,
        ),
    )


def get_latest_lines(lines_df: DataFrame, n: int = FEED_LENGTH) -> DataFrame:
    """Return the latest `n` delivered lines by order date, with their `position`."""
    return top_n(filter_delivered(lines_df), n, [F.desc("order_date"), "order_item_id"])


def format_feed_entries(lines_df: DataFrame) -> DataFrame:
    """Format ranked order lines as feed entries. The input must include `city` and `category`."""
    amount = F.col("sales_amount").alias("amount")
    return lines_df.select(
        "position", "order_item_id", "order_id", "city", "category", amount, "channel"
    ).orderBy("position")


def recent_order_feed(star: Star, n: int = FEED_LENGTH) -> DataFrame:
    """Build the order feed from a `Star` filtered to registered customers. Orders may repeat."""
    latest_df = get_latest_lines(star.lines, n)
    return format_feed_entries(
        join_dimensions(latest_df, star, product=["category"], customer=["city"])
    )
