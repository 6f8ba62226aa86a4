"""Product price and cost history, with sales evaluated at each period's effective cost.

The windows and the join operate on one row per product and day, so the rows per product are
bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import count_sum, money_sum
from tillstar.operators.dedupe import dedupe_by_key
from tillstar.reports.products import delivered_sales_aggregates
from tillstar.warehouse.slicing import filter_delivered, join_dimensions
from tillstar.warehouse.star import Star

_PRICE_PERIOD_COLUMNS = [
    "product_id",
    "valid_from",
    "valid_to",
    "unit_price",
    "cost_price",
]


def build_price_periods(products_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 price periods from exported rows, flagging each product's first `is_first`.

    A row takes effect on its ingestion date, and only the last row per day is kept. `valid_to` is
    exclusive and is the date of the next price or cost change.
    """
    prices = F.struct("unit_price", "cost_price")
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    dated_df = products_df.withColumn("valid_from", F.col("loaded_at").cast("date"))
    return (
        dedupe_by_key(dated_df, ["product_id", "valid_from"], [F.desc("row_no")])
        .withColumn("earlier", F.lag(prices).over(product_window))
        .filter(~prices.eqNullSafe(F.col("earlier")))
        .withColumn("valid_to", F.lead("valid_from").over(product_window))
        .select(*_PRICE_PERIOD_COLUMNS, F.isnull("earlier").alias("is_first"))
    )


def product_price_history(star: Star, products_df: DataFrame) -> DataFrame:
    """Return delivered sales per price period of raw `products_df`, including periods with none.

    `booked_profit` uses the fact table's cost, while `profit` uses the period's cost. Sales that
    predate a product's first period are assigned to that period.
    """
    daily_groups = filter_delivered(star.sold_items).groupBy("product_id", "order_date")
    booked_cost = F.col("cost_price").alias("booked_cost")
    sales_df = join_dimensions(
        daily_groups.agg(*delivered_sales_aggregates()), star, product=[booked_cost]
    )
    join_condition = F.expr(
        """product_id = sold_id AND (is_first OR order_date >= valid_from)
        AND (valid_to IS NULL OR order_date < valid_to)"""
    )

    def sum_profit(cost_col: str) -> Column:
        return money_sum(F.expr(f"revenue - priced_units * {cost_col}"))

    return (
        build_price_periods(products_df)
        .join(
            sales_df.withColumnRenamed("product_id", "sold_id"), join_condition, "left"
        )
        .groupBy(*_PRICE_PERIOD_COLUMNS)
        .agg(
            count_sum("units").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
            sum_profit("booked_cost").alias("booked_profit"),
            sum_profit("cost_price").alias("profit"),
        )
    )
