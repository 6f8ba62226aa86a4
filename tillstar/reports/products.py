"""Product and category sales reports.

Order lines are pre-aggregated by product before joining the product dimension. This avoids
shuffling raw lines by product and prevents join skew from best sellers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label, month_number
from tillstar.functions.measures import (
    count_sum,
    has_status,
    margin_pct,
    money_or_zero,
    money_sum,
    percent,
    profit,
    revenue,
)
from tillstar.operators.expand import fill_gaps
from tillstar.operators.ranking import ordinal_rank, top_n, with_position
from tillstar.rules import DELIVERED, RETURNED
from tillstar.schemas import MONEY_TOTAL
from tillstar.warehouse.slicing import filter_delivered, join_dimensions
from tillstar.warehouse.star import Star


def delivered_sales_aggregates() -> list[Column]:
    """Return the `revenue`, `units` and `priced_units` aggregate expressions for delivered items."""
    is_delivered = has_status(DELIVERED)
    quantity = F.when(is_delivered, F.col("quantity"))
    return [
        money_sum(F.when(is_delivered, F.col("sales_amount"))).alias("revenue"),
        count_sum(quantity).alias("units"),
        count_sum(F.when(F.isnotnull("sales_amount"), quantity)).alias("priced_units"),
    ]


def _product_profit() -> Column:
    """Compute profit from product totals. Equals summed line profits, as a product has one cost."""
    return money_or_zero(F.expr("revenue - priced_units * cost_price"))


def _aggregate_sales_by_product(
    star: Star, attributes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    totals = (
        filter_delivered(star.sold_items)
        .groupBy(*by, "product_id")
        .agg(*delivered_sales_aggregates())
    )
    return join_dimensions(totals, star, product=["cost_price", *attributes])


def _aggregate_sales_by_attributes(
    star: Star, attributes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate revenue, profit and units by product attributes and the header columns in `by`."""
    return (
        _aggregate_sales_by_product(star, attributes, by)
        .groupBy(*by, *attributes)
        .agg(
            money_sum("revenue").alias("revenue"),
            money_sum(_product_profit()).alias("profit"),
            F.sum("units").alias("units"),
        )
    )


def top_products(star: Star, n: int = 10) -> DataFrame:
    """Return the top `n` products by revenue. Products with the same name are ranked separately."""
    attributes = ["product_name", "category", "brand"]
    return (
        top_n(
            _aggregate_sales_by_product(star, attributes),
            n,
            [F.desc("revenue"), "product_id"],
        )
        .withColumnRenamed("units", "units_sold")
        .select("position", "product_id", *attributes, "units_sold", "revenue")
        .orderBy("position")
    )


def top_product_names(star: Star, n: int = 10) -> DataFrame:
    """Return the top `n` product names by revenue, in reverse rank order for a bar chart."""
    sales_by_name = _aggregate_sales_by_attributes(star, ["product_name"])
    return (
        top_n(sales_by_name, n, [F.desc("revenue"), F.asc_nulls_last("product_name")])
        .select("position", "product_name", "revenue")
        .orderBy(F.desc("position"))
    )


def top_products_in_slice(star: Star, by: Sequence[str] = (), n: int = 8) -> DataFrame:
    """Return the top `n` products by revenue in each slice, grouped by name and category."""
    sales_by_name = _aggregate_sales_by_attributes(
        star, ["product_name", "category"], by
    )
    sort_order = [
        F.desc("revenue"),
        F.asc_nulls_last("name"),
        F.asc_nulls_last("category"),
    ]
    return (
        top_n(
            sales_by_name.withColumnRenamed("product_name", "name"), n, sort_order, by
        )
        .select(*by, "position", "name", "category", "revenue", "units")
        .orderBy(*by, "position")
    )


def category_profitability(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue, profit and margin per category, sorted by descending revenue."""
    return (
        _aggregate_sales_by_attributes(star, ["category"], by)
        .select(*by, "category", "revenue", "profit", margin_pct().alias("margin_pct"))
        .orderBy(*by, F.desc("revenue"), F.asc_nulls_last("category"))
    )


def category_revenue_race(star: Star) -> DataFrame:
    """Rank categories by cumulative revenue in each month, for a bar chart race.

    Each category appears from the month of its first sale through the last month with any sales.
    """
    monthly_star = star.transform(
        lambda df: df.withColumn("month_no", month_number("order_date"))
    )
    running_total = F.sum("revenue").over(
        Window.partitionBy("category").orderBy("month_no")
    )
    sort_order = [F.desc("cumulative_revenue"), F.asc_nulls_last("category")]
    return (
        _aggregate_sales_by_attributes(monthly_star, ["category"], by=["month_no"])
        .withColumn("last_month", F.max("month_no").over(Window.partitionBy()))
        .transform(
            fill_gaps, "month_no", ["revenue"], ["category"], F.col("last_month")
        )
        .withColumn("cumulative_revenue", running_total.cast(MONEY_TOTAL))
        .transform(with_position, sort_order, ["month_no"])
        .withColumn("month", month_label(F.col("month_no")))
        .select("month", "position", "category", "revenue", "cumulative_revenue")
    )


def _aggregate_by_category(
    product_metrics: DataFrame, star: Star, by: Sequence[str] = ()
) -> DataFrame:
    """Sum product metrics by category, preserving column names and data types."""
    metric_fields = [
        field
        for field in product_metrics.schema
        if field.name not in (*by, "product_id")
    ]
    return (
        join_dimensions(product_metrics, star, product=["category"])
        .groupBy(*by, "category")
        .agg(
            *(
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in metric_fields
            )
        )
    )


def return_rate_by_category(star: Star) -> DataFrame:
    """Compute each category's returned lines as a percentage of its order lines of any status."""
    product_metrics = star.sold_items.groupBy("product_id").agg(
        F.count("*").alias("total_line_items"),
        F.count_if(has_status(RETURNED)).alias("returned_items"),
    )
    return (
        _aggregate_by_category(product_metrics, star)
        .withColumn(
            "return_rate_pct",
            percent(F.col("returned_items"), F.col("total_line_items")),
        )
        .orderBy(F.desc("return_rate_pct"), F.asc_nulls_last("category"))
    )


def discount_profitability(star: Star) -> DataFrame:
    """Return the total discount and profit margin for each category and discount level."""
    discount_amount = F.col("quantity") * F.col("unit_price") - F.col("sales_amount")
    product_metrics = (
        filter_delivered(star.lines)
        .groupBy("discount_pct", "product_id")
        .agg(
            F.count("*").alias("n_lines"),
            count_sum("quantity").alias("units"),
            revenue(),
            money_sum(discount_amount).alias("discount_given"),
            profit(),
            F.count_if(F.col("profit_amount") < 0).alias("loss_lines"),
        )
    )
    return (
        _aggregate_by_category(product_metrics, star, by=["discount_pct"])
        .select(
            "category",
            "discount_pct",
            "n_lines",
            "units",
            "revenue",
            "discount_given",
            "profit",
            margin_pct().alias("margin_pct"),
            "loss_lines",
        )
        .orderBy("category", "discount_pct")
    )


def product_scorecard(star: Star) -> DataFrame:
    """Return sales metrics and revenue rank within category for all products, even unsold ones."""
    return_rate = percent(F.count_if(has_status(RETURNED)), F.count("*")).alias(
        "return_rate_pct"
    )
    sales = star.sold_items.groupBy("product_id").agg(
        *delivered_sales_aggregates(), return_rate
    )
    scorecard = star.dim_products.join(sales, "product_id", "left").select(
        "product_id",
        "category",
        F.zeroifnull("units").alias("units_sold"),
        money_or_zero("revenue").alias("revenue"),
        _product_profit().alias("profit"),
        percent(_product_profit(), F.col("revenue")).alias("margin_pct"),
        "return_rate_pct",
    )
    ranked = ordinal_rank(scorecard, [F.desc("revenue"), "product_id"], ["category"])
    return ranked.select(*scorecard.columns, F.col("rank").alias("category_rank"))
