"""Time series reports on revenue from delivered orders.

Unpartitioned windows in this module run after the fact table is aggregated to one row per day,
month or year, so their input size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label, month_number, month_start, year_label
from tillstar.functions.measures import (
    growth_pct,
    has_status,
    margin_pct,
    money_sum,
    profit,
    ratio,
    revenue,
)
from tillstar.operators.expand import fill_gaps
from tillstar.rules import DELIVERED
from tillstar.schemas import MONEY_TOTAL
from tillstar.warehouse.corrections import latest_corrections
from tillstar.warehouse.fact import filter_valid_date_headers, roll_up_orders
from tillstar.warehouse.slicing import filter_delivered, join_dimensions
from tillstar.warehouse.star import ExportStar, Star


def monthly_trend(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue, profit and order count for each month with sales, in chronological order."""
    return (
        filter_delivered(star.orders_with(*by))
        .groupBy(*by, month_number("order_date").alias("month"))
        .agg(revenue(), profit(), F.count("*").alias("orders"))
        .withColumn("month", month_label(F.col("month")))
        .orderBy(*by, "month")
    )


def monthly_revenue(star: Star) -> DataFrame:
    """Return the monthly trend with each month's profit margin."""
    return monthly_trend(star).select(
        F.col("month").alias("year_month"),
        "orders",
        "revenue",
        "profit",
        margin_pct().alias("profit_margin_pct"),
    )


def quarterly_aov(star: Star) -> DataFrame:
    """Return the average order value for each calendar quarter with sales."""
    return (
        join_dimensions(
            filter_delivered(star.orders_with()), star, calendar=["year", "quarter"]
        )
        .groupBy("year", "quarter")
        .agg(ratio(money_sum("sales_amount"), F.count("*")).alias("avg_order_value"))
        .orderBy("year", "quarter")
    )


def yoy_revenue_growth(star: Star) -> DataFrame:
    """Compare yearly revenue to the previous year with sales. Partial years are not annualized."""
    return (
        filter_delivered(star.sales)
        .groupBy(F.year("order_date").alias("year"))
        .agg(revenue())
        .select(year_label(F.col("year")).alias("yr"), "revenue")
        .withColumn("prev_year_revenue", F.lag("revenue").over(Window.orderBy("yr")))
        .withColumn("yoy_growth_pct", growth_pct("revenue", "prev_year_revenue"))
        .orderBy("yr")
    )


def _build_monthly_revenue_series(star: Star) -> DataFrame:
    """Return `month_no`, `month` and `revenue` for every month from the first sale to the last."""
    return (
        filter_delivered(star.sales)
        .groupBy(month_number("order_date").alias("month_no"))
        .agg(revenue())
        .transform(fill_gaps, "month_no", zeros=["revenue"])
        .withColumn("month", month_label(F.col("month_no")))
    )


def monthly_revenue_filled(star: Star) -> DataFrame:
    """Return monthly revenue for a trend chart, zero-filling months without sales."""
    first_day = month_start(F.col("month_no")).alias("month_start")
    return (
        _build_monthly_revenue_series(star)
        .select(first_day, "revenue")
        .orderBy("month_start")
    )


def revenue_period_shift(star: Star, months: int = 1) -> DataFrame:
    """Compare monthly revenue to its value lagged by `months` (null before the series starts)."""
    change = (F.col("revenue") - F.col("prior_revenue")).cast(MONEY_TOTAL)
    prior_revenue = F.lag("revenue", months).over(Window.orderBy("month_no"))
    return (
        _build_monthly_revenue_series(star)
        .select("month", "revenue", prior_revenue.alias("prior_revenue"))
        .withColumn("revenue_change", change)
        .withColumn("growth_pct", growth_pct("revenue", "prior_revenue"))
        .orderBy("month")
    )


def monthly_revenue_vs_last_year(star: Star) -> DataFrame:
    """Compare each month's revenue to the same month of the previous year."""
    return revenue_period_shift(star, months=12).select(
        "month",
        "revenue",
        F.col("prior_revenue").alias("last_year_revenue"),
        "growth_pct",
    )


def revenue_ytd(star: Star) -> DataFrame:
    """Return year-to-date revenue by month, resetting each January."""
    ytd_window = Window.partitionBy(F.floor(F.col("month_no") / 12)).orderBy("month_no")
    ytd = F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL).alias("ytd_revenue")
    return (
        _build_monthly_revenue_series(star)
        .select("month", "revenue", ytd)
        .orderBy("month")
    )


def calendar_seasonality(star: Star) -> DataFrame:
    """Return average revenue per calendar day by year, festive season flag and weekend flag."""
    group_cols = ["year", "is_festive_season", "is_weekend"]
    is_delivered = has_status(DELIVERED)
    daily_sales = (
        star.orders_with()
        .groupBy(F.unix_date("order_date").alias("day_no"))
        .agg(
            F.count_if(is_delivered).alias("orders"),
            money_sum(F.when(is_delivered, F.col("sales_amount"))).alias(
                "sales_amount"
            ),
        )
        .transform(fill_gaps, "day_no", zeros=["orders", "sales_amount"])
        .withColumn("order_date", F.date_from_unix_date("day_no"))
    )
    return (
        join_dimensions(daily_sales, star, calendar=group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("days"), F.sum("orders").alias("orders"), revenue())
        .withColumn("revenue_per_day", ratio(F.col("revenue"), F.col("days")))
        .orderBy(*group_cols)
    )


def restated_monthly_revenue(star: ExportStar, updates: DataFrame) -> DataFrame:
    """Return monthly orders and revenue before and after the header corrections in `updates`.

    Items are priced and aggregated once. Each order is then assigned a reporting month before and
    after correction, which is null if the order is excluded from that version of the report.
    """
    reporting_month = F.when(has_status(DELIVERED), month_number("order_date"))
    reported = filter_valid_date_headers(star.headers).select(
        "order_id", reporting_month.alias("before")
    )
    corrected = latest_corrections(updates).select(
        "order_id", "updated", reporting_month.alias("after")
    )
    restated_month = F.when(F.col("updated"), F.col("after")).otherwise(F.col("before"))
    month_transitions = (
        roll_up_orders(star.priced_items, ())
        .join(reported, "order_id", "left")
        .join(corrected, "order_id", "left")
        .groupBy("before", restated_month.alias("after"))
        .agg(F.count("*").alias("orders"), revenue())
    )
    return (
        month_transitions.unpivot(
            ["orders", "revenue"], ["before", "after"], "side", "month_no"
        )
        .dropna(subset=["month_no"])
        .groupBy(month_label(F.col("month_no")).alias("month"))
        .agg(
            *(
                F.sum(F.when(F.col("side") == side, F.col(name)).otherwise(0))
                .cast(dtype)
                .alias(f"{name}_{side}")
                for name, dtype in (("orders", "long"), ("revenue", MONEY_TOTAL))
                for side in ("before", "after")
            )
        )
        .withColumn(
            "revenue_change", F.expr("revenue_after - revenue_before").cast(MONEY_TOTAL)
        )
        .orderBy("month")
    )
