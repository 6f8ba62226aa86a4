"""Sales channel comparisons and per-channel rollups of other reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import money_sum, percent, profit, ratio, revenue
from tillstar.operators.ranking import with_position
from tillstar.reports.customers import region_revenue
from tillstar.reports.kpis import kpi_summary
from tillstar.reports.products import category_profitability, top_products_in_slice
from tillstar.reports.trends import monthly_trend
from tillstar.rules import ALL, CHANNELS
from tillstar.warehouse.slicing import filter_delivered, join_dimensions
from tillstar.warehouse.star import Star

SLICES = (ALL, *CHANNELS)


def with_slices(rows: DataFrame) -> DataFrame:
    """Explode each row into the All `slice` and, for standard channels, its channel's slice."""
    channel = F.col("channel")
    slices = F.when(channel.isin(*CHANNELS), F.array(F.lit(ALL), channel)).otherwise(
        F.lit([ALL])
    )
    return rows.withColumn("slice", F.explode(slices))


def channel_rollup(star: Star, report: Callable[..., DataFrame]) -> DataFrame:
    """Run a report overall and per channel in a single pass. The report must accept `by`."""
    return report(star.transform(with_slices, "channel"), by=["slice"])


def channel_kpis(star: Star, among: DataFrame | None = None) -> DataFrame:
    """Return `kpi_summary` metrics per slice, zero-filling channels without orders."""
    slices_df = star.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(SLICES))).alias("slice")
    )
    kpis_df = channel_rollup(star, partial(kpi_summary, among=among))
    return slices_df.join(kpis_df, "slice", "left").fillna(0)


def channel_monthly_trend(star: Star) -> DataFrame:
    """Return the monthly trend per slice."""
    return channel_rollup(star, monthly_trend)


def channel_top_products(star: Star) -> DataFrame:
    """Return the best-selling product names per slice."""
    return channel_rollup(star, top_products_in_slice)


def _rank_by_revenue(df: DataFrame, tiebreak_col: str) -> DataFrame:
    report_cols = [name for name in df.columns if name != "slice"]
    ranked_df = with_position(
        df, [F.desc("revenue"), F.asc_nulls_last(tiebreak_col)], ["slice"]
    )
    return ranked_df.select("slice", "position", *report_cols)


def channel_category_performance(star: Star) -> DataFrame:
    """Rank categories by revenue within each slice."""
    return _rank_by_revenue(channel_rollup(star, category_profitability), "category")


def channel_region_performance(star: Star) -> DataFrame:
    """Rank regions by revenue within each slice."""
    return _rank_by_revenue(channel_rollup(star, region_revenue), "region")


def channel_performance(star: Star) -> DataFrame:
    """Return orders, revenue and average order value by channel, including non-standard ones."""
    return (
        filter_delivered(star.orders_with("channel"))
        .groupBy("channel")
        .agg(F.count("*").alias("orders"), revenue())
        .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("channel"))
    )


def channel_mix(star: Star) -> DataFrame:
    """Return each channel's share of revenue."""
    revenue_df = filter_delivered(star.sales).groupBy("channel").agg(revenue())
    share = percent(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()))
    return with_position(
        revenue_df, [F.desc("revenue"), F.asc_nulls_last("channel")]
    ).select("position", "channel", "revenue", share.alias("share_pct"))


def slicer_cube(star: Star) -> DataFrame:
    """Build a cube of revenue, profit, orders and exact buyer counts over year, region and channel.

    A rolled-up dimension is null with its `all_` flag set. Each buyer has one region, so buyer
    counts are additive across regions and only four of eight grouping sets need a distinct count.
    """
    amount_aggs = [
        money_sum(name).alias(name) for name in ("sales_amount", "profit_amount")
    ]
    per_buyer_df = (
        filter_delivered(star.orders_with("customer_id", "channel"))
        .groupBy("customer_id", F.year("order_date").alias("year"), "channel")
        .agg(*amount_aggs, F.count("*").alias("orders"))
    )
    grouping_sets = [["year", "channel"], ["year"], ["channel"], []]
    per_region_df = (
        join_dimensions(per_buyer_df, star, customer=["region"])
        .groupingSets(
            [["region", *cols] for cols in grouping_sets], "region", "year", "channel"
        )
        .agg(
            (F.grouping("year") == 1).alias("all_years"),
            (F.grouping("channel") == 1).alias("all_channels"),
            *amount_aggs,
            F.sum("orders").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )
    group_cols = ["year", "channel", "all_years", "all_channels"]
    return (
        per_region_df.groupingSets(
            [[*group_cols, "region"], group_cols], *group_cols, "region"
        )
        .agg(
            (F.grouping("region") == 1).alias("all_regions"),
            revenue(),
            profit(),
            F.sum("orders").alias("orders"),
            F.sum("buyers").alias("buyers"),
        )
        .select(
            *("year", "region", "channel", "all_years", "all_regions", "all_channels"),
            *("revenue", "profit", "orders", "buyers"),
        )
    )
