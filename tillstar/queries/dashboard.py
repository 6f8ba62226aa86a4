"""Dashboard panel queries, restricted to orders from registered customers."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.queries.inputs import open_dashboard_star, open_star
from tillstar.reports import channels, cohorts, customers, orders, rfm


def channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary KPIs, overall and per channel."""
    star = open_star(spark, data_dir)
    return channels.channel_kpis(star, among=star.customer_ids)


def channel_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend, overall and per channel."""
    return channels.channel_monthly_trend(open_dashboard_star(spark, data_dir))


def channel_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue, overall and per channel."""
    return channels.channel_category_performance(open_dashboard_star(spark, data_dir))


def channel_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight best-selling products, overall and per channel."""
    return channels.channel_top_products(open_dashboard_star(spark, data_dir))


def channel_region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue, overall and per channel."""
    return channels.channel_region_performance(open_star(spark, data_dir))


def channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer counts and revenue by region, overall and per channel."""
    return channels.channel_rollup(open_star(spark, data_dir), customers.regional_sales)


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's share of revenue."""
    return channels.channel_mix(open_dashboard_star(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer count and average spend per RFM segment."""
    segments_df = rfm.rfm_segments_quantile(open_dashboard_star(spark, data_dir))
    return rfm.rfm_segment_summary(segments_df)


def rfm_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 40 buyers per RFM segment for the scatter chart."""
    segments_df = rfm.rfm_segments_quantile(open_dashboard_star(spark, data_dir))
    return rfm.rfm_stratified_sample(segments_df)


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention heat map data for the first ten cohorts over ten month offsets."""
    return cohorts.cohort_retention_matrix(open_dashboard_star(spark, data_dir))


def recent_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60 latest delivered order lines for the order feed."""
    return orders.recent_order_feed(open_dashboard_star(spark, data_dir))
