"""Revenue, product, order and basket reports over all orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.queries.inputs import open_star
from tillstar.reports import (
    baskets,
    channels,
    cohorts,
    kpis,
    orders,
    prices,
    products,
    trends,
)
from tillstar.sources.exports import read_raw
from tillstar.warehouse import slicing


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, profit and margin by month."""
    return trends.monthly_revenue(open_star(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, profit and order count, formatted for a trend chart."""
    return trends.monthly_trend(open_star(spark, data_dir))


def yoy_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue and its growth over the previous trading year."""
    return trends.yoy_revenue_growth(open_star(spark, data_dir))


def quarterly_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value by quarter."""
    return trends.quarterly_aov(open_star(spark, data_dir))


def monthly_revenue_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, zero-filling months without sales."""
    return trends.monthly_revenue_filled(open_star(spark, data_dir))


def monthly_revenue_vs_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue year over year."""
    return trends.monthly_revenue_vs_last_year(open_star(spark, data_dir))


def revenue_period_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue month over month."""
    return trends.revenue_period_shift(open_star(spark, data_dir))


def revenue_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date revenue by month."""
    return trends.revenue_ytd(open_star(spark, data_dir))


def calendar_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per day for weekends, the festive season and regular days, by year."""
    return trends.calendar_seasonality(open_star(spark, data_dir))


def restated_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported monthly revenue with revenue restated for later order corrections."""
    updates_df = read_raw(spark, data_dir, "order_updates")
    return trends.restated_monthly_revenue(open_star(spark, data_dir), updates_df)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall summary KPIs."""
    return kpis.kpi_summary(open_star(spark, data_dir))


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline business metrics without writing the EDA report."""
    return kpis.eda_summary(open_star(spark, data_dir))


def dataset_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest order dates."""
    return kpis.dataset_date_range(open_star(spark, data_dir))


def slice_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary KPIs for 2025 website and app orders in the North and South regions."""
    filtered_star = slicing.slice_star(
        open_star(spark, data_dir),
        dates=(date(2025, 1, 1), date(2025, 12, 31)),
        regions=["North", "South"],
        channels=["Website", "Mobile App"],
    )
    return kpis.kpi_summary(filtered_star)


def product_slice_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 12 months of KPIs for four brands in three categories."""
    filtered_star = slicing.slice_star(
        open_star(spark, data_dir),
        categories=["Computing", "Sound & Vision", "Wardrobe"],
        brands=["Yaebre Works", "Draedrorix", "Tujerix", "Bebrerix"],
    )
    return cohorts.monthly_kpis(filtered_star, (date(2025, 6, 1), date(2026, 5, 31)))


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, profit, orders and buyers over year, region and channel."""
    return channels.slicer_cube(open_star(spark, data_dir))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average order value by channel."""
    return channels.channel_performance(open_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(open_star(spark, data_dir))


def top_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by revenue."""
    return products.top_product_names(open_star(spark, data_dir))


def top_products_in_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight best-selling products, grouped by name and category."""
    return products.top_products_in_slice(open_star(spark, data_dir))


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and margin by category."""
    return products.category_profitability(open_star(spark, data_dir))


def category_revenue_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by cumulative revenue each month, for an animated bar chart."""
    return products.category_revenue_race(open_star(spark, data_dir))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order line return rate by category."""
    return products.return_rate_by_category(open_star(spark, data_dir))


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount amount and resulting margin by discount level and category."""
    return products.discount_profitability(open_star(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics and within-category rank for every catalogue product."""
    return products.product_scorecard(open_star(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price periods and their sales, using each period's effective cost."""
    star = open_star(spark, data_dir)
    return prices.product_price_history(star, star.exports.products)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with shipping counted once."""
    return orders.order_totals(open_star(spark, data_dir))


def payment_method_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate losses from returns and cancellations by payment method and channel."""
    return orders.payment_method_outcomes(open_star(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together at least five times, with confidence and lift."""
    return baskets.basket_pairs(open_star(spark, data_dir))


def frequent_basket_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of sub-categories bought in the same order."""
    return baskets.frequent_basket_sets(open_star(spark, data_dir))
