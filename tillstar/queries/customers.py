"""Customer, RFM and cohort reports over all buyers."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import ranking
from tillstar.queries.inputs import open_star
from tillstar.reports import cohorts, customers, kpis, rfm


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of buyers who ordered more than once."""
    return kpis.repeat_purchase_rate(open_star(spark, data_dir))


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer count and revenue by region."""
    return customers.regional_sales(open_star(spark, data_dir))


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by region."""
    return customers.region_revenue(open_star(spark, data_dir))


def geographic_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, orders and revenue by city, state and region for a drill-down map."""
    return customers.geographic_sales(open_star(spark, data_dir))


def age_gender_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, orders and revenue by age band and gender."""
    return customers.age_gender_breakdown(open_star(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by spend, with their cumulative share of revenue."""
    return customers.customer_revenue_concentration(open_star(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's time between orders and whether their next order is overdue."""
    return customers.repurchase_intervals(open_star(spark, data_dir))


def rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per day and over trailing 30-day and 90-day windows."""
    return customers.rolling_active_buyers(open_star(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM)."""
    return rfm.rfm_metrics(open_star(spark, data_dir))


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by ascending order count, breaking the frequent ties by customer id."""
    buyers = rfm_metrics(spark, data_dir).select("customer_id", "frequency")
    return ranking.ordinal_rank(buyers, ["frequency", "customer_id"]).drop("group_size")


def rfm_segments_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's RFM scores and segment, using four equal-sized buckets."""
    return rfm.rfm_segments_ntile(open_star(spark, data_dir))


def rfm_segments_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's RFM scores and segment, using rank quartiles."""
    return rfm.rfm_segments_quantile(open_star(spark, data_dir))


def label_rfm_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's RFM segment label for campaign targeting."""
    return rfm_segments_quantile(spark, data_dir).select("customer_id", "rfm_segment")


def enrich_customers_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an RFM snapshot to the customer dimension, keeping customers with no purchases."""
    return rfm.enrich_customers_rfm(open_star(spark, data_dir))


def rfm_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's cumulative RFM metrics at every year end."""
    return rfm.rfm_over_time(open_star(spark, data_dir))


def rfm_over_time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's cumulative RFM metrics at every month end."""
    return rfm.rfm_over_time_monthly(open_star(spark, data_dir))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer transitions between RFM segments over the last year."""
    return rfm.rfm_segment_migration(open_star(spark, data_dir))


def assign_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each delivered order line with its buyer's cohort and months since cohort start."""
    lines = cohorts.assign_cohort(open_star(spark, data_dir).lines)
    columns = [
        "order_item_id",
        "customer_id",
        "cohort_month",
        "order_month",
        "month_index",
    ]
    return lines.select(*columns)


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's active buyers in each subsequent month."""
    return cohorts.cohort_activity(open_star(spark, data_dir))


def cohort_retention_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention percentage by cohort and month offset."""
    return cohorts.cohort_retention_pct(open_star(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by signup month and months since the first order."""
    return cohorts.signup_cohort_retention(open_star(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue and profit per buyer over each cohort's lifetime."""
    return cohorts.cohort_lifetime_value(open_star(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time and returning buyers by month."""
    return cohorts.new_vs_returning(open_star(spark, data_dir))
