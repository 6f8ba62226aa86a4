"""Streaming jobs that run until all available files in `data_dir` have been processed.

Rerunning a job with the same `output` resumes it and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import layout
from tillstar.queries.inputs import resolve_output_folder
from tillstar.streaming.buyers import BuyerMetrics
from tillstar.streaming.job import StreamJob
from tillstar.streaming.monitor import QualityCounters
from tillstar.streaming.revenue import DailyChannelRevenue
from tillstar.streaming.tables import CleanItems, CurrentHeaders, FactSales
from tillstar.streaming.ticker import RecentOrderFeed

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "clean_items": CleanItems,
    "fact_sales": FactSales,
    "daily_channel_revenue": DailyChannelRevenue,
    "recent_order_feed": RecentOrderFeed,
    "rfm_metrics": BuyerMetrics,
    "order_upserts": CurrentHeaders,
    "quality_counters": QualityCounters,
}


def _run_stream_job(
    name: str, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    job_dir = f"{resolve_output_folder(spark, output)}/{layout.STREAMS}/{name}"
    return STREAM_JOBS[name](spark, data_dir, job_dir).catch_up()


def stream_clean_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and clean incoming order items."""
    return _run_stream_job("clean_items", spark, data_dir, output)


def stream_fact_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join incoming order headers and items into the fact table, regardless of arrival order."""
    return _run_stream_job("fact_sales", spark, data_dir, output)


def stream_daily_channel_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update daily order count, revenue and profit per channel as items arrive."""
    return _run_stream_job("daily_channel_revenue", spark, data_dir, output)


def stream_recent_order_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the feed of the 60 latest delivered order lines as items arrive."""
    return _run_stream_job("recent_order_feed", spark, data_dir, output)


def stream_rfm_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each buyer's cohort, recency, frequency and spend as orders arrive."""
    return _run_stream_job("rfm_metrics", spark, data_dir, output)


def stream_order_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming corrections into the table of current order headers."""
    return _run_stream_job("order_upserts", spark, data_dir, output)


def stream_quality_counters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count late, invalid-date and non-standard order headers per ingestion date."""
    return _run_stream_job("quality_counters", spark, data_dir, output)
