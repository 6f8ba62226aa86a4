"""Approximate queries based on sketches, each with a documented error bound."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import layout
from tillstar.queries.inputs import open_star, resolve_output_folder
from tillstar.reports import estimates
from tillstar.sources.parquet_tables import overwrite_table


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches per month and channel, then estimate monthly, yearly and all-time buyers."""
    path = f"{resolve_output_folder(spark, output)}/{layout.SKETCHES}/buyers"
    sketches_df = overwrite_table(
        estimates.buyer_sketches(open_star(spark, data_dir)), path
    )
    return estimates.approx_distinct_buyers(sketches_df)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per quarter and channel."""
    return estimates.approx_order_value_quantiles(open_star(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear on at least 1% of a month's delivered order lines."""
    return estimates.approx_best_sellers(open_star(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quartiles. Equal values get equal scores."""
    return estimates.approx_rfm_scores(open_star(spark, data_dir))
