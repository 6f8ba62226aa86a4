"""Reports based on mergeable sketches, trading a small documented error for much less shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label, month_number
from tillstar.reports.channels import with_slices
from tillstar.reports.rfm import SCORE_COLUMNS, label_rfm_segment, rfm_metrics
from tillstar.rules import ALL
from tillstar.schemas import MONEY_TOTAL
from tillstar.scratch import materialize
from tillstar.warehouse.slicing import filter_delivered, join_dimensions
from tillstar.warehouse.star import Star

# 2^15 HyperLogLog registers: at most 32 KiB per sketch, with a standard error of 0.6%.
BUYER_SKETCH_BITS = 15

# An approximate quantile of n values has a rank error of at most n / 10,000.
QUANTILE_ACCURACY = 10_000

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(star: Star) -> DataFrame:
    """Build a HyperLogLog buyer sketch and an exact order line count per month and channel.

    Stored sketches can be merged over any months and channels without rescanning the fact table.
    """
    return (
        filter_delivered(star.lines)
        .groupBy(month_number("order_date").alias("month"), "channel")
        .agg(
            F.hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("sketch"),
            F.count("*").alias("n_lines"),
        )
        .withColumn("month", month_label(F.col("month")))
    )


def approx_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Merge `buyer_sketches` to estimate monthly, yearly and all-time distinct buyers per slice."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit(ALL))
    return (
        with_slices(sketches_df)
        .withColumn("period", F.explode(periods))
        .groupBy("slice", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
            F.sum("n_lines").alias("n_lines"),
        )
    )


def approx_order_value_quantiles(star: Star) -> DataFrame:
    """Estimate the median and upper percentiles of order value per slice and quarter.

    Each estimate is an actual order value, with no interpolation.
    """
    orders_df = filter_delivered(star.orders_with("channel"))
    orders_df = join_dimensions(orders_df, star, calendar=["year", "quarter"])
    quantiles = list(ORDER_VALUE_QUANTILES.values())
    return (
        with_slices(orders_df)
        .groupBy("slice", "year", "quarter")
        .agg(
            F.count("*").alias("orders"),
            F.percentile_approx("sales_amount", quantiles, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        .withColumns(
            {
                name: F.col("values")[index].cast(MONEY_TOTAL)
                for index, name in enumerate(ORDER_VALUE_QUANTILES)
            }
        )
        .drop("values")
    )


def approx_best_sellers(
    star: Star, min_share: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Find products on at least `min_share` of a month's order lines with a frequent-items sketch.

    There are no false negatives, and no product below `min_share - error` is returned. Each count
    is off by less than `error` times the month's line count.
    """
    # With k counters, the count error is under 3.5 / k of the lines; keep it within error / 2.
    n_counters = math.ceil(8 / error)
    threshold = min_share - error / 2
    max_candidates = math.ceil(1 / (min_share - error))
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(max_candidates), F.lit(n_counters)
    )
    return (
        filter_delivered(star.lines)
        .groupBy(month_number("order_date").alias("month_no"))
        .agg(top_k.alias("leaders"), F.count("*").alias("month_lines"))
        .select(
            month_label(F.col("month_no")).alias("month"),
            F.inline("leaders").alias("product_id", "estimated_lines"),
            "month_lines",
        )
        .filter(F.col("estimated_lines") >= F.col("month_lines") * threshold)
    )


def approx_rfm_scores(star: Star) -> DataFrame:
    """Score buyers against approximate quartiles, avoiding a sort. Ties get the same score."""
    metrics_df = materialize(rfm_metrics(star), "rfm-metrics")
    quartiles = metrics_df.agg(
        *(
            F.percentile_approx(name, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
            for name in SCORE_COLUMNS
        )
    ).first()
    scores = {}
    for (name, score_col), cutoffs in zip(SCORE_COLUMNS.items(), quartiles):
        bucket = sum(
            ((F.col(name) > cutoff).cast("int") for cutoff in cutoffs or ()), F.lit(0)
        )
        scores[score_col] = 4 - bucket if name == "recency_days" else 1 + bucket
    return label_rfm_segment(metrics_df.withColumns(scores))
