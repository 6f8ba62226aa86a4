"""Recency, frequency and monetary (RFM) metrics, scoring and segmentation.

Two exact scoring methods are available. Both rank all buyers and split them into four buckets. Ties
are broken by customer ID, so equal values may get different scores. The methods distribute the
remainder differently: ten buyers split 3, 3, 2, 2 with NTILE and 3, 2, 2, 3 with rank quartiles.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import days_until, month_number, month_start
from tillstar.functions.measures import money_or_zero, money_sum, ratio
from tillstar.operators.expand import fill_gaps
from tillstar.operators.ranking import ordinal_rank
from tillstar.operators.sampling import stratified_sample
from tillstar.rules import NO_PURCHASES, RFM_SEGMENTS
from tillstar.schemas import MONEY_TOTAL
from tillstar.warehouse.slicing import filter_delivered
from tillstar.warehouse.star import Star

# Maps each measure to its score column. Scores range from 1 (worst) to 4 (best).
SCORE_COLUMNS = {
    "recency_days": "r_score",
    "frequency": "f_score",
    "monetary": "m_score",
}
MEASURES = tuple(SCORE_COLUMNS)

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def rfm_measures(as_of: date | Column) -> list[Column]:
    """Return the RFM aggregate expressions to apply to a buyer's delivered orders."""
    return [
        days_until(F.max("order_date"), as_of).alias("recency_days"),
        F.count("*").alias("frequency"),
        money_sum("sales_amount").alias("monetary"),
    ]


def rfm_metrics(star: Star) -> DataFrame:
    """Return one row of RFM measures per buyer, including unregistered buyers."""
    orders = filter_delivered(star.orders_with("customer_id"))
    return orders.groupBy("customer_id").agg(*rfm_measures(star.as_of))


def label_rfm_segment(scored: DataFrame) -> DataFrame:
    """Add an `rfm_segment` column with the first segment that matches each buyer's scores."""

    def label_if_matches(segment: str) -> Column:
        ranges = zip(SCORE_COLUMNS.values(), RFM_SEGMENTS[segment])
        predicate = " AND ".join(
            f"{score} BETWEEN {low} AND {high}" for score, (low, high) in ranges
        )
        return F.when(F.expr(predicate), segment)

    return scored.withColumn(
        "rfm_segment", F.coalesce(*map(label_if_matches, RFM_SEGMENTS))
    )


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, F.greatest(divisor, F.lit(1)))


def ntile_bucket(rank: Column, row_count: Column) -> Column:
    """Return the SQL `NTILE(4)` bucket (1 to 4) for a rank. Larger buckets come first."""
    bucket_size = _safe_int_divide(row_count, F.lit(4))
    remainder = row_count % 4
    upper_bounds = (
        bucket_size * bucket + F.least(remainder, F.lit(bucket)) for bucket in (1, 2, 3)
    )
    return sum(((rank > bound).cast("int") for bound in upper_bounds), F.lit(1))


def rank_quartile(rank: Column, row_count: Column) -> Column:
    """Return the quartile (1 to 4) of the percent rank, `(rank - 1) / (row_count - 1)`."""
    above_cutoffs = (
        (rank - 1) * 4 > (row_count - 1) * quartile for quartile in (1, 2, 3)
    )
    return sum((flag.cast("int") for flag in above_cutoffs), F.lit(1))


def _score_by_rank(
    metrics: DataFrame,
    sort_value: Callable[[str], Column],
    score: Callable[[str], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank buyers on all three measures in a single distributed sort, then score and segment them."""
    measure_structs = (
        F.struct(
            F.lit(index).alias("measure"),
            sort_value(name).cast(MONEY_TOTAL).alias("value"),
        )
        for index, name in enumerate(MEASURES)
    )
    unpivoted = metrics.select("*", F.inline(F.array(*measure_structs)))
    score_exprs = (
        F.max(F.when(F.col("measure") == index, score(name))).alias(SCORE_COLUMNS[name])
        for index, name in enumerate(MEASURES)
    )
    ranked = ordinal_rank(unpivoted, ["value", "customer_id"], [*by, "measure"])
    return label_rfm_segment(ranked.groupBy(*metrics.columns).agg(*score_exprs))


def score_by_ntile(metrics: DataFrame) -> DataFrame:
    """Score and segment buyers by `NTILE(4)` bucket, ranking `recency_days` in descending order."""
    return _score_by_rank(
        metrics,
        sort_value=lambda name: -F.col(name) if name == "recency_days" else F.col(name),
        score=lambda _: ntile_bucket(F.col("rank"), F.col("group_size")),
    )


def score_by_rank_quartile(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score and segment buyers by ascending rank quartile, inverting the score for recency."""
    quartile = rank_quartile(F.col("rank"), F.col("group_size"))
    return _score_by_rank(
        metrics,
        F.col,
        lambda name: 5 - quartile if name == "recency_days" else quartile,
        by,
    )


def rfm_segments_ntile(star: Star) -> DataFrame:
    """Return all buyers scored by NTILE bucket, sorted by descending spend."""
    return score_by_ntile(rfm_metrics(star)).orderBy(F.desc("monetary"), "customer_id")


def rfm_segments_quantile(star: Star) -> DataFrame:
    """Return all buyers scored by rank quartile, as used by the BI export and the dashboard."""
    return score_by_rank_quartile(rfm_metrics(star))


def rfm_segment_summary(scored: DataFrame) -> DataFrame:
    """Return the buyer count and average spend per segment."""
    avg_spend = ratio(money_sum("monetary"), F.count("*"))
    return (
        scored.groupBy(F.col("rfm_segment").alias("segment"))
        .agg(F.count("*").alias("count"), avg_spend.alias("avg_monetary"))
        .orderBy("segment")
    )


def rfm_stratified_sample(
    scored: DataFrame, sample_size: int = 40, seed: int = 1
) -> DataFrame:
    """Sample up to `sample_size` scored buyers per segment for a scatter chart."""
    return stratified_sample(
        scored, "rfm_segment", "customer_id", sample_size, seed
    ).select(
        F.col("rfm_segment").alias("segment"),
        "position",
        "customer_id",
        F.col("recency_days").alias("recency"),
        "frequency",
        "monetary",
    )


def enrich_customers_rfm(star: Star) -> DataFrame:
    """Enrich the customer dimension with RFM measures and segments.

    Customers with no purchases have a recency of 0, so filter by segment before using recency.
    """
    buyers = rfm_segments_quantile(star).select("customer_id", *MEASURES, "rfm_segment")
    return (
        star.dim_customers.join(buyers, "customer_id", "left")
        .fillna({"recency_days": 0, "frequency": 0, "rfm_segment": NO_PURCHASES})
        .withColumn("monetary", money_or_zero("monetary"))
    )


def rfm_over_time(star: Star, grain: str = "year") -> DataFrame:
    """Return each buyer's cumulative RFM measures at every period end since their first order.

    `grain` is month, quarter or year. The last period ends at `star.as_of`.
    """
    months = MONTHS_PER_PERIOD[grain]
    as_of = F.lit(star.as_of)

    def to_period(date_col: Column | str) -> Column:
        return F.floor(month_number(date_col) / months).cast("int")

    customer_window = Window.partitionBy("customer_id").orderBy("period")
    period_end = F.least(
        F.last_day(month_start((F.col("period") + 1) * months - 1)), as_of
    )
    return (
        filter_delivered(star.orders_with("customer_id"))
        .filter(F.col("order_date") <= as_of)
        .groupBy("customer_id", to_period("order_date").alias("period"))
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("frequency"),
            money_sum("sales_amount").alias("monetary"),
        )
        .withColumns(
            {
                name: F.sum(name).over(customer_window)
                for name in ("frequency", "monetary")
            }
        )
        .transform(
            fill_gaps, "period", partition_by=["customer_id"], through=to_period(as_of)
        )
        .select(
            "customer_id",
            period_end.alias("period_end"),
            days_until("last_order", period_end).alias("recency_days"),
            "frequency",
            F.col("monetary").cast(MONEY_TOTAL),
        )
    )


def rfm_over_time_monthly(star: Star) -> DataFrame:
    """Return `rfm_over_time` at monthly grain for the animated scatter chart."""
    return rfm_over_time(star, "month")


def rfm_segment_migration(star: Star, months: int = 12) -> DataFrame:
    """Return the buyer count and revenue per segment transition over the last `months` months."""
    as_of = F.lit(star.as_of)
    is_current = F.col("snapshot") == as_of
    metrics = (
        filter_delivered(star.orders_with("customer_id"))
        .withColumn("snapshot", F.explode(F.array(F.add_months(as_of, -months), as_of)))
        .filter("order_date <= snapshot")
        .groupBy("snapshot", "customer_id")
        .agg(*rfm_measures(F.col("snapshot")))
    )
    segment = F.col("rfm_segment")
    spend = F.col("monetary")
    return (
        score_by_rank_quartile(metrics, by=["snapshot"])
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.max(F.when(~is_current, segment)), F.lit(NO_PURCHASES)).alias(
                "from_segment"
            ),
            F.max(F.when(is_current, segment)).alias("to_segment"),
            money_sum(F.when(is_current, spend).otherwise(-spend)).alias("growth"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"), money_sum("growth").alias("revenue"))
    )
