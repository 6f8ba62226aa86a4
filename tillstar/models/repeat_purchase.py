"""Repeat purchase prediction, used to identify customers at risk of churn."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.models.classifier import fit_probability
from tillstar.scratch import materialize
from tillstar.warehouse.slicing import filter_delivered
from tillstar.warehouse.star import Star

_HISTORY_FEATURES = (
    "recency_days",
    "frequency",
    "tenure_days",
    "recent_orders",
    "last_year_orders",
)


def _buyer_snapshots(
    star: Star, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build buyer features as of each snapshot, labelled by any reorder within `horizon_days`."""
    order_age = F.datediff("snapshot", "order_date")
    past_order_age = F.when(order_age >= 0, order_age)
    return (
        filter_delivered(star.orders_with("customer_id"))
        .withColumn("snapshot", F.explode(F.lit(snapshot_dates)))
        .groupBy("snapshot", "customer_id")
        .agg(
            F.min(past_order_age).alias("recency_days"),
            F.count(past_order_age).alias("frequency"),
            F.max(past_order_age).alias("tenure_days"),
            F.count_if(past_order_age < horizon_days).alias("recent_orders"),
            F.count_if(past_order_age < 365).alias("last_year_orders"),
            F.bool_or(order_age.between(-horizon_days, -1)).alias("bought_again"),
        )
        .filter("frequency > 0")
    )


def repeat_purchase_model(
    star: Star, cut_off: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the `probability` that each buyer orders within `horizon_days` after `cut_off`.

    The model is trained on a snapshot taken one horizon earlier, whose labels are all known by the
    cut-off. The returned `bought_again` is the actual outcome and is not used in the prediction.
    """
    train_date = cut_off - timedelta(days=horizon_days)
    buyers = materialize(
        _buyer_snapshots(star, [train_date, cut_off], horizon_days), "buyers"
    )
    probability = fit_probability(
        buyers.filter(F.col("snapshot") == train_date),
        list(map(F.log1p, _HISTORY_FEATURES)),
        "bought_again",
    )
    return buyers.filter(F.col("snapshot") == cut_off).select(
        "customer_id",
        "recency_days",
        "frequency",
        probability.alias("probability"),
        "bought_again",
    )
