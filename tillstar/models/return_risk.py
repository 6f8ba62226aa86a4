"""Predict which orders will be returned.

Payment method, channel, category and buyer are target encoded as their training return rate,
shrunk towards the overall rate. This handles any cardinality, and unseen values fall back to the
overall rate. Training orders are encoded out-of-fold, so that an order's own label does not leak
into its features.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import has_status
from tillstar.models.classifier import fit_probability
from tillstar.operators.joins import lookup_join
from tillstar.rules import DELIVERED, RETURNED
from tillstar.scratch import materialize
from tillstar.warehouse.slicing import join_dimensions
from tillstar.warehouse.star import Star

# Smoothing strength: the overall rate counts as this many orders in each value's encoding.
PRIOR_ORDERS = 30

FOLDS = 5

_HEADER_FEATURES = ("payment_method", "channel", "customer_id")
_ORDER_COLUMNS = ("order_id", "order_date", *_HEADER_FEATURES, "returned", "trains")

# Held-out orders are assigned an extra fold, so they are encoded using all training folds.
_FOLD_EXPR = f"if(trains, pmod(hash(order_id), {FOLDS}), {FOLDS})"


def _with_target_encoding(
    df: DataFrame, examples: DataFrame, feature: str, base_rate: float
) -> DataFrame:
    """Add the out-of-fold log-odds of a return for training rows with the same `feature` value."""

    def log_odds_sql(fold: int) -> str:
        returned = (
            f"count_if(fold <> {fold} AND returned) + {PRIOR_ORDERS * base_rate}D"
        )
        not_returned = f"count_if(fold <> {fold} AND NOT returned) + {PRIOR_ORDERS * (1 - base_rate)}D"
        return f"ln(({returned}) / ({not_returned}))"

    encodings = (
        examples.filter("trains")
        .withColumn("fold", F.expr(_FOLD_EXPR))
        .groupBy(feature)
        .agg(
            F.array(*(F.expr(log_odds_sql(fold)) for fold in range(FOLDS + 1))).alias(
                "by_fold"
            )
        )
    )
    risk = F.coalesce(
        F.get("by_fold", F.expr(_FOLD_EXPR)),
        F.lit(math.log(base_rate / (1 - base_rate))),
    )
    return lookup_join(df, encodings, feature, "left").select(
        *df.columns, risk.alias(f"{feature}_risk")
    )


def return_risk_model(star: Star, cut_off: date) -> DataFrame:
    """Predict the return `probability` of each delivered or returned order from `cut_off` on.

    The model is trained only on earlier orders. `returned` is the actual outcome.
    """
    order_lines = star.sold_items.filter(has_status(DELIVERED, RETURNED)).withColumns(
        {"returned": has_status(RETURNED), "trains": F.col("order_date") < cut_off}
    )
    baskets = materialize(
        join_dimensions(order_lines, star, product=["category"])
        .groupBy(*_ORDER_COLUMNS, "category")
        .agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("units")),
        "baskets",
    )
    n_train, n_returned = (
        baskets.filter("trains").agg(F.count("*"), F.count_if("returned")).first()
    )
    base_rate = (n_returned + 1) / (n_train + 2)

    orders = materialize(
        _with_target_encoding(baskets, baskets, "category", base_rate)
        .groupBy(*_ORDER_COLUMNS)
        .agg(
            (F.expr("sum(category_risk * n_lines) / sum(n_lines)")).alias(
                "category_risk"
            ),
            F.max("category_risk").alias("worst_category_risk"),
            F.log1p(F.zeroifnull(F.sum("units"))).alias("basket_size"),
        ),
        "orders",
    )
    encoded = orders
    for feature in _HEADER_FEATURES:
        encoded = _with_target_encoding(encoded, orders, feature, base_rate)
    encoded = materialize(encoded.drop(*_HEADER_FEATURES), "features")

    features = [F.col(name) for name in encoded.columns if name not in _ORDER_COLUMNS]
    probability = fit_probability(encoded.filter("trains"), features, "returned")
    return encoded.filter("NOT trains").select(
        "order_id", "order_date", probability.alias("probability"), "returned"
    )
