"""Market basket analysis of delivered orders. Both reports are exact for baskets of any size."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.pairs import frequent_pairs
from tillstar.scratch import materialize
from tillstar.warehouse.slicing import filter_delivered, join_dimensions
from tillstar.warehouse.star import Star


def _get_basket_items(lines_df: DataFrame, item_col: str) -> tuple[DataFrame, int]:
    """Return the distinct `item_col` values per delivered order, and the delivered order count."""
    items_df = materialize(
        filter_delivered(lines_df).select("order_id", item_col).distinct(), "baskets"
    )
    return items_df, items_df.select("order_id").distinct().count()


def _frequent_items(df: DataFrame, item_col: str, min_orders: int) -> DataFrame:
    counts_df = (
        df.dropna(subset=[item_col]).groupBy(item_col).agg(F.count("*").alias("orders"))
    )
    return counts_df.filter(F.col("orders") >= min_orders)


def basket_pairs(star: Star, min_orders: int = 5) -> DataFrame:
    """Find product pairs that appear in at least `min_orders` baskets, with confidence and lift."""
    items_df, n_baskets = _get_basket_items(star.lines, "product_id")
    frequent_df = _frequent_items(items_df, "product_id", min_orders)
    eligible_df = lookup_join(items_df, frequent_df, "product_id", "left_semi")
    pairs_df = frequent_pairs(eligible_df, "order_id", "product_id", min_orders)
    pairs_df = pairs_df.toDF("product_a", "product_b", "pair_orders")
    for side in "ab":
        pairs_df = lookup_join(
            pairs_df,
            frequent_df.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    pair_count = F.col("pair_orders").cast("double")
    return pairs_df.withColumns(
        {
            "confidence_ab": pair_count / F.col("orders_a"),
            "confidence_ba": pair_count / F.col("orders_b"),
            "lift": pair_count
            * n_baskets
            / (F.col("orders_a").cast("double") * F.col("orders_b")),
        }
    )


def frequent_basket_sets(
    star: Star,
    attribute: str = "sub_category",
    min_orders: int = 5,
    min_support: float = 0.001,
) -> DataFrame:
    """Mine all frequent itemsets of a product attribute using parallel FP-growth.

    Infrequent values are dropped before baskets are aggregated. At most 1 / `min_support` times
    the mean basket size can remain, which keeps rows small even for very large orders.
    """
    lines_df = join_dimensions(star.sold_items, star, product=[attribute])
    items_df, n_baskets = _get_basket_items(lines_df, attribute)
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * n_baskets))
    frequent_df = _frequent_items(items_df, attribute, min_count)
    eligible_df = lookup_join(items_df, frequent_df, attribute, "left_semi")
    baskets_df = materialize(
        eligible_df.groupBy("order_id")
        .agg(F.collect_list(attribute).alias("items"))
        .select("items"),
        "item-sets",
    )
    # FP-growth uses ceil(minSupport * basket count); subtract 0.5 to avoid floating-point error.
    adjusted_support = (min_count - 0.5) / max(baskets_df.count(), min_count)
    return (
        FPGrowth(minSupport=adjusted_support)
        .fit(baskets_df)
        .freqItemsets.select(
            F.sort_array("items").alias("members"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("orders"),
            F.try_divide("freq", F.lit(n_baskets)).alias("support"),
        )
    )
