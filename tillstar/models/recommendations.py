"""Recommend products a buyer has not purchased yet, based on their sub-category affinity.

A buyer's next purchase is modelled in two steps. They pick a sub-category in proportion to their
own past products, smoothed by `PRIOR_PRODUCTS` pseudo-counts from the shop-wide distribution. They
then pick a product within it in proportion to its buyer count. `score` is proportional to the
resulting probability.

Each buyer's top n is exact, without cross joining buyers to the catalogue. Within a product group
(`shelf`), which is one sub-category or the whole shop, less popular products score lower. If a
buyer has purchased m products in a group, their top n are therefore among its first n + m. The
score at rank n + m of any group is also a lower bound for their top n, so lower-scoring candidates
are pruned before the shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.expand import repeat_rows
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import ordinal_rank, top_n
from tillstar.scratch import materialize
from tillstar.warehouse.slicing import filter_delivered, join_dimensions
from tillstar.warehouse.star import Star

PRIOR_PRODUCTS = 20

_PRODUCT_GROUP_KEYS = ["whole_shop", "shelf"]
# Buyers are joined to a product group in pages of this many products, not one row per product.
_PAGE_SIZE = 32


def purchase_history(star: Star) -> DataFrame:
    """Materialize each buyer's delivered products with sub-category and `first_bought` date."""
    first_purchases = (
        filter_delivered(star.sold_items)
        .groupBy("customer_id", "product_id")
        .agg(F.min("order_date").alias("first_bought"))
    )
    return materialize(
        join_dimensions(first_purchases, star, product=["sub_category"]), "purchases"
    )


def _explode_product_groups(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its sub-category group and once for the shop-wide group."""
    return df.withColumn("whole_shop", F.explode(F.lit([False, True]))).withColumn(
        "shelf", F.when(~F.col("whole_shop"), F.col("sub_category"))
    )


def _rank_products_by_group(purchases: DataFrame) -> DataFrame:
    """Rank each group's products by popularity, with their share of group and shop purchases."""
    products = purchases.groupBy("product_id", "sub_category").agg(
        F.count("*").alias("buyers")
    )
    ranked = ordinal_rank(
        _explode_product_groups(products),
        [F.desc("buyers"), "product_id"],
        _PRODUCT_GROUP_KEYS,
    )
    totals = ranked.groupBy(*_PRODUCT_GROUP_KEYS).agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    rankings = lookup_join(ranked, totals, _PRODUCT_GROUP_KEYS).select(
        *_PRODUCT_GROUP_KEYS,
        "rank",
        "product_id",
        (F.col("buyers") / F.col("shelf_buyers")).alias("shelf_share"),
        F.try_divide("buyers", F.lit(purchases.count())).alias("shop_share"),
    )
    return materialize(rankings, "shelves")


def _score_candidates(affinities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Score the top `depth` products per buyer and group, pruning by the buyer's lower bound."""
    affinity_score = F.when(F.col("whole_shop"), 0).otherwise(
        F.col("owned") * F.col("shelf_share")
    )
    score = affinity_score + PRIOR_PRODUCTS * F.col("shop_share")
    products_at_depth = lookup_join(
        affinities.withColumnRenamed("depth", "rank"),
        rankings,
        [*_PRODUCT_GROUP_KEYS, "rank"],
    )
    lower_bounds = products_at_depth.groupBy("customer_id").agg(
        F.max(score).alias("floor")
    )
    pages = rankings.groupBy(
        *_PRODUCT_GROUP_KEYS, F.ceil(F.col("rank") / _PAGE_SIZE).alias("page")
    ).agg(
        F.collect_list(
            F.struct("rank", "product_id", "shelf_share", "shop_share")
        ).alias("listed")
    )
    with_bounds = lookup_join(affinities, lower_bounds, "customer_id", "left")
    buyer_pages = repeat_rows(
        with_bounds.withColumn("pages", F.ceil(F.col("depth") / _PAGE_SIZE)), "pages"
    )
    return (
        lookup_join(
            buyer_pages.withColumnRenamed("repeat", "page"),
            pages,
            [*_PRODUCT_GROUP_KEYS, "page"],
        )
        .select("*", F.inline("listed"))
        .filter((F.col("rank") <= F.col("depth")) & (score >= F.zeroifnull("floor")))
        .select("customer_id", "product_id", score.alias("score"))
    )


def product_recommendations(
    history: DataFrame, cut_off: date, n: int = 10
) -> DataFrame:
    """Return the top `n` new products for each buyer in `history` who bought before `cut_off`."""
    purchases = history.filter(F.col("first_bought") < cut_off)
    affinities = (
        _explode_product_groups(purchases)
        .groupBy("customer_id", *_PRODUCT_GROUP_KEYS)
        .agg(F.count("*").alias("owned"))
    )
    affinities = materialize(affinities, "tastes").withColumn(
        "depth", F.col("owned") + n
    )
    candidates = (
        _score_candidates(affinities, _rank_products_by_group(purchases))
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    top_candidates = top_n(
        candidates, n, [F.desc("score"), "product_id"], ["customer_id"]
    )
    return top_candidates.select("customer_id", "position", "product_id", "score")


def recommendation_quality(
    recommended: DataFrame, history: DataFrame, cut_off: date
) -> DataFrame:
    """Return a one-row hit rate for existing buyers who bought a new product from `cut_off` on."""
    is_holdout = F.col("first_bought") >= cut_off
    buyers = (
        history.join(recommended, ["customer_id", "product_id"], "left")
        .groupBy("customer_id")
        .agg(
            (F.bool_or(is_holdout) & F.bool_or(~is_holdout)).alias("came_back"),
            (F.count("position") > 0).alias("hit"),
        )
    )
    return buyers.filter("came_back").agg(
        F.count("*").alias("buyers"),
        F.count_if("hit").alias("hits"),
        F.avg(F.col("hit").cast("int")).alias("hit_rate"),
    )
