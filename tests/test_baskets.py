"""Test frequent pair and itemset mining against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, query_reference_star
from tillstar.operators.pairs import frequent_pairs
from tillstar.queries.sales import frequent_basket_sets


@pytest.mark.parametrize(
    "min_count, tile_size", [(1, 4), (3, 4), (5, 1), (5, 6), (5, 100)]
)
def test_pair_counts_are_exact_at_any_tile_size(spark, min_count, tile_size):
    rng = random.Random(min_count)
    groups = [
        rng.sample(range(40), rng.choice([1, 2, 3, 5, 5, 9, 20])) for _ in range(70)
    ]
    groups += [list(range(40)), list(range(40)), list(range(30, 60))]
    rows = [(group, item) for group, items in enumerate(groups) for item in items]
    counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    assert_same_rows(
        frequent_pairs(
            spark.createDataFrame(rows, "g int, i int"), "g", "i", min_count, tile_size
        ),
        [(*pair, count) for pair, count in counts.items() if count >= min_count],
    )


def test_large_groups_are_counted_without_enumerating_pairs(spark):
    # Four groups of 200,000 items contain 80 billion pairs; only one pair occurs in a fifth group.
    large_df = (
        spark.range(800_000)
        .select(F.col("id") % 4, F.floor(F.col("id") / 4))
        .toDF("g", "i")
    )
    small_df = spark.createDataFrame([(9, 17), (9, 150_000)], "g long, i long")
    assert_same_rows(
        frequent_pairs(large_df.union(small_df), "g", "i", 5), [(17, 150_000, 5)]
    )


@pytest.mark.parametrize(
    "shop_name", ["sample_shop", "odd_shop", "worked_shop", "empty_shop"]
)
def test_frequent_itemsets_match_exhaustive_search(spark, request, shop_name):
    shop = request.getfixturevalue(shop_name)
    baskets = query_reference_star(
        shop,
        "SELECT list(sub_category) FROM delivered JOIN dim_products USING (product_id) "
        "GROUP BY order_id",
    )
    baskets = [set(items) - {None} for items, in baskets]

    def extend_itemset(itemset: list[str], candidate_baskets: list[set]):
        for item in sorted(set().union(*candidate_baskets)):
            matches = [basket for basket in candidate_baskets if item in basket]
            if (not itemset or item > itemset[-1]) and len(matches) >= max(
                5, len(baskets) / 1000
            ):
                yield [*itemset, item], len(itemset) + 1, len(matches), len(
                    matches
                ) / len(baskets)
                yield from extend_itemset([*itemset, item], matches)

    assert_same_rows(frequent_basket_sets(spark, shop), extend_itemset([], baskets))
