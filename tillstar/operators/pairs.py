"""Exact co-occurrence counts for item pairs that share a minimum number of groups.

Enumerating the pairs in a group is quadratic in its size, and a skewed group may contain most
items. Two techniques limit this cost while keeping the counts exact:

* Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A pair that occurs in `min_count` groups
  must occur outside the `min_count - 1` largest. Up to that many of each item's largest oversized
  groups are therefore *deferred*: they generate no candidate pairs and are only probed for
  candidates from other groups. This replaces a quadratic self-join with lookups.
* Tiling. The remaining rows of a large group are split into bounded tiles spread across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import top_n
from tillstar.scratch import materialize

TILE_SIZE = 128


def _count_in_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Count shared groups per pair, with about `tile_size` rows per join key on each side."""
    num_tiles = F.ceil(F.col("size") / tile_size)
    item_tile = F.pmod(F.xxhash64("item"), num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    left = members.select(
        "group",
        F.col("item").alias("a"),
        item_tile.alias("tile_a"),
        all_tiles.alias("tile_b"),
    )
    right = members.select(
        "group",
        F.col("item").alias("b"),
        all_tiles.alias("tile_a"),
        item_tile.alias("tile_b"),
    )
    # Force a shuffle to distribute the tiles; a broadcast join would keep the input partitioning.
    return (
        left.join(right.hint("merge"), ["group", "tile_a", "tile_b"])
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )


def _with_group_size(members: DataFrame) -> DataFrame:
    """Add each row's group `size` and drop groups with fewer than two members."""
    sizes = members.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    return lookup_join(members, sizes, "group")


def _add_deferred_group_counts(
    pairs: DataFrame, deferred: DataFrame, large_groups: DataFrame, min_count: int
) -> DataFrame:
    """Add co-occurrences in either item's deferred groups to the candidate pair counts."""
    groups_by_item = deferred.groupBy("item").agg(F.collect_list("group").alias("held"))
    for side in "ab":
        pairs = lookup_join(
            pairs, groups_by_item.toDF(side, f"held_{side}"), side, "left"
        )
    uncounted = F.array_union(
        F.coalesce("held_a", F.array()), F.coalesce("held_b", F.array())
    )
    candidates = materialize(
        pairs.select("a", "b", "shared", uncounted.alias("unseen")).filter(
            F.col("shared") + F.size("unseen") >= min_count
        ),
        "pairs",
    )
    matches = candidates.select("a", "b", F.explode("unseen").alias("group"))
    for side in "ab":
        matches = lookup_join(
            matches, large_groups.toDF("group", side), ["group", side], "left_semi"
        )
    return (
        candidates.drop("unseen")
        .unionByName(matches.select("a", "b", F.lit(1).alias("shared")))
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )


def frequent_pairs(
    memberships: DataFrame,
    group_col: str,
    item_col: str,
    min_count: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return item pairs `a` < `b` whose `shared` group count is at least `min_count`.

    `memberships` must be unique on (`group_col`, `item_col`).
    """
    members = materialize(
        _with_group_size(memberships.select(group_col, item_col).toDF("group", "item")),
        "members",
    )
    is_large = F.col("size") > tile_size
    large_groups = members.filter(is_large).drop("size")
    if large_groups.isEmpty():
        pairs = _count_in_tiles(members, tile_size)
    else:
        largest_first = [F.desc("size"), "group"]
        deferred = top_n(
            members.filter(is_large), min_count - 1, largest_first, ["item"]
        )
        deferred = materialize(deferred.select("group", "item"), "held")
        remaining = _with_group_size(
            large_groups.join(deferred, ["group", "item"], "left_anti")
        )
        candidates = _count_in_tiles(
            members.filter(~is_large).unionByName(remaining), tile_size
        )
        pairs = _add_deferred_group_counts(
            candidates, deferred, large_groups, min_count
        )
    return pairs.filter(F.col("shared") >= min_count)
