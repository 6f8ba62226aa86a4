"""Exact Jaccard similarity self-join with separate strategies for small and large sets.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). With
elements sorted by ascending frequency, two similar sets share two elements of their short
*prefixes*. A *small* set, of at most `boundary` elements, enumerates the two-element subsets of its
prefix and is joined to other small sets on those subsets. A *large* set would have too many
subsets, so it scans the inverted lists of its prefix instead. The boundary is the size that
minimises the combined cost.

Both strategies add a set to *posting lists*, and every similar pair shares at least one list.
A posting's `reach` is the maximum size of a set that can still be similar if the two share no
earlier element. Candidate pairs that pass this size filter both ways are verified on the full sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import store
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.scratch import drop_materialized

# Cost of shuffling one subset row, relative to scanning one inverted list entry.
SUBSET_COST = 8
# Split long posting lists into slices of about this size so they can be spread across tasks.
SLICE_POSTINGS = 512


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap between a set of a given `size` and any similar set."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"({numerator} * size + {denominator - 1}) div {denominator}")


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's rarest shared elements as its prefix, along with its shared element count.

    Elements unique to one set sort first and can never match, so they are dropped.
    A similar set can be missing at most `spare` of the remaining elements.
    """
    elements = sets.select(
        "set_id",
        F.size("elements").cast("long").alias("size"),
        F.explode("elements").alias("item"),
    )
    counts = (
        elements.groupBy("item")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    ordered = (
        lookup_join(elements, counts, "item")
        .groupBy("set_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "item"))).alias("ordered"))
        .withColumn("shared", F.size("ordered").cast("long"))
        .withColumn("spare", (F.col("shared") - _min_overlap(threshold)).cast("int"))
    )
    return ordered.filter("spare >= 0").selectExpr(
        "set_id", "size", "shared", "spare", "slice(ordered, 1, spare + 2) AS prefix"
    )


def choose_boundary(prefixes: DataFrame) -> int:
    """Return the size boundary with the lowest estimated cost, using four buckets per doubling."""
    subsets = F.expr("1D * size(prefix) * (size(prefix) - 1) / 2")
    scans = F.expr(
        "aggregate(slice(prefix.holders, 1, spare + 1), 0D, (a, b) -> a + b)"
    )
    buckets = prefixes.groupBy(F.floor(4 * F.log2("size"))).agg(
        F.max("size").alias("size"),
        F.sum(SUBSET_COST * subsets - scans).alias("extra_cost"),
    )
    sizes, extra_costs = zip(
        (0, 0), *sorted(buckets.select("size", "extra_cost").collect())
    )
    return min(zip(accumulate(extra_costs), sizes))[1]


def _postings(prefixes: DataFrame, threshold: Fraction, boundary: int) -> DataFrame:
    """Return postings with `list`, `set_id`, `group`, `size`, `gap`, `reach` and `seeks`.

    `seeks` is true if the set probes that list. `gap` is the number of prefix elements between
    the two elements of a subset.
    """
    numerator, denominator = threshold.as_integer_ratio()
    # Two-element subsets would miss sets that can meet the threshold with one shared element.
    is_small = (F.col("size") <= boundary) & (_min_overlap(threshold) >= 2)

    def posting_columns(
        list_key: Column, max_overlap: str, is_probe: Column
    ) -> list[Column | str]:
        max_match_size = F.expr(
            f"({max_overlap}) * {numerator + denominator} div {numerator} - size"
        )
        columns = ["set_id", "group", "size", "gap"]
        return [
            list_key.alias("list"),
            *columns,
            max_match_size.alias("reach"),
            is_probe.alias("seeks"),
        ]

    prefix_items = prefixes.withColumn("items", F.col("prefix.item")).selectExpr(
        "*", "posexplode(slice(items, 1, spare + 1)) AS (place, first)"
    )
    subsets = (
        prefix_items.filter(is_small)
        .selectExpr(
            "*", "posexplode(slice(items, place + 2, size(items))) AS (gap, second)"
        )
        .select(
            *posting_columns(
                F.xxhash64("first", "second"), "shared - place - gap", F.lit(True)
            )
        )
    )
    # Small sets are added to inverted lists only so that large sets can find them.
    inverted = (
        prefix_items.withColumn("gap", F.lit(0))
        .select(*posting_columns(F.col("first"), "shared - place", ~is_small))
        .filter(
            f"seeks OR reach > {boundary} OR size * {numerator**2} <= {denominator**2}"
        )
    )
    return subsets.unionByName(inverted)


def _passes_size_filter(other: str) -> Column:
    return F.expr(
        f"size <= {other}_reach AND {other}_size <= reach AND (seeks OR {other}_seeks)"
    )


def _distinct_pairs(candidates: DataFrame, other: str) -> DataFrame:
    ids = "set_id", f"{other}_id"
    return candidates.select(
        F.least(*ids).alias("one"), F.greatest(*ids).alias("other")
    ).distinct()


def _pivot_pairs(postings: DataFrame) -> DataFrame:
    """Pair each posting with its list's pivot: the probing posting with the largest `reach - size`.

    Near-duplicates share adjacent elements, so the many subsets with a gap are deferred.
    """
    postings = postings.filter("gap = 0")
    best = F.expr(
        "max(struct(seeks, reach - size AS spare, set_id AS id, size, reach))"
    )
    pivots = postings.groupBy("list").agg(
        best.alias("best"), F.count("*").alias("postings")
    )
    fields = (
        f"best.{name} AS pivot_{name}" for name in ("id", "size", "reach", "seeks")
    )
    joined = lookup_join(
        postings, pivots.filter("postings > 1").selectExpr("list", *fields), "list"
    )
    return _distinct_pairs(
        joined.filter("set_id != pivot_id").filter(_passes_size_filter("pivot")),
        "pivot",
    )


def _filter_active_postings(postings: DataFrame) -> DataFrame:
    """Materialize the postings that may match another group, with their list's `slices` count.

    A list's `leader` is the group with the largest `reach`. A *candidate* is any other group whose
    `reach` covers the list's smallest set. Every cross-group pair includes a candidate's set, so a
    large near-duplicate cluster is pruned from all lists where the other sets fail the size filter.
    """
    group_stats = postings.groupBy("list", "group").agg(
        F.count("*").alias("postings"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    group_stats = store(group_stats, "list-groups")
    list_stats = group_stats.groupBy("list").agg(
        F.count("*").alias("groups"),
        F.ceil(F.sum("postings") / SLICE_POSTINGS).alias("slices"),
        F.min("size").alias("least_size"),
        F.max(F.struct("reach", "group")).alias("leader"),
    )
    is_leader = F.col("group") == F.col("leader.group")
    is_candidate = ~is_leader & F.expr("size <= leader.reach AND reach >= least_size")
    candidate_stats = (
        lookup_join(group_stats, list_stats.filter("groups > 1"), "list")
        .filter(is_candidate)
        .groupBy("list", "slices", "least_size", "leader")
        .agg(F.min("size").alias("rival_size"), F.max("reach").alias("rival_reach"))
    )
    may_match_candidate = is_leader & F.expr(
        "size <= rival_reach AND reach >= rival_size"
    )
    active = lookup_join(postings, candidate_stats, "list").filter(
        is_candidate | may_match_candidate
    )
    active = store(active.select(*postings.columns, "slices"), "open-lists")
    drop_materialized(group_stats)
    return active


def _cross_group_pairs(postings: DataFrame) -> DataFrame:
    """Return all pairs of sets in different `group`s whose active postings pass the size filter.

    The smaller set of such a pair, its *anchor*, always has `reach >= size`. Each posting is first
    joined to one summary row per anchor group in its list, and then to the anchors of only those
    groups that pass the size filter, so no within-group pairs are generated. Both joins are salted:
    one side is hashed into slices and the other is replicated for each slice.
    """

    def assign_salt(count_col: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.col(count_col)).alias("slice")

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.expr(f"sequence(0L, {count_col} - 1)"))

    anchors = postings.filter("reach >= size").withColumnRenamed(
        "group", "anchor_group"
    )
    group_stats = anchors.groupBy("list", "slices", "anchor_group").agg(
        F.ceil(F.count("*") / SLICE_POSTINGS).alias("group_slices"),
        F.min("size").alias("group_size"),
        F.max("reach").alias("group_reach"),
        F.max("seeks").alias("group_seeks"),
    )
    probes = (
        postings.withColumn("slice", assign_salt("slices"))
        .join(
            group_stats.withColumn("slice", explode_salts("slices")), ["list", "slice"]
        )
        .filter(
            (F.col("group") != F.col("anchor_group")) & _passes_size_filter("group")
        )
        .withColumn("slice", explode_salts("group_slices"))
    )
    salted_anchors = lookup_join(anchors, group_stats, ["list", "anchor_group"]).select(
        "list",
        "anchor_group",
        assign_salt("group_slices"),
        F.col("set_id").alias("anchor_id"),
        *(F.col(name).alias(f"anchor_{name}") for name in ("size", "reach", "seeks")),
    )
    joined = probes.join(salted_anchors, ["list", "anchor_group", "slice"])
    is_candidate = F.expr("anchor_size <= size") & _passes_size_filter("anchor")
    return _distinct_pairs(joined.filter(is_candidate), "anchor")


@dataclass(frozen=True)
class SizeAwareJoin:
    """Self-join over a materialized table of unique `set_id`s and their distinct long `elements`."""

    sets: DataFrame
    prefixes: DataFrame
    threshold: Fraction
    boundary: int

    @classmethod
    def prepare(
        cls, sets: DataFrame, threshold: Fraction, boundary: int | None = None
    ) -> "SizeAwareJoin":
        """Build the frequency-ordered prefixes. `boundary` affects performance, not results."""
        prefixes = store(_build_prefixes(sets, threshold), "prefixes")
        boundary = choose_boundary(prefixes) if boundary is None else boundary
        return cls(sets, prefixes, threshold, boundary)

    def _postings(self, components: DataFrame | None = None) -> DataFrame:
        """Build postings, grouping each set by its component root, or by its id if it has none."""
        grouped = self.prefixes.withColumn("group", F.col("set_id"))
        if components is not None:
            with_roots = lookup_join(self.prefixes, components, "set_id", "left")
            grouped = with_roots.withColumn("group", F.coalesce("root", "set_id"))
        return _postings(grouped, self.threshold, self.boundary)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        for side in ("one", "other"):
            sets = self.sets.selectExpr(
                f"set_id AS {side}", f"elements AS {side}_elements"
            )
            pairs = lookup_join(pairs, sets, side)
        numerator, denominator = self.threshold.as_integer_ratio()
        overlap = F.size(F.array_intersect("one_elements", "other_elements")).cast(
            "long"
        )
        size_sum = F.size("one_elements").cast("long") + F.size("other_elements")
        return pairs.filter(
            denominator * overlap >= numerator * (size_sum - overlap)
        ).select("one", "other")

    def links(self) -> DataFrame:
        """Return every similar pair as `one` and `other`. The output size can be quadratic."""
        return self._verify(
            _cross_group_pairs(_filter_active_postings(self._postings()))
        )

    def spanning_links(self) -> DataFrame:
        """Return pairs that form the same connected components as `links`.

        Comparing each set with the pivots of its lists connects near-duplicates in linear work. All
        candidate pairs across components are then verified, so that no connection is missed.
        """
        pivot_pairs = store(_pivot_pairs(self._postings()), "pivot-pairs")
        pivot_links = store(self._verify(pivot_pairs), "pivot-links")
        components = connected_components(
            pivot_links, "one", "other"
        ).withColumnRenamed("node", "set_id")
        postings = _filter_active_postings(self._postings(components))
        unverified = _cross_group_pairs(postings).join(
            pivot_pairs, ["one", "other"], "left_anti"
        )
        remaining_links = store(self._verify(unverified), "remaining-links")
        drop_materialized(pivot_pairs, pivot_links, postings)
        return components.toDF("one", "other").unionByName(remaining_links)
