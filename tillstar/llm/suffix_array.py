"""Build a suffix array and longest common prefix (LCP) array by prefix doubling on DataFrames.

The input has one row per `symbol` across any number of sequences, with its unique `address` and
the half-open address range [`start`, `end`) of its sequence. No suffix extends past the end of
its sequence.

Iteration k assigns an order-preserving *rank* to the first 2^k symbols of each suffix by sorting
the distinct rank pairs of their two halves. Ranks are appended to `names` until they cover the
whole suffix, so sorting these short arrays sorts the suffixes. A sequence is excluded from later
iterations once all its suffixes are covered. Pairs are deduplicated before sorting, so a repeated
substring is ranked only once.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import store
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import assign_surrogate_key
from tillstar.scratch import drop_materialized


def _double_prefix_length(suffixes: DataFrame, width: int) -> DataFrame:
    """For each suffix longer than `width`, append the rank of its first `2 * width` symbols."""
    is_longer = F.expr(f"`end` - address > {width}")
    second_half = F.lead("names", width).over(
        Window.partitionBy("end").orderBy("address")
    )
    halves = F.concat(F.slice("names", -1, 1), second_half)
    paired = suffixes.withColumn("halves", halves).filter(is_longer)
    # Monotonically increasing ids preserve the range sort order; ranks need not be consecutive.
    ranks = (
        paired.select("halves")
        .distinct()
        .orderBy("halves")
        .withColumn("name", F.monotonically_increasing_id())
    )
    extended = lookup_join(paired, ranks, "halves").select(
        "address", "start", "end", F.array_append("names", F.col("name")).alias("names")
    )
    return extended.unionByName(suffixes.filter(~is_longer))


def _sorted_suffixes(symbols: DataFrame) -> DataFrame:
    length = F.col("end") - F.col("start")
    max_length = symbols.agg(F.zeroifnull(F.max(length))).first()[0]
    suffixes = symbols.select(
        "address", "start", "end", F.array("symbol").alias("names")
    )
    completed, intermediates, width = [], [], 1
    while width < max_length:
        completed.append(suffixes.filter(length <= width))
        suffixes = store(
            _double_prefix_length(suffixes.filter(length > width), width), "suffixes"
        )
        intermediates.append(suffixes)
        width *= 2
    all_suffixes = reduce(DataFrame.unionByName, completed, suffixes)
    ranked = assign_surrogate_key(all_suffixes, ["names", "address"], "place")
    drop_materialized(*intermediates)
    return ranked


def _extend_lcp(pairs: DataFrame) -> DataFrame:
    """Extend each `lcp` by the largest power of two for which the ranks at that offset match."""
    levels = "int(array_position(zip_with(names, other_names, (a, b) -> a <=> b), false) - 1)"
    step = """CASE WHEN names = other_names THEN room - lcp
                   WHEN levels = 0 THEN 0 ELSE shiftleft(1L, levels - 1) END"""
    return (
        pairs.withColumn("levels", F.expr(levels))
        .withColumn("lcp", F.expr(f"lcp + {step}"))
        .withColumn("open", F.expr("levels > 1 AND lcp < room"))
        .select("place", "address", "previous", "room", "lcp", "open")
    )


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's 1-based sort position `place`, `address`, `previous` address and `lcp`.

    The LCP is computed in decreasing powers of two, one per iteration. Equal suffixes are
    ordered by address. The first suffix has a null `previous` and an `lcp` of 0.
    """
    ranked = _sorted_suffixes(symbols)
    predecessors = ranked.selectExpr(
        "place + 1 AS place",
        "address AS previous",
        "`end` - address AS other_length",
        "names AS other_names",
    )
    adjacent_pairs = ranked.join(predecessors, "place", "left").withColumns(
        {
            "room": F.expr("least(`end` - address, other_length)"),
            "other_names": F.coalesce("other_names", F.array()),
            "lcp": F.lit(0).cast("long"),
        }
    )
    iterations = [store(_extend_lcp(adjacent_pairs), "prefixes")]
    while not iterations[-1].filter("open").isEmpty():
        pairs = iterations[-1].filter("open")
        for start_col, ranks_col in (("address", "names"), ("previous", "other_names")):
            ranks = ranked.selectExpr("address AS at", f"names AS {ranks_col}")
            pairs = lookup_join(
                pairs.withColumn("at", F.col(start_col) + F.col("lcp")), ranks, "at"
            )
        iterations.append(store(_extend_lcp(pairs), "prefixes"))
    completed = reduce(DataFrame.unionByName, iterations).filter("NOT open")
    return completed.select("place", "address", "previous", "lcp")
