"""Mix sources according to target weights, where a document may belong to several sources.

Documents are aggregated by *pattern*, the set of sources they belong to. A minimum-cost flow
allocates each pattern's words to the quotas of its sources. The marginal cost of sampling from a
pattern increases, so no text is repeated while unused text could fill the quota.

Each pattern's documents are then arranged in a seeded order and treated as a cyclic sequence of
words. Each flow gets a consecutive range of that sequence, and a document is assigned to the range
containing its midpoint. Only the range boundaries need to be computed, so the texts themselves are
never shuffled.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.min_cost_flow import FlowNetwork
from tillstar.llm.tables import store
from tillstar.llm.text import word_count
from tillstar.operators.ranking import running_total

Source = str | None
Pattern = tuple[Source, ...]
Weights = Mapping[Source, float]

# Repetition cost is quadratic in the pass count, approximated by this many linear segments per pass.
STEPS_PER_PASS = 4


class _Route(NamedTuple):
    """A pattern's word range for one source, ending after `passes` full passes and `rest` words."""

    pattern: list[Source]
    place: int
    source: Source
    source_size: int
    target: float
    passes: int
    rest: int


_ROUTE_SCHEMA = (
    "pattern array<string>, place int, source string, source_size long, target double, "
    "passes int, rest long"
)


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def repeating_weights(*weights: float) -> Callable[[Sequence[Source]], Weights]:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""
    return lambda sources: dict(
        zip(sorted(sources, key=_source_sort_key), cycle(weights))
    )


def allocate_targets(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_repeats: int
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, redistributing the excess from sources capped by `max_repeats`."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        fair_share = total * active_weights[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_repeats * sizes[source]))
        total -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def route_words(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[tuple[Pattern, Source], int]:
    """Return the number of words allocated from each pattern to each of its sources."""
    network, arcs = FlowNetwork(), {}
    for pattern in sorted(
        capacities, key=lambda pattern: list(map(_source_sort_key, pattern))
    ):
        size = capacities[pattern]
        for step in range(max_repeats * STEPS_PER_PASS):
            step_capacity = (
                size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS
            )
            network.add_arc(
                "corpus", ("pattern", pattern), step_capacity, cost=2 * step + 1
            )
        for source in pattern:
            arcs[pattern, source] = network.add_arc(
                ("pattern", pattern), ("source", source), max_repeats * size
            )
    for source in sorted(quotas, key=_source_sort_key):
        network.add_arc(("source", source), "mix", quotas[source])
    network.solve("corpus", "mix")
    return {route: network.flow(arc) for route, arc in arcs.items()}


def _collect_capacities(doc_sizes: DataFrame, max_routes: int) -> dict[Pattern, int]:
    patterns = doc_sizes.groupBy("pattern").agg(F.sum("size").alias("size"))
    n_routes = patterns.agg(F.zeroifnull(F.sum(F.size("pattern")))).first()[0]
    if n_routes > max_routes:
        raise ValueError(
            f"{n_routes} pairs of pattern and source exceed max_routes={max_routes}"
        )
    return {tuple(row.pattern): row.size for row in patterns.collect()}


def _plan_routes(
    capacities: Mapping[Pattern, int],
    weights: Weights | Callable[[Sequence[Source]], Weights],
    volume: float,
    max_repeats: int,
) -> list[_Route]:
    source_sizes = Counter()
    for pattern, size in capacities.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    weights = weights(list(source_sizes)) if callable(weights) else weights
    total = Fraction(volume) * sum(capacities.values())
    targets = allocate_targets(source_sizes, weights, total, max_repeats)
    quotas = {source: round(target) for source, target in targets.items()}
    flows = route_words(capacities, quotas, max_repeats)

    routes = []
    for pattern, size in capacities.items():
        end = 0
        for position, source in enumerate(pattern):
            end += flows[pattern, source]
            route_fields = (
                source_sizes[source],
                float(targets[source]),
                *divmod(end, size or 1),
            )
            routes.append(_Route(list(pattern), position, source, *route_fields))
    return routes


def _with_sampling_cutoffs(routes: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add each route's `start` and `end` as a count of full passes and a cutoff on `draw`."""
    cumulative_sizes = running_total(
        doc_sizes.drop("doc_id"), ["pattern", "draw", "size"], "size"
    )
    pattern_offsets = cumulative_sizes.groupBy("pattern").agg(
        F.min(F.expr("running_total - size")).alias("origin")
    )
    cutoffs = (
        cumulative_sizes.join(
            F.broadcast(routes.join(pattern_offsets, "pattern")), "pattern"
        )
        .withColumn("into", F.expr("origin + rest - (running_total - size)"))
        .filter("rest > 0 AND `into` >= 0 AND `into` < size")
        .selectExpr("pattern", "place", "draw + if(`into` > size div 2, 1, 0) AS cut")
    )
    initial_start = F.expr("named_struct('passes', 0, 'cut', 0L)")
    previous_end = F.lag("end").over(Window.partitionBy("pattern").orderBy("place"))
    return (
        routes.join(cutoffs, ["pattern", "place"], "left")
        .withColumn("end", F.struct("passes", F.zeroifnull("cut").alias("cut")))
        .withColumn("start", F.coalesce(previous_end, initial_start))
        .select("pattern", "source", "source_size", "target", "start", "end")
    )


@dataclass(frozen=True)
class Mixture:
    """The result of `mix_sources`, available as an allocation report or as sampled documents."""

    _docs: DataFrame
    _sized: DataFrame
    _routes: DataFrame

    def _with_copies(self, df: DataFrame) -> DataFrame:
        def count_copies_before(boundary_col: str) -> Column:
            return F.expr(
                f"`{boundary_col}`.passes + if(draw < `{boundary_col}`.cut, 1, 0)"
            )

        return df.join(F.broadcast(self._routes), "pattern").withColumn(
            "copies", count_copies_before("end") - count_copies_before("start")
        )

    def allocation(self) -> DataFrame:
        """Return the number of `copies` and words `taken` for each (document, source) pair."""
        return self._with_copies(self._sized).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with one row per sampled copy, preserving all input columns."""
        repeated = F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")
        return self._with_copies(self._docs).select(repeated).select("doc.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    sources: Column | None = None,
    volume: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    max_routes: int = 100_000,
) -> Mixture:
    """Sample whole documents so that each source's word count approximates its weighted target.

    `sources` is an array column of each row's sources and defaults to its `source` alone.
    `weights` maps sources to weights, or is a callable that builds the mapping from the observed
    sources. Sources without a weight are not sampled. The targets share a budget of `volume` times
    the corpus word count, and no document is sampled more than `max_repeats` times. If overlap
    between sources makes the targets infeasible, as many words as possible are sampled. Results
    are deterministic regardless of partitioning.

    The flow is solved over (pattern, source) pairs, which are also broadcast. They are counted
    first, and exceeding `max_routes` raises ValueError rather than truncating them.

    A null or missing source is treated as the source None. Null or empty texts have no words and
    do not affect totals. Null ids are treated like any other id. Duplicate rows are all counted
    and are sampled or skipped together. Empty input produces an empty mixture.
    """
    doc_sources = F.array("source") if sources is None else sources
    pattern = F.when(
        F.size(doc_sources) > 0, F.sort_array(F.array_distinct(doc_sources))
    )
    keys = (
        F.coalesce(pattern.cast("array<string>"), F.expr("array(string(NULL))")).alias(
            "pattern"
        ),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2).alias(
            "draw"
        ),
    )
    doc_sizes = store(
        docs.select("doc_id", word_count("text").alias("size"), *keys), "sizes"
    )
    routes = _plan_routes(
        _collect_capacities(doc_sizes, max_routes), weights, volume, max_repeats
    )
    route_ranges = _with_sampling_cutoffs(
        docs.sparkSession.createDataFrame(routes, _ROUTE_SCHEMA), doc_sizes
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), *keys)
    return Mixture(keyed_docs, doc_sizes, store(route_ranges, "routes"))
