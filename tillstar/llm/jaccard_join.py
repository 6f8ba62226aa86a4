"""Exact near-duplicate detection using the Jaccard similarity of word shingles.

Two documents match when the Jaccard similarity of their shingle sets is at least the threshold.
The join is implemented in `size_aware_join`. Two lossless steps reduce its input: documents with
too many unique shingles are pruned, and identical sets are deduplicated.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.shingles import shingle_count, shingles
from tillstar.llm.shipping import prepare_executors
from tillstar.llm.size_aware_join import SizeAwareJoin
from tillstar.llm.tables import broadcast_if_small, store
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.scratch import drop_materialized

# Shingle sampling rate for pruning, as a multiple of the allowed fraction of unmatched shingles.
PRUNING_MARGIN = Fraction(5, 3)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in `words` and Jaccard `threshold`. `boundary` overrides the cost model."""

    words: int = 5
    threshold: float = 0.8
    boundary: int | None = None

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def _compute_set_sizes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    prepare_executors(docs.sparkSession)
    sizes = docs.select(
        "doc_id", shingle_count("text", config.words).alias("n_shingles")
    )
    return store(sizes, "set-sizes")


def _find_candidate_ids(
    docs: DataFrame, sizes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return document ids after pruning those that provably have no match.

    At a threshold of 0.8, at most a fifth of a matching document's shingles can be unique to it.
    Sampling a third of the hash space across the corpus shows that most documents exceed this.
    """
    max_unmatched = 1 - config.fraction
    sampled_shingles = shingles(
        "text", config.words, float(PRUNING_MARGIN * max_unmatched)
    )
    unique_shingles = (
        docs.select("doc_id", F.explode_outer(sampled_shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("shingle").alias("holders"))
        .filter("holders = 1")
        .selectExpr("doc_id", "1L AS own", "0L AS n_shingles")
    )
    return (
        unique_shingles.unionByName(sizes.withColumn("own", F.lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sum("own").alias("own"),
            F.max("n_shingles").alias("size"),
            F.count_if(F.col("n_shingles") > 0).alias("texts"),
        )
        .filter("doc_id IS NOT NULL AND texts > 0")
        .filter(
            f"texts > 1 OR own * {max_unmatched.denominator} <= size * {max_unmatched.numerator}"
        )
        .select("doc_id")
    )


def _deduplicate_sets(
    docs: DataFrame, sizes: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate sets and a mapping from `doc_id` to `same_as`.

    Each set is represented by its smallest `doc_id`.
    """
    candidate_ids = store(_find_candidate_ids(docs, sizes, config), "linkable")
    shingled = store(
        docs.select("doc_id", "text")
        .join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
        .select("doc_id", shingles("text", config.words).alias("elements"))
        .withColumn(
            "digest", F.array(F.xxhash64("elements"), F.xxhash64(F.lit(1), "elements"))
        )
        .withColumn("set_id", F.monotonically_increasing_id()),
        "shingles",
    )
    canonical = shingled.groupBy("digest").agg(
        F.min("doc_id").alias("same_as"), F.min_by("set_id", "doc_id").alias("first")
    )
    canonical = store(canonical, "first-copies")
    members = store(
        lookup_join(shingled, canonical, "digest").select("doc_id", "same_as"),
        "members",
    )
    canonical_ids = broadcast_if_small(canonical.selectExpr("first AS set_id"))
    sets = store(
        shingled.join(canonical_ids, "set_id", "left_semi").drop("digest"), "sets"
    )
    drop_materialized(candidate_ids, shingled, canonical)
    return sets, members


def _to_document_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in ("one", "other"):
        pairs = lookup_join(
            pairs, sets.selectExpr(f"set_id AS {side}", f"doc_id AS {side}_id"), side
        )
    id_cols = "one_id", "other_id"
    return pairs.select(
        F.least(*id_cols).alias("doc_id"), F.greatest(*id_cols).alias("other_id")
    )


def _find_component_roots(
    docs: DataFrame, sizes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `doc_id` and `root` for each non-root document in a connected component."""
    sets, members = _deduplicate_sets(docs, sizes, config)
    join = SizeAwareJoin.prepare(sets, config.fraction, config.boundary)
    edges = _to_document_pairs(join.spanning_links(), sets).union(members)
    roots = connected_components(edges, "doc_id", "other_id")
    drop_materialized(sets, members, join.prefixes)
    return roots.withColumnRenamed("node", "doc_id")


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents with duplicate sets.

    Each set is identified by its smallest document id. Pairs have a `doc_id` and a greater
    `other_id`; duplicates have a `doc_id` and their set's id in `same_as`. Pair counts grow
    quadratically within a group of near duplicates, so prefer `near_duplicate_groups` unless the
    individual pairs are needed.
    """
    sets, members = _deduplicate_sets(docs, _compute_set_sizes(docs, config), config)
    pairs = SizeAwareJoin.prepare(sets, config.fraction, config.boundary).links()
    return (
        _to_document_pairs(pairs, sets),
        members.filter("doc_id != same_as").distinct(),
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, and the smallest id in its connected component.

    Null or empty texts have no shingles and never match, nor do rows with a null id. Texts are
    never truncated. Rows that share an id are treated as one document with the combined matches
    of all its texts. Empty input returns no rows.
    """
    sizes = _compute_set_sizes(docs, config)
    return lookup_join(
        sizes, _find_component_roots(docs, sizes, config), "doc_id", "left"
    ).select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep rows whose id is null or the smallest in their group, preserving all columns."""
    duplicate_ids = _find_component_roots(
        docs, _compute_set_sizes(docs, config), config
    ).select("doc_id")
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
