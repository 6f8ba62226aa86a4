"""Exact deduplication by merging sorted runs of digests up a binomial tree.

Documents are hash-partitioned by id across the leaves, and each leaf sorts its digests into runs.
In every round, each node sends its runs to its parent (`node div fan_in`), which merges `fan_in`
runs and keeps one entry per distinct text, with its minimum id and row count.
Digests are sharded, with one tree per shard, so run size stays bounded as the corpus grows, even at
the root. A text has at most one entry per run, regardless of how many duplicates it has.

To guard against hash collisions, entries are merged only if the digest, the text length and an
independent checksum all match. Only these fingerprints are shuffled, never the text.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import shuffle_partitions, store
from tillstar.llm.text import collapse_white_space
from tillstar.operators.dedupe import dedupe_by_key
from tillstar.operators.joins import lookup_join

# Each entry tracks the leaves that contain its text in a 64-bit mask.
MAX_LEAVES = 64


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _fingerprint(normalised: Column, digest: Callable[[Column], Column]) -> Column:
    return F.struct(
        digest(normalised).alias("digest"),
        F.octet_length(normalised).alias("length"),
        F.xxhash64(normalised).alias("checksum"),
    ).alias("fingerprint")


def _build_leaf_runs(fingerprints: DataFrame, num_shards: int) -> DataFrame:
    entries = fingerprints.groupBy("fingerprint", "leaf").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("copies")
    )
    entry = F.expr(
        "struct(fingerprint, keep_id, copies, shiftleft(1L, leaf) AS leaves)"
    )
    shard = F.pmod(F.xxhash64("fingerprint.digest"), F.lit(num_shards))
    return entries.groupBy(shard.alias("shard"), F.col("leaf").alias("node")).agg(
        F.sort_array(F.collect_list(entry)).alias("run")
    )


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge the runs of each group of `fan_in` sibling nodes into one run for their parent."""
    merged = F.col("merged")

    def combine(acc: Column, entry: Column) -> Column:
        combined = F.struct(
            acc.fingerprint.alias("fingerprint"),
            F.least(acc.keep_id, entry.keep_id).alias("keep_id"),
            (acc.copies + entry.copies).alias("copies"),
            acc.leaves.bitwiseOR(entry.leaves).alias("leaves"),
        )
        return F.when(acc.fingerprint == entry.fingerprint, combined).otherwise(acc)

    def dedupe_entry(entry: Column, idx: Column) -> Column:
        # Fingerprints are unique within a run, so duplicates span at most `fan_in` entries.
        is_first = ~entry.fingerprint.eqNullSafe(F.get(merged, idx - 1).fingerprint)
        return F.when(
            is_first, F.aggregate(F.slice(merged, idx + 2, fan_in - 1), entry, combine)
        )

    # Spark sorts arrays with a natural merge sort, which detects and merges the presorted runs.
    return (
        runs.groupBy("shard", F.expr(f"int(node div {fan_in})").alias("node"))
        .agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("merged"))
        .select(
            "shard",
            "node",
            F.array_compact(F.transform(merged, dedupe_entry)).alias("run"),
        )
    )


def _route_duplicates_to_leaves(root_runs: DataFrame, num_leaves: int) -> DataFrame:
    """Explode each duplicate entry into one row per leaf that contains it, to reduce join skew."""
    leaf_ids = F.expr(
        f"filter(sequence(0, {num_leaves - 1}), leaf -> getbit(leaves, leaf) = 1)"
    )
    return (
        root_runs.select(F.inline_outer("run"))
        .filter("copies > 1")
        .select(
            "fingerprint", F.explode_outer(leaf_ids).alias("leaf"), "keep_id", "copies"
        )
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    fan_in: int = 4,
    rounds: int = 3,
    run_length: int = 20_000,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group documents whose text is identical after collapsing whitespace to single spaces.

    Returns one row per input row: `doc_id`, the group's minimum id as `keep_id`, its row count as
    `group_size`, whether this id is `kept`, and the `digest` of the normalised text.
    The tree has `fan_in ** rounds` leaves, and each root run has about `run_length` entries.

    Null text is treated as an empty string, and text is never truncated before hashing. Null ids
    sort last. Rows with the same id and text are all counted and get the same result. Empty input
    returns no rows. Uses only built-in Spark functions.
    """
    num_leaves = fan_in**rounds
    if fan_in < 2 or not 1 <= num_leaves <= MAX_LEAVES:
        raise ValueError(
            f"the tree needs a fan-in of 2 or more and at most {MAX_LEAVES} leaves"
        )
    fingerprints = store(
        docs.select("doc_id", collapse_white_space("text").alias("normalised")).select(
            "doc_id",
            _fingerprint(F.col("normalised"), digest),
            F.pmod(F.hash("doc_id"), F.lit(num_leaves)).alias("leaf"),
        ),
        "fingerprints",
    )
    num_shards = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(fingerprints.count() / run_length),
    )
    runs = _build_leaf_runs(fingerprints, num_shards)
    for _ in range(rounds):
        runs = _merge_round(runs, fan_in)

    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup_join(
        fingerprints,
        _route_duplicates_to_leaves(runs, num_leaves),
        ["fingerprint", "leaf"],
        "left",
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("fingerprint.digest").alias("digest"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by normalised text, keeping the row with the minimum id and all its columns.

    Ties on both text and id are broken deterministically by a hash of the whole row.
    """
    # A struct key makes the join null-safe on id. The join and the tie-break share one shuffle.
    keep_keys = (
        find_exact_duplicates(docs)
        .filter("kept")
        .selectExpr("struct(doc_id, digest) AS key")
    )
    join_key = F.struct("doc_id", sha256(collapse_white_space("text")).alias("digest"))
    candidates = docs.select(F.struct("*").alias("doc"), join_key.alias("key")).join(
        keep_keys, "key", "left_semi"
    )
    tie_breaker = F.xxhash64(F.col("doc").cast("string"))
    return dedupe_by_key(candidates, "key", [tie_breaker]).select("doc.*")
