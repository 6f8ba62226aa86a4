"""Exact top-k search by inner product over a bit-sliced index.

Rows are hash-partitioned by id into blocks, each stored as bitmaps of its quantised components.
A search pairs every query block with every index block. A task scores each pair (a *tile*) with
bitmap arithmetic and keeps the top `k` rows per query. Only those rows are shuffled for the final
ranking, so neither side is broadcast and no task holds more than one tile at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import bit_slices
from tillstar.llm.ragged import get_offsets
from tillstar.llm.shipping import prepare_executors
from tillstar.llm.tables import shuffle_partitions, store
from tillstar.operators.ranking import top_n
from tillstar.scratch import drop_materialized

_BLOCK_SCHEMA = (
    "block long, ids array<long>, norm double, shape array<long>, slices binary"
)
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def _quantise(vectors: DataFrame, scale: int) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        components, lambda x: F.abs(x) < math.inf
    )
    return (
        vectors.filter(is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(
            F.min(F.transform(components, lambda x: F.floor(x * scale))).alias("vector")
        )
    )


def _block_of_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding the shorter ones."""
    lengths = np.diff(get_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _largest_norm(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix, axis=1).max())


def _index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    matrix = _to_padded_matrix(rows["vector"].combine_chunks())
    slices = bit_slices.slice_columns(np.ascontiguousarray(matrix.T))
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["id"].to_numpy()],
            "norm": [_largest_norm(matrix)],
            "shape": [slices.shape],
            "slices": [slices.tobytes()],
        }
    )


def _search_tile(tile: pa.StructScalar, k: int, skip_own_id: bool) -> pa.RecordBatch:
    ids = tile["ids"].values.to_numpy()
    columns = np.frombuffer(tile["slices"].as_py(), np.uint64).reshape(
        tile["shape"].as_py()
    )
    query_ids, query_vectors = tile["queries"].values.flatten()
    query_ids = query_ids.to_numpy()
    queries = _to_padded_matrix(query_vectors)

    # The product of the norms bounds the inner product; the margin allows for rounding error.
    score_bound = math.ceil(1.001 * tile["norm"].as_py() * _largest_norm(queries))
    scores = bit_slices.inner_products(columns, queries, score_bound)
    candidates = bit_slices.pack_bitmaps(
        (query_ids[:, None] != ids) | (not skip_own_id)
    )
    query_rows, rows = bit_slices.top_rows(scores, candidates, k)
    top_scores = bit_slices.decode_scores(scores, query_rows, rows)
    return pa.record_batch(
        {"query_id": query_ids[query_rows], "vec_id": ids[rows], "score": top_scores}
    )


@dataclass(frozen=True)
class BitSlicedIndex:
    """Index over the valid rows of a `vec_id` and `embedding` table. `blocks` has a row per block.

    Each component x is quantised to floor(`scale` * x). In both the index and the queries, a row is
    dropped if its id or vector is null or any component is null or non-finite. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. Values
    outside the range of a long are clamped. If either table is empty, the result is empty.
    """

    blocks: DataFrame
    n_blocks: int
    scale: int

    @classmethod
    def build(
        cls, vectors: DataFrame, scale: int = 64, block_rows: int = 8192
    ) -> "BitSlicedIndex":
        prepare_executors(vectors.sparkSession)
        rows = store(_quantise(vectors, scale), "quantised")
        n_blocks = max(1, math.ceil(rows.count() / block_rows))
        blocks = store(
            rows.withColumn("block", _block_of_id(n_blocks))
            .groupBy("block")
            .applyInArrow(_index_block, _BLOCK_SCHEMA),
            "bit-slices",
        )
        drop_materialized(rows)
        return cls(blocks, n_blocks, scale)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        skip_own_id: bool = True,
        block_rows: int = 1024
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` matches.

        Ties are broken by ascending id. `skip_own_id` excludes the row with the query's own id.
        """
        quantised_queries = store(_quantise(queries, self.scale), "queries")
        n_groups = max(1, math.ceil(quantised_queries.count() / block_rows))
        groups = quantised_queries.groupBy(_block_of_id(n_groups).alias("group")).agg(
            F.collect_list(F.struct("id", "vector")).alias("queries")
        )
        # Tiles are small but CPU-heavy, so fix the partition count to stop Spark coalescing them.
        n_partitions = min(
            self.n_blocks * n_groups, shuffle_partitions(queries.sparkSession)
        )
        join_keys = ["block", "group"]
        index_tiles = self.blocks.withColumn(
            "group", _explode_block_ids(n_groups)
        ).repartition(n_partitions, *join_keys)
        query_tiles = groups.withColumn(
            "block", _explode_block_ids(self.n_blocks)
        ).repartition(n_partitions, *join_keys)

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _search_tile(row, k, skip_own_id) for row in batch.to_struct_array()
                )

        hits = index_tiles.join(query_tiles.hint("merge"), join_keys).mapInArrow(
            search_tiles, _HIT_SCHEMA
        )
        top_hits = top_n(hits, k, [F.desc("score"), "vec_id"], ["query_id"])
        return top_hits.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )
