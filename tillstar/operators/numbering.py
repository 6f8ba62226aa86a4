"""Consecutive row numbers ordered by a unique position, such as a record's position in its export.

`ranking` supports any ordering, but has to sample and materialize its input. Ordering by position
needs neither. Dropping the low bits buckets positions into *blocks* of bounded size, regardless of
gaps. A row's number is its rank within its block plus the row count of all preceding blocks. These
offsets are prefix sums, computed in the same way over *sections* of blocks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join

# A block holds at most 16,384 rows, and a section at most 262,144 blocks.
BLOCK_BITS = 14
SECTION_BITS = 18

# Target rows sorted per task when the row count is known. Larger blocks are used in that case, so
# each task holds few position ranges and a partitioned write produces few files.
TASK_ROWS = 400_000
LARGE_BLOCK_BITS = 16


def _rows_before(block_sizes: DataFrame) -> DataFrame:
    """Compute each block's row offset, `before`, as the total `size` of all preceding blocks."""
    blocks = block_sizes.withColumn(
        "section", F.shiftright("block", SECTION_BITS)
    ).repartition("section")
    # This window is unpartitioned, but has only one row per four billion positions.
    sections = (
        blocks.groupBy("section")
        .agg(F.sum("size").alias("size"))
        .selectExpr("section", "sum(size) OVER (ORDER BY section) - size AS start")
    )
    return blocks.join(sections, "section").selectExpr(
        "block",
        "start + sum(size) OVER (PARTITION BY section ORDER BY block) - size AS before",
    )


def _block_id(position: str, bits: int) -> Column:
    return F.expr(f"shiftright(coalesce(bigint({position}), 0), {bits}) AS block")


def _repartition_by_block(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by block into enough partitions to sort about `n_rows` rows in memory."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    parallelism = min(cores, (n_rows >> BLOCK_BITS) + 1)
    # A single partition is not treated as hash-partitioned by block, so a join would reshuffle it.
    return df.repartition(max(2, parallelism, math.ceil(n_rows / TASK_ROWS)), "block")


def _assign_row_numbers(
    blocks: DataFrame, block_sizes: DataFrame, position: str, name: str
) -> DataFrame:
    """Add the row number column `name` to `packed` rows already partitioned by `block`."""
    rank_in_block = F.expr(
        f"row_number() OVER (PARTITION BY block ORDER BY packed.{position})"
    )
    return (
        blocks.withColumn("place", rank_in_block)
        .join(_rows_before(block_sizes).hint("merge"), "block")
        .withColumn(name, F.expr("before + place"))
    )


def number_by_position(df: DataFrame, position: str, name: str) -> DataFrame:
    """Prepend a surrogate key column `name`, numbered 1 to n in `position` order.

    `position` must be a unique, non-null integer column.
    """
    # Pack each row into one nullable struct so the count cannot prune its columns. Counting and
    # numbering then reuse the same shuffle, and `df` is computed only once.
    packed = F.expr(f"if({position} IS NOT NULL, struct(*), NULL) AS packed")
    blocks = df.select(_block_id(position, BLOCK_BITS), packed).repartition("block")
    block_sizes = blocks.groupBy("block").agg(F.count("packed").alias("size"))
    return _assign_row_numbers(blocks, block_sizes, position, name).select(
        name, "packed.*"
    )


def lookup_and_number(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    position: str,
    name: str,
    source: DataFrame,
) -> DataFrame:
    """Combine an inner `lookup_join` with `number_by_position`, shuffling `df` only once.

    Each `dimension` row is replicated to the blocks that reference it and joined there, which also
    spreads out hot keys. `source` is the materialized table that `df` was selected from: it must
    contain the `key` and `position` of every row in `df`, and may contain other rows.
    """
    block = _block_id(position, LARGE_BLOCK_BITS)

    def pack_non_key_columns(table: DataFrame) -> Column:
        return F.struct(*(column for column in table.columns if column != key))

    replicated_dim = lookup_join(source.select(block, key).distinct(), dimension, key)
    combined = df.select(
        block, key, pack_non_key_columns(df).alias("packed")
    ).unionByName(
        replicated_dim.select(
            "block", key, pack_non_key_columns(dimension).alias("found")
        ),
        allowMissingColumns=True,
    )
    blocks = _repartition_by_block(combined, source.count())
    block_sizes = (
        blocks.groupBy("block", key)
        .agg((F.count("packed") * F.count("found")).alias("size"))
        .groupBy("block")
        .agg(F.sum("size").alias("size"))
    )
    dim_row = F.first("found", ignorenulls=True).over(Window.partitionBy("block", key))
    joined = blocks.withColumn("found", dim_row).filter(
        "packed IS NOT NULL AND found IS NOT NULL"
    )
    return _assign_row_numbers(joined, block_sizes, position, name).select(
        name, key, "packed.*", "found.*"
    )
