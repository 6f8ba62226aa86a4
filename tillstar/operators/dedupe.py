"""Deduplication by full row or by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import split_by_bloom_filter
from tillstar.schemas import INGESTION_METADATA
from tillstar.scratch import materialize

# A deduplication strategy that keeps the first row per key: `dedupe_by_key` or `dedupe_rare`.
Dedupe = Callable[[DataFrame, str], DataFrame]


def dedupe_exact(rows: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ingestion metadata, treating nulls as equal.

    Adds each group's minimum `row_no` and its row count as `copies`.
    """
    data_cols = [name for name in rows.columns if name not in INGESTION_METADATA.names]
    return rows.groupBy(*data_cols).agg(
        F.min("row_no").alias("row_no"), F.count("*").alias("copies")
    )


def dedupe_by_key(
    rows: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[Column | str] = ("row_no",),
) -> DataFrame:
    """Keep the first row per key, in file order by default.

    Spark applies the one-row-per-key limit both before and after the shuffle, so even a heavily
    duplicated key shuffles at most one row from each input partition.
    """
    window = Window.partitionBy(*([keys] if isinstance(keys, str) else keys)).orderBy(
        *order_by
    )
    return (
        rows.withColumn("_copy", F.row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def dedupe_rare(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate like `dedupe_by_key`, but let rows with unique keys bypass the shuffle.

    Duplicate keys are found eagerly by shuffling only the key column. `rows` is scanned more than
    once, so it should be materialized.
    """
    key_counts = rows.groupBy(key).agg(F.count("*").alias("_copies"))
    duplicate_keys = materialize(
        key_counts.filter("_copies > 1").select(key), "repeated-keys"
    )
    candidates, unique_rows = split_by_bloom_filter(rows, duplicate_keys, key)
    return unique_rows.unionByName(dedupe_by_key(candidates, key))
