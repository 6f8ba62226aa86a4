"""Exact ranks and running totals without moving a whole table or group into a single task.

An unpartitioned or heavily skewed window sorts on a single core. These operators instead
range-partition the rows into sorted *runs*, one per Spark partition, and derive each run's offset
from per-run aggregates. The sorted rows are materialized first because range boundaries are
sampled, so evaluating the same sort twice could partition the rows differently.

`order_by` should end in a unique column; rows that tie on every sort key are ranked arbitrarily.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.scratch import materialize

Ordering = Sequence[Column | str]


def _sorted_runs(
    rows: DataFrame,
    order_by: Ordering,
    partition_by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Range-partition rows into sorted runs and add `_rank`.

    For each key x in `sums`, `x_before` is its sum over the group's preceding runs and `x_total`
    is its sum over the whole group. The row count is always included under the key `_rows`.
    """
    sorted_df = rows.orderBy(*partition_by, *order_by).withColumns(
        {"_run": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    runs = materialize(sorted_df, "sorted")

    sums = {"_rows": F.lit(1), **sums}
    keys = [*partition_by, "_run"]
    window = Window.partitionBy(*partition_by)
    summary = (
        runs.groupBy(*keys)
        .agg(
            F.min("_place").alias("_first"),
            *(F.sum(x).alias(name) for name, x in sums.items()),
        )
        .select(
            *keys,
            "_first",
            *(
                (F.sum(x).over(window.orderBy("_run")) - F.col(x)).alias(f"{x}_before")
                for x in sums
            ),
            *(F.sum(x).over(window).alias(f"{x}_total") for x in sums),
        )
    )
    # Without grouping, the summary has one row per Spark partition, so it is safe to broadcast.
    return lookup_join(
        runs, summary if partition_by else F.broadcast(summary), keys
    ).withColumn("_rank", F.col("_rows_before") + F.col("_place") - F.col("_first") + 1)


def ordinal_rank(
    rows: DataFrame, order_by: Ordering, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add `group_size` and a 1-based `rank` within each group, with no gaps or ties."""
    return _sorted_runs(rows, order_by, partition_by, {}).select(
        *rows.columns,
        F.col("_rank").alias("rank"),
        F.col("_rows_total").alias("group_size"),
    )


def running_total(rows: DataFrame, order_by: Ordering, amount_col: str) -> DataFrame:
    """Add `rank`, plus the inclusive `running_total` and the `grand_total` of `amount_col`."""
    value = F.zeroifnull(amount_col)
    running_window = (
        Window.partitionBy("_run")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _sorted_runs(rows, order_by, (), {"_amount": value}).select(
        *rows.columns,
        F.col("_rank").alias("rank"),
        (F.col("_amount_before") + F.sum(value).over(running_window)).alias(
            "running_total"
        ),
        F.col("_amount_total").alias("grand_total"),
    )


def assign_surrogate_key(
    rows: DataFrame, order_by: Ordering, key_col: str
) -> DataFrame:
    """Prepend a gap-free surrogate key column, numbered 1 to n in the given order."""
    return _sorted_runs(rows, order_by, (), {}).select(
        F.col("_rank").alias(key_col), *rows.columns
    )


def with_position(
    rows: DataFrame, order_by: Ordering, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a row number, `position`, to a final report. For large tables, use `ordinal_rank`."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return rows.withColumn("position", F.row_number().over(window))


def top_n(
    rows: DataFrame, n: int, order_by: Ordering, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows of each group, with their `position`.

    Both branches let Spark limit each input partition to `n` rows per group before the shuffle.
    """
    if partition_by:
        return with_position(rows, order_by, partition_by).filter(
            F.col("position") <= n
        )
    return with_position(rows.orderBy(*order_by).limit(n), order_by)
