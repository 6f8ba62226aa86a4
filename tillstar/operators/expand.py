"""Operators that add rows: gap filling for series, and row replication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPEATS_PER_BLOCK = 100_000


def fill_gaps(
    series: DataFrame,
    step: str,
    zeros: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Add a row for every missing integer `step` between the first and last of a series.

    `series` must have at most one row per partition and step (such as a month or a day), so the
    calendar bounds its length. Added rows are forward-filled, except that the `zeros` columns are
    set to 0. If `through` is given, the series is extended to that step. The input is scanned only
    once, whereas joining it to its own range would compute it twice.
    """
    next_step = F.lead(step).over(Window.partitionBy(*partition_by).orderBy(step))
    fill_end = F.coalesce(next_step - 1, F.col(step) if through is None else through)
    is_original = F.col("_step") == F.col(step)
    zero_filled = {
        name: F.when(is_original, F.col(name)).otherwise(0) for name in zeros
    }
    return (
        series.withColumn("_last", fill_end)
        .withColumn("_step", F.explode(F.sequence(step, "_last")))
        .withColumns({**zero_filled, step: F.col("_step")})
        .drop("_last", "_step")
    )


def repeat_rows(
    df: DataFrame, count_col: str, block: int = REPEATS_PER_BLOCK
) -> DataFrame:
    """Repeat each row `count_col` times, adding a 1-based `repeat` index.

    Repeats are repartitioned in blocks, so a very large count is not exploded by a single task.
    """
    count = F.col(count_col).cast("long")
    block_end = F.least(F.col("_start") + block - 1, count)
    return (
        df.filter(count > 0)
        .withColumn("_start", F.explode(F.sequence(F.lit(1), count, F.lit(block))))
        .repartition(*df.columns, "_start")
        .withColumn("repeat", F.explode(F.sequence("_start", block_end)))
        .drop("_start")
    )
