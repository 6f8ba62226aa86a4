"""Test distributed ranks, running totals and quartile scores against single-node equivalents."""

import random
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows_of
from tillstar.operators.expand import fill_gaps, repeat_rows
from tillstar.operators.numbering import number_by_position
from tillstar.operators.ranking import assign_surrogate_key, ordinal_rank, running_total
from tillstar.reports.rfm import ntile_bucket, rank_quartile

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def scores(spark):
    """Return skewed data with one dominant group, a null group and low-cardinality values."""
    rng = random.Random(3)
    rows = [
        (
            key,
            rng.choice(["hot"] * 6 + ["a", "b", None]),
            rng.choice([-4, 0, 0, 1, 9, None]),
        )
        for key in range(900)
    ]
    return spark.createDataFrame(rows, "key int, team string, points int")


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_ordinal_rank_matches_row_number(scores, groups):
    order_by = [F.desc_nulls_first("points"), "key"]
    window = Window.partitionBy(*groups)
    expected_df = scores.select(
        "*", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert_same_rows(ordinal_rank(scores, order_by, groups), rows_of(expected_df))


def test_running_total_matches_cumulative_sum(scores):
    points = [row.points or 0 for row in scores.orderBy("key").collect()]
    actual_df = running_total(scores, ["key"], "points").select(
        "rank", "running_total", "grand_total"
    )
    expected = [
        (rank, total, sum(points)) for rank, total in enumerate(accumulate(points), 1)
    ]
    assert_same_rows(actual_df, expected)


def test_surrogate_keys_are_consecutive_for_sparse_sort_keys(spark):
    positions = [-(2**63), *(n**5 for n in range(300)), 2**63 - 1]
    df = spark.createDataFrame([(n,) for n in reversed(positions)], "row_no long")
    assert_same_rows(
        assign_surrogate_key(df, ["row_no"], "id"), enumerate(positions, 1)
    )


@pytest.mark.parametrize(
    "positions",
    [
        [],
        [-(2**63), *(n**7 for n in range(-40, 300)), 2**63 - 1],
        range(2**32 - 40_000, 2**32 + 9, 3),
    ],
)
def test_number_by_position_is_consecutive_across_blocks_and_sections(spark, positions):
    df = spark.createDataFrame(
        [(n, None) for n in reversed(positions)], "row_no long, x int"
    )
    expected = [
        (number, position, None) for number, position in enumerate(positions, 1)
    ]
    assert_same_rows(number_by_position(df, "row_no", "id"), expected)


@pytest.fixture(scope="module")
def ranks(spark):
    sizes_df = spark.range(1, 60).withColumnRenamed("id", "size")
    return sizes_df.withColumn("rank", F.explode(F.sequence(F.lit(1), "size")))


def test_ntile_bucket_matches_spark_ntile(ranks):
    ntile = F.ntile(4).over(Window.partitionBy("size").orderBy("rank"))
    bucket_pairs = ranks.select(
        ntile_bucket(F.col("rank"), F.col("size")), ntile
    ).collect()
    assert all(actual == expected for actual, expected in bucket_pairs)


def test_rank_quartile_matches_pandas_qcut(ranks):
    actual_df = ranks.select("*", rank_quartile(F.col("rank"), F.col("size")))
    expected = [
        (size, rank, int(quartile) + 1)
        for size in range(2, 60)
        for rank, quartile in enumerate(pd.qcut(range(size), 4, labels=False), 1)
    ]
    assert_same_rows(actual_df, [(1, 1, 1), *expected])


def test_fill_gaps_zero_fills_measures_and_forward_fills_other_columns(spark):
    series_df = spark.createDataFrame(
        [("a", 1, 5, "x"), ("a", 3, 7, "y"), ("b", 4, 2, "z")],
        "who string, t int, n int, tag string",
    )
    assert_same_rows(
        fill_gaps(series_df, "t", ["n"], ["who"], through=F.lit(4)),
        [
            ("a", 1, 5, "x"),
            ("a", 2, 0, "x"),
            ("a", 3, 7, "y"),
            ("a", 4, 0, "y"),
            ("b", 4, 2, "z"),
        ],
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    df = spark.createDataFrame(
        [("a", 1000), ("b", 1), ("c", 0), ("d", None)], "k string, n int"
    )
    actual = (
        repeat_rows(df, "n", block=30)
        .select("k", "repeat", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in actual) == [
        *(("a", n) for n in range(1, 1001)),
        ("b", 1),
    ]
    assert len({row[2] for row in actual if row.k == "a"}) > 3
