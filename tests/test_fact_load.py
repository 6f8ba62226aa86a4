"""Test building the fact table for storage with a single shuffle of the order items."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, rows_of
from tests.traffic import measure_shuffle_rows
from tillstar.operators import joins, numbering
from tillstar.plans.load import open_warehouse


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_lookup_join_does_not_shuffle_hot_keys(
    spark, monkeypatch, nothing_is_small, how
):
    monkeypatch.setattr(joins, "POPULAR_ROWS", 10)
    df = spark.range(5000).selectExpr(
        "id", "nullif(if(id < 200, id, id % 5), 0) AS key"
    )
    lookup_df = spark.range(100).selectExpr(
        "nullif(id, 0) AS key", "nullif(id, 1) AS label"
    )
    joined_df = joins.skewed_lookup_join(df, lookup_df, "key", how)
    assert sum(measure_shuffle_rows(spark, joined_df.collect)) < 300
    assert_same_rows(joined_df, rows_of(joins.lookup_join(df, lookup_df, "key", how)))


def test_matching_rows_are_numbered_in_tasks_of_bounded_size(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(numbering, "TASK_ROWS", 10)
    row_numbers = [-(2**63), *(n**7 for n in range(-98, 300)), 2**63 - 1]
    records = [
        ([None, "a", "a", "b", "orphan"][n % 5], x) for n, x in enumerate(row_numbers)
    ]
    labels = {None: 0, "a": 1, "b": None, "unused": 3}
    source_df = spark.createDataFrame(records[::-1], "key string, row_no long")
    dim_df = spark.createDataFrame(labels.items(), "key string, label int")
    filtered_df = source_df.filter("row_no != 1")
    numbered_df = numbering.lookup_and_number(
        filtered_df, dim_df, "key", "row_no", "id", source_df
    )
    matched_rows = [
        (key, x, labels[key]) for key, x in records if key in labels and x != 1
    ]
    assert_same_rows(
        numbered_df, [(number, *row) for number, row in enumerate(matched_rows, 1)]
    )
    assert numbered_df.rdd.getNumPartitions() == 40
