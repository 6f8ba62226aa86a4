"""Test the shuffle optimizations used by key lookups and upserts."""

import pytest

from tests.support import assert_same_rows, rows_of
from tillstar.operators import joins


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_filter_false_positives_do_not_change_join_results(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    df = spark.range(600).selectExpr("id", "nullif(id % 300, 0) AS key")
    lookup_df = spark.range(0, 400, 7).selectExpr(
        "int(nullif(id, 0)) AS key", "id AS label"
    )
    expected = rows_of(joins.lookup_join(df, lookup_df, "key", how))
    assert_same_rows(joins.sparse_lookup_join(df, lookup_df, "key", how), expected)
