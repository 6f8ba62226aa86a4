"""Test deduplication by ID without shuffling rows whose ID is unique."""

import pytest

from tests.traffic import measure_shuffle_rows
from tillstar.operators import joins
from tillstar.operators.dedupe import dedupe_rare


@pytest.mark.parametrize("filter_words", [1, joins.FILTER_WORDS])
def test_keeps_first_row_per_id(spark, monkeypatch, filter_words):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    expected = [(None, 0), ("", 1), *((f"id{n}", n) for n in range(2, 200))]
    duplicates = [(key, row_no + 1000) for key, row_no in expected[:50]]
    df = spark.createDataFrame(
        [*duplicates, *expected, *expected[40:60]], "id string, row_no long"
    )
    assert dedupe_rare(df, "id").orderBy("row_no").collect() == expected


def test_rows_with_unique_ids_are_not_shuffled(spark):
    deduped_df = dedupe_rare(
        spark.range(5000).selectExpr("id % 4990 AS key", "id AS row_no"), "key"
    )
    assert sum(measure_shuffle_rows(spark, deduped_df.collect)) < 100
