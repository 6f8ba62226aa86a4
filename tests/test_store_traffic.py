"""Test how many rows are shuffled by ID when writing the star schema for an export or report."""

from unittest.mock import Mock
from tillstar.operators import dedupe
from tillstar.queries.inputs import open_star, prepare_warehouse


def test_prepare_warehouse_shuffles_few_items_for_deduplication(
    spark, sample_shop, monkeypatch
):
    spy = Mock(wraps=dedupe.dedupe_by_key)
    monkeypatch.setattr(dedupe, "dedupe_by_key", spy)
    prepare_warehouse(spark, sample_shop, None)
    (items_df,) = (
        call.args[0] for call in spy.call_args_list if call.args[1] == "order_item_id"
    )
    assert (
        items_df.count()
        < open_star(spark, sample_shop).exports.order_items.count() / 10
    )
