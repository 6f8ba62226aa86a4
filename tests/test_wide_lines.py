"""Test that wide product columns are joined after the last shuffle of the order lines."""

import re

from tests.support import executed_plan
from tillstar.queries.building import join_dimensions


def test_product_dimension_is_joined_last(spark, sample_shop, nothing_is_small):
    plan = executed_plan(join_dimensions(spark, sample_shop))
    assert re.search(r"Join\S* \[coalesce\((\w+)", plan)[1] == "product_id"
