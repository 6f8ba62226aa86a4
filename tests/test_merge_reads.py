"""Test how many times a merge scans the order items and fact table. All records are synthetic."""

import pytest

from tests import shops
from tests.support import assert_same_rows, rows_of
from tests.traffic import measure_input_rows
from tillstar.operators import joins
from tillstar.plans.load import open_warehouse
from tillstar.scratch import materialize

NUM_LINES = 3000


def land_duplicated_records(
    landing_dir, first_row_no: int, costs: dict, orders: dict, items: list
) -> str:
    """Append two copies of each record to the landing directory."""
    exports = {
        "products": [
            (x, "Mug", None, None, None, 9.0, cost, None) for x, cost in costs.items()
        ],
        "orders": [
            (x, "C1", day, None, None, "Delivered", 0.0) for x, day in orders.items()
        ],
        "order_items": [(*item, -2, None, 9.0) for item in items],
    }
    tables = {
        f"{x}_raw": shops.make_raw_rows(x, rows, first_row_no) * 2
        for x, rows in exports.items()
    }
    return shops.append_landing_files(
        landing_dir, {name: rows for name, rows in tables.items() if rows}
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_lookup_join_scans_input_once(spark, nothing_is_small, how):
    df = materialize(
        spark.range(NUM_LINES).selectExpr("id", "nullif(id % 300, 0) AS key"), "rows"
    )
    lookup_df = spark.range(0, 400, 7).selectExpr("nullif(id, 0) AS key", "id AS label")
    joined_df = joins.sparse_lookup_join(df, lookup_df, "key", how)
    assert sum(measure_input_rows(spark, joined_df.collect)) // NUM_LINES == 1
    assert_same_rows(joined_df, rows_of(joins.lookup_join(df, lookup_df, "key", how)))
