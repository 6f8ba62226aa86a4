"""Test how many times a load shuffles the fact table rows."""

import pyarrow.parquet as pq

from tests.traffic import measure_shuffle_rows
from tillstar.queries.inputs import open_star
from tillstar.warehouse.storage import write_star


def test_writing_fact_table_adds_no_shuffle(
    spark, sample_shop, nothing_is_small, tmp_path
):
    star = open_star(spark, sample_shop)
    n_lines = star.lines.count()
    shuffle_row_counts = measure_shuffle_rows(
        spark, lambda: write_star(star, str(tmp_path))
    )
    assert sum(count >= n_lines for count in shuffle_row_counts) == 4
    fact_file = next(tmp_path.glob("*/fact_sales/*/*/*.parquet"))
    assert pq.read_metadata(fact_file).row_group(0).column(0).compression == "ZSTD"
