"""Test filtering out unregistered customers in jobs that run multiple reports."""

from tests.support import assert_same_rows, rows_of
from tests.traffic import measure_shuffle_rows
from tillstar.queries.inputs import open_star
from tillstar.warehouse.slicing import filter_registered_customers
from tillstar.warehouse.storage import write_star


def test_registered_customer_lines_are_not_shuffled(
    spark, sample_shop, nothing_is_small, tmp_path
):
    star = write_star(open_star(spark, sample_shop), str(tmp_path))
    lines_df = filter_registered_customers(star, many_reports=True).lines
    assert sum(measure_shuffle_rows(spark, lines_df.collect)) < star.lines.count() / 10
    assert_same_rows(lines_df, rows_of(filter_registered_customers(star).lines))
