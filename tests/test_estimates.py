"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_same_rows, expected_rows, query_reference_star
from tillstar.queries import estimates

DELIVERED_BY_SLICE_SQL = "delivered JOIN slices ON slice IN ('All', channel)"


@pytest.fixture(params=["sf0.1", "odd_shop", "empty_shop"])
def shop(request, data_root) -> str:
    """Return a dataset path. Only the largest sample is big enough to make the sketches inexact."""
    is_sample = request.param.startswith("sf")
    return (
        str(data_root / request.param)
        if is_sample
        else request.getfixturevalue(request.param)
    )


def is_near_quantile(
    value, sorted_values: list, quantile: float, tolerance: float
) -> bool:
    """Return whether `value` occurs within the allowed rank error of the quantile."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = quantile * len(sorted_values)
    max_error = tolerance * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank <= target_rank + max_error
        and max_rank >= target_rank - max_error
    )


def test_distinct_buyers_are_within_five_percent(spark, shop):
    exact = query_reference_star(
        shop,
        "SELECT slice, period, count(DISTINCT customer_id), count(*) FROM ("
        f"SELECT *, unnest([order_month, order_month[:4], 'All']) AS period FROM {DELIVERED_BY_SLICE_SQL}"
        ") GROUP BY ALL",
    )
    actual = {
        tuple(row[:2]): row
        for row in estimates.approx_distinct_buyers(spark, shop).collect()
    }
    assert len(actual) == len(exact)
    for slice_name, period, buyers, n_lines in exact:
        assert actual[slice_name, period].n_lines == n_lines
        assert abs(actual[slice_name, period].buyers - buyers) <= max(2, 0.05 * buyers)


def test_order_value_quantiles_are_observed_values_within_rank_error(spark, shop):
    exact = query_reference_star(
        shop,
        "SELECT slice, year(order_date), quarter(order_date), list_sort(list(amount)) FROM ("
        f"SELECT slice, order_id, order_date, sum(sales) AS amount FROM {DELIVERED_BY_SLICE_SQL} GROUP BY ALL"
        ") GROUP BY ALL",
    )
    rows = estimates.approx_order_value_quantiles(spark, shop).collect()
    actual = {tuple(row[:3]): row for row in rows}
    assert len(actual) == len(exact)
    for *key, values in exact:
        row = actual[tuple(key)]
        assert row.orders == len(values) and row.p50 <= row.p90 <= row.p99
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert is_near_quantile(estimate, values, quantile, tolerance=0.002)


def test_best_sellers_include_all_heavy_hitters_and_exclude_infrequent_products(
    spark, shop
):
    exact = query_reference_star(
        shop,
        "SELECT order_month, product_id, count(*), sum(count(*)) OVER (PARTITION BY order_month) "
        "FROM delivered GROUP BY order_month, product_id",
    )
    actual = {
        tuple(row[:2]): row
        for row in estimates.approx_best_sellers(spark, shop).collect()
    }
    for month, product, n_lines, month_lines in exact:
        if row := actual.pop((month, product), None):
            assert row.month_lines == month_lines and n_lines >= 0.008 * month_lines
            assert abs(row.estimated_lines - n_lines) <= 0.002 * month_lines
        else:
            assert n_lines < 0.01 * month_lines
    assert not actual


def test_approx_rfm_score_cutoffs_are_near_quartiles(spark, shop):
    rows = estimates.approx_rfm_scores(spark, shop).collect()
    assert_same_rows([row[:4] for row in rows], expected_rows(shop, "rfm_metrics"))
    assert {tuple(row[4:]) for row in rows} <= set(
        query_reference_star(shop, "SELECT * FROM segment_names")
    )
    bucket_getters = {
        "recency_days": lambda row: 4 - row.r_score,
        "frequency": lambda row: row.f_score - 1,
        "monetary": lambda row: row.m_score - 1,
    }
    for measure, get_bucket in bucket_getters.items() if rows else ():
        values = sorted(row[measure] for row in rows)
        for bucket, quantile in enumerate((0.25, 0.5, 0.75)):
            cutoff = max(row[measure] for row in rows if get_bucket(row) <= bucket)
            assert is_near_quantile(cutoff, values, quantile, tolerance=0.005)
            assert all(
                row[measure] > cutoff for row in rows if get_bucket(row) > bucket
            )
