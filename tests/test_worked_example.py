"""Test the smallest dataset against hand-calculated results, independent of any reference SQL."""

from datetime import date
from decimal import Decimal

import pytest

from tests import shops
from tests.support import assert_same_rows, rows_of
from tillstar.queries.catalog import QUERIES
from tillstar.reports import rfm
from tillstar.sources.exports import read_exports
from tillstar.warehouse.star import ExportStar

EXPECTED_ORDERED_ROWS = {
    "monthly_revenue": [
        ("2024-01", 1, 1300, 519, 39.92),
        ("2024-03", 2, 1150, Decimal("559.50"), 48.65),
    ],
    "monthly_revenue_filled": [
        (date(2024, 1, 1), 1300),
        (date(2024, 2, 1), 0),
        (date(2024, 3, 1), 1150),
    ],
    "top_products": [
        (1, "P2", "Acme Kettle", "Kitchen", "Acme", 2, 1000),
        (2, "P1", "Acme Kettle", "Kitchen", "Acme", 1, 900),
        (3, "P3", "Orbit Cable", "Electronics", "Orbit", 3, 550),
    ],
    "top_product_names": [(2, "Orbit Cable", 550), (1, "Acme Kettle", 1900)],
    "channel_performance": [
        ("Website", 2, 1450, 725.0),
        ("Mobile App", 1, 1000, 1000.0),
    ],
    "regional_sales": [("West", 1, 2300), ("Unknown", 1, 150)],
    "cohort_activity": [("2024-01", 0, 1), ("2024-01", 2, 1), ("2024-03", 0, 1)],
    "kpi_summary": [(2450, Decimal("1078.50"), 44.02, 3, 2, 816.67, 50.0, 16.67)],
    "eda_summary": [(2450, 1079, 44.0, 3, 817.0, 3, 50.0, 16.7)],
    "rfm_segments_ntile": [
        ("C1", 851, 2, 2300, 1, 2, 2, "Needs Attention"),
        ("C2", 850, 1, 150, 2, 1, 1, "Needs Attention"),
    ],
}

EXPECTED_UNORDERED_ROWS = {
    "rfm_segments_quantile": [
        ("C1", 851, 2, 2300, 1, 4, 4, "Loyal Customers"),
        ("C2", 850, 1, 150, 4, 1, 1, "New / Promising"),
    ],
    "cohort_retention_matrix": [
        ("2024-01", 0, 1, 100.0),
        ("2024-01", 2, 1, 100.0),
        ("2024-03", 0, 1, 100.0),
        ("2024-03", 2, 1, 0.0),
    ],
    "channel_kpis": [
        ("All", 2450, Decimal("1078.50"), 44.02, 3, 2, 816.67, 50.0, 16.67),
        ("Website", 1450, Decimal("578.50"), 39.9, 2, 2, 725.0, 0.0, 0.0),
        ("Mobile App", 1000, 500, 50.0, 1, 1, 1000.0, 0.0, 0.0),
        ("Marketplace", 0, 0, 0.0, 0, 0, 0.0, 0.0, 100.0),
        ("Social Commerce", 0, 0, 0.0, 0, 0, 0.0, 0.0, 0.0),
    ],
    "cleaning_audit": [
        ("customers", "exact_duplicates", 1),
        ("customers", "missing_email", 1),
        ("customers", "missing_city", 1),
        ("products", "duplicates", 0),
        ("orders", "duplicates", 0),
        ("orders", "off_list_channel", 2),
        ("orders", "invalid_date", 0),
        ("order_items", "duplicates", 1),
        ("order_items", "negative_quantity", 2),
        ("order_items", "missing_discount", 2),
        ("order_items", "orphans", 2),
        ("fact_sales", "final_rows", 6),
    ],
    "duplicate_key_conflicts": [("customers_raw", "C3", 2, 2, 4, "last_name")],
    "derive_full_name": [("C1", "Asha Rao"), ("C2", "Dev O'Neil"), ("C3", "Mira Sen")],
}


@pytest.mark.parametrize("name", EXPECTED_ORDERED_ROWS)
def test_report_returns_expected_rows_in_order(spark, worked_shop, name):
    assert rows_of(QUERIES[name](spark, worked_shop)) == EXPECTED_ORDERED_ROWS[name]


@pytest.mark.parametrize("name", EXPECTED_UNORDERED_ROWS)
def test_report_returns_expected_rows(spark, worked_shop, name):
    assert_same_rows(QUERIES[name](spark, worked_shop), EXPECTED_UNORDERED_ROWS[name])


def test_monthly_rfm_snapshots_end_on_as_of_date(spark, worked_shop):
    star = ExportStar(read_exports(spark, worked_shop), as_of=date(2024, 3, 10))
    expected = [
        ("C1", date(2024, 1, 31), 0, 1, 1300),
        ("C1", date(2024, 2, 29), 29, 1, 1300),
        ("C1", date(2024, 3, 10), 9, 2, 2300),
        ("C2", date(2024, 3, 10), 8, 1, 150),
    ]
    assert_same_rows(rfm.rfm_over_time(star, grain="month"), expected)


def test_half_cents_round_away_from_zero(spark, tmp_path):
    tables = shops.make_worked_example_tables()
    tables["order_items_raw"] = shops.make_raw_rows(
        "order_items",
        [("I1", "O1", "P1", 1, 50.0, 2.01), ("I2", "O1", "P1", 1, 150.0, 2.01)],
    )
    amounts_df = QUERIES["line_amounts"](
        spark, shops.write_raw_tables(tmp_path, tables)
    )
    assert_same_rows(
        amounts_df.select("sales_amount"), [(Decimal("1.01"),), (Decimal("-1.01"),)]
    )
