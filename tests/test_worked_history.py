"""Test four years of history against hand-calculated results, independent of any reference SQL.

Delivered orders in the dataset, with their sales and profit:

    O6  C1  2022-11-05  Website      1 x P3  Electronics   100     9.50
    O1  C1  2024-01-31  Website      1 x P1  Kitchen       900   300
                                     2 x P3  Electronics   400   219
    O2  C1  2024-03-01  Mobile App   2 x P2  Kitchen      1000   500
    O3  C2  2024-03-02  Website      1 x P3  Electronics   150    59.50
    O7  C3  2025-10-04  Website      1 x P2  Kitchen       490   240

March 2024 has two more Kitchen lines: one returned (O4, 1000) and one cancelled (O5, 500).
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import shops
from tests.support import assert_same_rows, rows_of
from tillstar.queries.catalog import QUERIES
from tillstar.queries.inputs import open_star
from tillstar.reports.catalog import run_report
from tillstar.warehouse.slicing import slice_star


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    tables = shops.make_worked_example_tables()
    orders = [
        ("O6", "C1", "2022-11-05", "Website", "Card", "Delivered", 0.0),
        ("O7", "C3", "2025-10-04", "Website", "Card", "Delivered", 0.0),
    ]
    items = [("I9", "O6", "P3", 1, 50.0, 200.0), ("I10", "O7", "P2", 1, 2.0, 500.0)]
    updates = [
        ("O2", "C1", "2024-02-10", "Website", "Card", "Delivered", 0.0),
        ("O6", "C1", "2022-11-05", "Website", "Card", "Returned", 0.0),
    ]
    tables["orders_raw"] += shops.make_raw_rows("orders", orders, 20)
    tables["order_items_raw"] += shops.make_raw_rows("order_items", items, 20)
    tables["order_updates"] = shops.make_raw_rows(
        "orders", updates, changed_at=datetime(2026, 1, 1)
    )
    for row_no, (day, cost) in enumerate([(2, 250.0), (4, 1.0), (4, 300.0)], start=20):
        product = (
            "P2",
            "Acme Kettle",
            "Kitchen",
            "Cookware",
            "Acme",
            500.0,
            cost,
            "2023-01-01",
        )
        loaded_at = datetime(2025, 10, day, 23)
        tables["products_raw"] += shops.make_raw_rows(
            "products", [product], row_no, loaded_at=loaded_at
        )
    return shops.write_raw_tables(tmp_path_factory.mktemp("history"), tables)


# Query name -> (SQL predicate selecting the rows to check, expected rows).
EXPECTED_RESULTS = {
    "yoy_revenue_growth": (
        "true",
        [
            ("2022", 100, None, None),
            ("2024", 2450, 100, 2350.0),
            ("2025", 490, 2450, -80.0),
        ],
    ),
    "quarterly_aov": ("true", [(2022, 4, 100.0), (2024, 1, 816.67), (2025, 4, 490.0)]),
    "category_profitability": (
        "true",
        [("Kitchen", 2390, 1040, 43.51), ("Electronics", 650, 288, 44.31)],
    ),
    "return_rate_by_category": (
        "true",
        [("Kitchen", 5, 1, 20.0), ("Electronics", 3, 0, 0.0)],
    ),
    "slicer_cube": (
        "all_regions AND (year = 2024 OR all_years)",
        [
            (2024, None, "Website", False, True, False, 1450, Decimal("578.50"), 2, 2),
            (2024, None, "Mobile App", False, True, False, 1000, 500, 1, 1),
            (2024, None, None, False, True, True, 2450, Decimal("1078.50"), 3, 2),
            (None, None, "Website", True, True, False, 2040, 828, 4, 3),
            (None, None, "Mobile App", True, True, False, 1000, 500, 1, 1),
            (None, None, None, True, True, True, 3040, 1328, 5, 3),
        ],
    ),
    # RFM scores a year ago: C1 (1, 4, 4), C2 (4, 1, 1).
    # Current scores: C1 (1, 4, 4), C2 (3, 1, 1), C3 (4, 2, 2).
    "rfm_segment_migration": (
        "true",
        [
            ("Loyal Customers", "Loyal Customers", 1, 0),
            ("New / Promising", "New / Promising", 1, 0),
            ("No Purchases Yet", "New / Promising", 1, 490),
        ],
    ),
    "restated_monthly_revenue": (
        "true",
        [
            ("2022-11", 1, 0, 100, 0, -100),
            ("2024-01", 1, 1, 1300, 1300, 0),
            ("2024-02", 0, 1, 0, 1000, 1000),
            ("2024-03", 2, 1, 1150, 150, -1000),
            ("2025-10", 1, 1, 490, 490, 0),
        ],
    ),
    "cohort_lifetime_value": (
        "cohort_month = '2022-11' AND month_index IN (0, 1, 14, 16, 35, 36)",
        [
            ("2022-11", 0, 1, 100, 100, Decimal("9.50"), 100.0),
            ("2022-11", 1, 1, 0, 100, Decimal("9.50"), 100.0),
            ("2022-11", 14, 1, 1300, 1400, Decimal("528.50"), 1400.0),
            ("2022-11", 16, 1, 1000, 2400, Decimal("1028.50"), 2400.0),
            ("2022-11", 35, 1, 0, 2400, Decimal("1028.50"), 2400.0),
        ],
    ),
    "signup_cohort_retention": (
        "true",
        [
            *(("2024-01", index, 1, 1, 100.0) for index in (0, 14, 16)),
            ("2024-02", 0, 1, 1, 100.0),
            ("2026-06", 0, 1, 1, 100.0),
        ],
    ),
    # 2024 has 104 weekend days, 17 of them among the 61 days of October and November.
    "calendar_seasonality": (
        "year = 2024",
        [
            (2024, False, False, 218, 2, 2300, 10.55),
            (2024, False, True, 87, 1, 150, 1.72),
            (2024, True, False, 44, 0, 0, 0.0),
            (2024, True, True, 17, 0, 0, 0.0),
        ],
    ),
    "geographic_sales": (
        "level IN ('shop', 'city') OR region = 'West'",
        [
            (None, None, None, "shop", 3, 5, 3040),
            ("West", None, None, "region", 1, 3, 2400),
            ("West", "Maharashtra", None, "state", 1, 3, 2400),
            ("West", "Maharashtra", "Pune", "city", 1, 3, 2400),
            ("South", "Kerala", "Kochi", "city", 1, 1, 490),
            ("Unknown", "Unknown", "Unknown", "city", 1, 1, 150),
        ],
    ),
    "category_revenue_race": (
        "month IN ('2023-12', '2024-01', '2025-10')",
        [
            ("2023-12", 1, "Electronics", 0, 100),
            ("2024-01", 1, "Kitchen", 900, 900),
            ("2024-01", 2, "Electronics", 400, 500),
            ("2025-10", 1, "Kitchen", 490, 2390),
            ("2025-10", 2, "Electronics", 0, 650),
        ],
    ),
    "profile_exports": (
        "column_name IN ('first_name', 'email', 'discount_pct')",
        [
            ("customers", "first_name", 5, 0, 0, 2, 7, "  asha ", "Mira"),
            ("customers", "email", 5, 0, 1, 0, 16, "", "mira@example.com"),
            ("order_items", "discount_pct", 11, 3, 0, 0, None, "0.00", "50.00"),
        ],
    ),
    "product_price_history": (
        "product_id = 'P2'",
        [
            ("P2", date(2025, 10, 1), date(2025, 10, 4), 500, 250, 2, 1000, 500, 500),
            ("P2", date(2025, 10, 4), None, 500, 300, 1, 490, 240, 190),
        ],
    ),
    "rfm_over_time_monthly": (
        "period_end IN ('2022-10-31', '2023-02-28', '2024-03-31')",
        [
            ("C1", date(2023, 2, 28), 115, 1, 100),
            ("C1", date(2024, 3, 31), 30, 3, 2400),
            ("C2", date(2024, 3, 31), 29, 1, 150),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, shop, name):
    predicate, expected = EXPECTED_RESULTS[name]
    assert_same_rows(QUERIES[name](spark, shop).filter(predicate), expected)


@pytest.mark.parametrize(
    "name, wanted",
    [
        ("new_vs_returning", [("2024-03", 1, 1)]),
        ("revenue_ytd", [("2024-03", 1150, 2450)]),
        ("revenue_period_shift", [("2024-03", 1150, 0, 1150, None)]),
        ("monthly_revenue_vs_last_year", [("2024-03", 1150, 0, None)]),
        ("cohort_activity", [("2022-11", 16, 1), ("2024-03", 0, 1)]),
        ("yoy_revenue_growth", [("2024", 2450, 100, 2350.0)]),
        ("rolling_active_buyers", [(date(2024, 3, 2), 1, 2, 2)]),
    ],
)
def test_date_filter_preserves_history_required_by_report(spark, shop, name, wanted):
    date_range = (date(2024, 3, 2), date(2024, 3, 2))
    assert_same_rows(run_report(name, open_star(spark, shop), date_range), wanted)
