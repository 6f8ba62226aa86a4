"""Test that models beat simple baselines on holdout data, avoid leakage and handle sparse data."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests import shops
from tests.support import assert_same_rows, expected_rows, rows_of, query_reference_star
from tillstar.models.recommendations import PRIOR_PRODUCTS
from tillstar.queries import models

MEASURES = ["recency_days", "frequency", "monetary"]
PURCHASED_PRODUCTS_SQL = (
    "SELECT DISTINCT customer_id, product_id, sub_category "
    "FROM delivered JOIN dim_products USING (product_id) WHERE order_date < '2026-01-01'"
)


@pytest.fixture(scope="module")
def large_shop(data_root) -> str:
    return str(data_root / "sf0.1")


def auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_clusters_have_low_inertia_and_are_ordered_by_spend(spark, large_shop):
    clusters_pdf = models.rfm_clusters(spark, large_shop).toPandas()
    segments = {
        row[0]: row[-1] for row in expected_rows(large_shop, "rfm_segments_quantile")
    }
    log_features = np.log1p(clusters_pdf[MEASURES].astype(float).clip(lower=0))
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(clusters_pdf.cluster).mean().to_numpy()
    nearest = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1
    avg_spend = clusters_pdf.monetary.astype(float).groupby(clusters_pdf.cluster).mean()
    assert sorted(clusters_pdf.customer_id) == sorted(segments)
    assert (
        list(avg_spend.index) == [1, 2, 3, 4, 5] and avg_spend.is_monotonic_increasing
    )
    assert (nearest == clusters_pdf.cluster).mean() >= 0.95
    assert compute_inertia(clusters_pdf.cluster) <= compute_inertia(
        clusters_pdf.customer_id.map(segments)
    )


def test_clustering_dirty_data_preserves_metrics_and_assigns_all_customers(
    spark, odd_shop
):
    clusters_df = models.rfm_clusters(spark, odd_shop)
    assert_same_rows(
        clusters_df.drop("cluster"), expected_rows(odd_shop, "rfm_metrics")
    )
    avg_spend = dict(rows_of(clusters_df.groupBy("cluster").avg("monetary")))
    assert sorted(avg_spend, key=avg_spend.get) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("n_points", [0, 1, 3, 6])
def test_cluster_count_is_min_of_five_and_distinct_points(spark, tmp_path, n_points):
    prices = [float(1 + n % n_points) for n in range(2 * n_points)]
    orders = [
        (f"O{n}", f"C{n}", "2026-01-01", None, None, "Delivered")
        for n in range(len(prices))
    ]
    items = [(f"I{n}", f"O{n}", "P1", 1, 0.0, price) for n, price in enumerate(prices)]
    tables = shops.make_worked_example_tables()
    tables["orders_raw"] = shops.make_raw_rows("orders", orders)
    tables["order_items_raw"] = shops.make_raw_rows("order_items", items)
    rows = models.rfm_clusters(
        spark, shops.write_raw_tables(tmp_path, tables)
    ).collect()
    assert {row.cluster for row in rows} == set(range(1, min(n_points, 5) + 1))
    assert len({(row.monetary, row.cluster) for row in rows}) == n_points


def test_repeat_purchase_model_beats_recency_baseline(spark, large_shop, tmp_path):
    predictions_df = models.repeat_purchase_model(spark, large_shop, str(tmp_path))
    reference_rows = query_reference_star(
        large_shop,
        "SELECT customer_id, min(age) FILTER (age >= 0),"
        " count(DISTINCT order_id) FILTER (age >= 0), bool_or(age BETWEEN -90 AND -1)"
        " FROM (SELECT *, DATE '2026-04-01' - order_date AS age FROM delivered)"
        " GROUP BY customer_id HAVING max(age) >= 0",
    )
    assert_same_rows(predictions_df.drop("probability"), reference_rows)
    customers_pdf = predictions_df.toPandas()
    model_auc = auc(customers_pdf.probability, customers_pdf.bought_again)
    assert model_auc >= auc(-customers_pdf.recency_days, customers_pdf.bought_again)
    assert (
        abs(customers_pdf.probability.mean() - customers_pdf.bought_again.mean())
        <= 0.08
    )
    metrics = spark.read.parquet(
        str(tmp_path / "models/repeat_purchase/quality")
    ).first()
    assert metrics.auc == pytest.approx(model_auc, abs=1e-3)


def test_return_risk_model_beats_payment_method_baseline(spark, large_shop):
    labeled_sql = (
        "(SELECT DISTINCT order_id, order_date, payment_method, order_status = 'Returned' AS back"
        " FROM lines WHERE order_status IN ('Delivered', 'Returned'))"
    )
    reference_rows = query_reference_star(
        large_shop,
        "SELECT order_id, order_date, back, avg(back::INT) FILTER (order_date < '2026-01-01')"
        f" OVER (PARTITION BY payment_method) FROM {labeled_sql} QUALIFY order_date >= '2026-01-01'",
    )
    predictions_df = models.return_risk_model(spark, large_shop)
    assert_same_rows(
        predictions_df.drop("probability"), [row[:3] for row in reference_rows]
    )
    orders_pdf = predictions_df.toPandas()
    *_, labels, baseline_scores = zip(*reference_rows)
    assert auc(orders_pdf.probability, orders_pdf.returned) >= auc(
        baseline_scores, labels
    )
    assert abs(orders_pdf.probability.mean() - orders_pdf.returned.mean()) <= 0.03


def test_forecast_beats_seasonal_naive_baseline(spark, large_shop):
    sql = "SELECT channel, order_date, sum(sales) FROM delivered GROUP BY ALL"
    sales = defaultdict(
        int, {row[:2]: row[2] for row in query_reference_star(large_shop, sql)}
    )
    rows = models.daily_revenue_forecast(spark, large_shop).collect()
    assert len(rows) == 112 and all(
        row.actual == sales[row.channel, row.day] for row in rows
    )

    def predict_seasonal_naive(row):
        week_start = date(2026, 5, 27)
        return sales[
            row.channel, week_start + timedelta(days=(row.day - week_start).days % 7)
        ]

    total_abs_error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert total_abs_error <= sum(
        abs(predict_seasonal_naive(row) - row.actual) for row in rows
    )


def test_recommendations_beat_popularity_baseline(spark, large_shop, tmp_path):
    train = defaultdict(set)
    holdout = defaultdict(set)
    buyer_counts = defaultdict(int)
    for customer, product, _ in query_reference_star(
        large_shop, PURCHASED_PRODUCTS_SQL
    ):
        train[customer].add(product)
        buyer_counts[product] += 1
    holdout_sql = (
        "SELECT customer_id, product_id FROM delivered WHERE order_date >= '2026-01-01'"
    )
    for customer, product in query_reference_star(large_shop, holdout_sql):
        holdout[customer].add(product)
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not holdout[customer].isdisjoint(
            islice((p for p in popular if p not in products), 10)
        )
        for customer, products in train.items()
    )
    rows = models.product_recommendations(spark, large_shop, str(tmp_path)).collect()
    hits = {
        row.customer_id for row in rows if row.product_id in holdout[row.customer_id]
    }
    assert len(rows) == 10 * len(train) and len(hits) > baseline_hits
    metrics = spark.read.parquet(
        str(tmp_path / "models/recommendations/quality")
    ).first()
    assert metrics.hits == len(hits)


@pytest.mark.parametrize("shop_name", ["sample_shop", "odd_shop", "empty_shop"])
def test_recommendations_match_brute_force_scoring(spark, request, shop_name):
    shop = request.getfixturevalue(shop_name)
    purchases = pd.DataFrame(
        query_reference_star(shop, PURCHASED_PRODUCTS_SQL),
        columns=["customer", "item", "shelf"],
    ).fillna("?")
    subcategory_by_item = dict(zip(purchases.item, purchases.shelf))
    item_counts = purchases.item.value_counts()
    subcategory_counts = purchases.shelf.value_counts()
    expected = []
    for customer, customer_purchases in purchases.groupby("customer"):
        affinity = customer_purchases.shelf.value_counts()
        scores = {
            item: affinity.get(subcategory, 0)
            * (item_counts[item] / subcategory_counts[subcategory])
            + PRIOR_PRODUCTS * (item_counts[item] / len(purchases))
            for item, subcategory in subcategory_by_item.items()
            if item not in set(customer_purchases.item)
        }
        top_k = sorted(scores, key=lambda item: (-scores[item], item))[:10]
        expected += [
            (customer, n, item, float(scores[item])) for n, item in enumerate(top_k, 1)
        ]
    assert_same_rows(models.product_recommendations(spark, shop), expected)


@pytest.mark.parametrize(
    "query, first_held_out_day, outcome",
    [
        (models.repeat_purchase_model, "2026-04-02", "bought_again"),
        (models.return_risk_model, "2026-01-01", "returned"),
        (models.daily_revenue_forecast, "2026-06-03", "actual"),
        (models.product_recommendations, "2026-01-01", "no outcome"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_shop, tmp_path, query, first_held_out_day, outcome
):
    tables = shops.generate_dirty_tables()
    flipped_status = {"Delivered": "Returned", "Returned": "Delivered"}
    tables["orders_raw"] = [
        (
            {**order, "order_status": flipped_status.get(order["order_status"])}
            if (order["order_date"] or "") >= first_held_out_day
            else order
        )
        for order in tables["orders_raw"]
    ]
    predictions = rows_of(query(spark, odd_shop).drop(outcome))
    assert predictions and all(row[-1] >= 0 for row in predictions)
    assert_same_rows(
        query(spark, shops.write_raw_tables(tmp_path, tables)).drop(outcome),
        predictions,
    )


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    tables = shops.make_worked_example_tables()
    for order, day in zip(tables["orders_raw"], ["2026-03-01", *["2026-06-10"] * 4]):
        order["order_date"] = day
    shop = shops.write_raw_tables(tmp_path, tables)
    assert [
        row.probability for row in models.repeat_purchase_model(spark, shop).collect()
    ] == [0.5]
    assert [
        row.probability for row in models.return_risk_model(spark, shop).collect()
    ] == [0.5] * 4
    forecasts = models.daily_revenue_forecast(spark, shop).collect()
    assert len(forecasts) == 112
    assert {row.forecast for row in forecasts if row.channel != "Website"} == {0}
