"""Model queries. Each model is trained up to a cutoff date and evaluated on later orders.

Predictive queries write `predictions` and `quality` under `models/<name>` in the output folder.
"""

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.models import (
    clusters,
    forecast,
    recommendations,
    repeat_purchase,
    return_risk,
)
from tillstar.models.classifier import classifier_quality
from tillstar.plans import layout
from tillstar.queries.inputs import open_star, resolve_output_folder
from tillstar.rules import AS_OF
from tillstar.sources.files import publishing
from tillstar.sources.parquet_tables import overwrite_table

log = logging.getLogger(__name__)

START_OF_YEAR = date(AS_OF.year, 1, 1)


def _publish(
    name: str,
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    spark = predictions_df.sparkSession
    model_dir = f"{resolve_output_folder(spark, output)}/{layout.MODELS}/{name}"
    with publishing(spark, model_dir):
        predictions_df = overwrite_table(predictions_df, f"{model_dir}/predictions")
        metrics_df = overwrite_table(evaluate(predictions_df), f"{model_dir}/quality")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s on held-out orders: %s",
            name,
            [row.asDict() for row in metrics_df.collect()],
        )
    return predictions_df


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return clusters.rfm_clusters(open_star(spark, data_dir))


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each buyer's repeat purchase probability for the last 90 days from earlier data."""
    predictions_df = repeat_purchase.repeat_purchase_model(
        open_star(spark, data_dir), AS_OF - timedelta(days=90), horizon_days=90
    )
    evaluate = partial(classifier_quality, outcome="bought_again")
    return _publish("repeat_purchase", predictions_df, evaluate, output)


def return_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the return probability of each order this year, training on earlier years."""
    predictions_df = return_risk.return_risk_model(
        open_star(spark, data_dir), START_OF_YEAR
    )
    evaluate = partial(classifier_quality, outcome="returned")
    return _publish("return_risk", predictions_df, evaluate, output)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the last four weeks, returning forecast and actual daily revenue per channel."""
    forecasts_df = forecast.daily_revenue_forecast(
        open_star(spark, data_dir), AS_OF - timedelta(days=28), horizon_days=28
    )
    return _publish("revenue_forecast", forecasts_df, forecast.forecast_quality, output)


def product_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten previously unpurchased products per buyer, training on earlier years."""
    history_df = recommendations.purchase_history(open_star(spark, data_dir))
    recommendations_df = recommendations.product_recommendations(
        history_df, START_OF_YEAR
    )
    evaluate = partial(
        recommendations.recommendation_quality,
        history=history_df,
        cut_off=START_OF_YEAR,
    )
    return _publish("recommendations", recommendations_df, evaluate, output)
