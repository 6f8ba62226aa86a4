"""Daily revenue forecast per channel: a trend multiplied by weekday and monthly seasonal factors.

After the first aggregation there is one row per standard channel and day, which bounds the size of
every window here. Seasonal factors are shared across channels; the trend is fitted per channel.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import money_sum
from tillstar.operators.expand import fill_gaps
from tillstar.rules import CHANNELS
from tillstar.warehouse.slicing import filter_delivered
from tillstar.warehouse.star import Star


@dataclass(frozen=True)
class ForecastSettings:
    """History requirements and outlier cap. Zero disables a minimum; infinity disables the cap."""

    # The linear trend is fitted on this many days before the cut-off.
    trend_days: int = 182
    # With less history than this, the slope is mostly noise, so a flat trend is used.
    min_slope_days: int = 56
    # Monthly seasonality requires a year of steady trading, to exclude launches and pauses.
    min_trading_days: int = 330
    # In training, daily sales are capped at this multiple of the rolling upper quartile.
    freak_multiple: float = 1.5


def _cap_outliers(sales: Column, multiple: float) -> Column:
    """Cap outlier days (e.g. one huge order) at a multiple of the rolling p75 of non-zero sales."""
    window = Window.partitionBy("channel").orderBy("day_no").rowsBetween(-14, 14)
    p75 = F.percentile(F.nullif(sales, F.lit(0.0)), 0.75).over(window)
    return F.when(sales > multiple * p75, multiple * p75).otherwise(sales)


def _daily_sales(star: Star, forecast_start: date, forecast_end: date) -> DataFrame:
    """Return daily `actual` sales per standard channel, from its first sale to `forecast_end`."""
    sales = filter_delivered(star.sales).filter(
        F.col("channel").isin(*CHANNELS) & (F.col("order_date") <= forecast_end)
    )
    all_channels = star.dim_channel.select(
        F.col("channel_name").alias("channel"),
        F.lit(forecast_start).alias("order_date"),
    )
    return (
        sales.unionByName(all_channels, allowMissingColumns=True)
        .groupBy("channel", F.unix_date("order_date").alias("day_no"))
        .agg(money_sum("sales_amount").alias("actual"))
        .transform(
            fill_gaps,
            "day_no",
            ["actual"],
            ["channel"],
            F.unix_date(F.lit(forecast_end)),
        )
        .withColumn("day", F.date_from_unix_date("day_no"))
    )


def _centered_moving_average(half_width: int, min_trading_days: int = 0) -> Column:
    """Average `known` over `half_width` days on each side.

    Returns null if the window is incomplete or has fewer than `min_trading_days` days with sales.
    """
    window = (
        Window.partitionBy("channel")
        .orderBy("day_no")
        .rowsBetween(-half_width, half_width)
    )
    is_complete = F.count("known").over(window) == 2 * half_width + 1
    has_enough_trading_days = (
        F.count_if(F.col("known") > 0).over(window) >= min_trading_days
    )
    return F.when(is_complete & has_enough_trading_days, F.avg("known").over(window))


def _seasonal_factor(baseline_col: str, period: Column) -> Column:
    """Return the ratio of sales to `baseline_col` for each period, or 1 if there is no data."""
    window = Window.partitionBy(period)
    observed = F.sum(F.when(F.col(baseline_col).isNotNull(), F.col("known"))).over(
        window
    )
    return F.coalesce(
        F.try_divide(observed, F.sum(baseline_col).over(window)), F.lit(1.0)
    )


def daily_revenue_forecast(
    star: Star,
    cut_off: date,
    horizon_days: int = 28,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return `forecast` and `actual` sales per standard channel for the days after `cut_off`.

    The forecast uses only orders up to the cut-off. A channel with no history gets a forecast of 0.
    """
    start = cut_off + timedelta(days=1)
    end = cut_off + timedelta(days=horizon_days)
    days_ahead = F.datediff("day", F.lit(cut_off))
    channel_window = Window.partitionBy("channel")
    linear_trend = (
        F.regr_intercept("adjusted", days_ahead).over(channel_window)
        + F.regr_slope("adjusted", days_ahead).over(channel_window) * days_ahead
    )
    has_slope = F.count("adjusted").over(channel_window) >= settings.min_slope_days
    trend = F.when(has_slope, linear_trend).otherwise(
        F.avg("adjusted").over(channel_window)
    )
    past_sales = F.when(days_ahead <= 0, F.col("actual").cast("double"))
    is_recent = days_ahead > -settings.trend_days
    return (
        _daily_sales(star, start, end)
        .withColumn("known", _cap_outliers(past_sales, settings.freak_multiple))
        .withColumn("week", _centered_moving_average(3))
        .withColumn("year", _centered_moving_average(182, settings.min_trading_days))
        .withColumn(
            "pattern",
            _seasonal_factor("week", F.weekday("day"))
            * _seasonal_factor("year", F.month("day")),
        )
        .withColumn("adjusted", F.when(is_recent, F.try_divide("known", "pattern")))
        .withColumn("forecast", F.greatest(trend * F.col("pattern"), F.lit(0.0)))
        .filter(days_ahead > 0)
        .select("channel", "day", "forecast", "actual")
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Return each channel's mean absolute error and WAPE (total absolute error / actual sales)."""
    error = F.abs(F.col("forecast") - F.col("actual"))
    return forecasts.groupBy("channel").agg(
        F.avg(error).alias("mean_absolute_error"),
        F.try_divide(F.sum(error), F.sum("actual")).alias("relative_error"),
    )
