"""Registry of reports whose only required input is a `Star`, keyed by name."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.reports import (
    baskets,
    channels,
    cohorts,
    customers,
    estimates,
    kpis,
    orders,
    products,
    rfm,
    trends,
)
from tillstar.warehouse.slicing import slice_star
from tillstar.warehouse.star import Star
from tillstar.warehouse.storage import DateRange

REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    report.__name__: report
    for report in (
        kpis.kpi_summary,
        kpis.eda_summary,
        kpis.repeat_purchase_rate,
        trends.monthly_revenue,
        trends.monthly_revenue_filled,
        trends.monthly_revenue_vs_last_year,
        trends.revenue_period_shift,
        trends.revenue_ytd,
        trends.yoy_revenue_growth,
        trends.quarterly_aov,
        trends.calendar_seasonality,
        channels.channel_kpis,
        channels.channel_performance,
        channels.channel_mix,
        channels.channel_monthly_trend,
        channels.channel_category_performance,
        channels.channel_top_products,
        channels.channel_region_performance,
        channels.slicer_cube,
        products.top_products,
        products.top_product_names,
        products.category_profitability,
        products.category_revenue_race,
        products.return_rate_by_category,
        products.discount_profitability,
        products.product_scorecard,
        orders.order_totals,
        orders.payment_method_outcomes,
        orders.wide_lines,
        baskets.basket_pairs,
        baskets.frequent_basket_sets,
        customers.regional_sales,
        customers.geographic_sales,
        customers.age_gender_breakdown,
        customers.customer_revenue_concentration,
        customers.repurchase_intervals,
        customers.rolling_active_buyers,
        rfm.rfm_segments_ntile,
        rfm.rfm_segments_quantile,
        rfm.enrich_customers_rfm,
        rfm.rfm_over_time,
        rfm.rfm_over_time_monthly,
        rfm.rfm_segment_migration,
        cohorts.cohort_activity,
        cohorts.cohort_retention_pct,
        cohorts.cohort_retention_matrix,
        cohorts.signup_cohort_retention,
        cohorts.cohort_lifetime_value,
        cohorts.new_vs_returning,
        estimates.approx_order_value_quantiles,
        estimates.approx_best_sellers,
        estimates.approx_rfm_scores,
    )
}

_MONTH = ("date(month)", "month")
_ACTIVE_MONTH = ("add_months(date(cohort_month), month_index)", "month")

# Reports that depend on earlier orders, mapped to (period expression, truncation unit). The
# expression gives a row's date, or the first day of its month or year.
_HISTORY_REPORT_PERIODS = {
    "monthly_revenue_vs_last_year": _MONTH,
    "revenue_period_shift": _MONTH,
    "revenue_ytd": _MONTH,
    "new_vs_returning": _MONTH,
    "category_revenue_race": _MONTH,
    "cohort_activity": _ACTIVE_MONTH,
    "cohort_retention_pct": _ACTIVE_MONTH,
    "cohort_retention_matrix": _ACTIVE_MONTH,
    "cohort_lifetime_value": _ACTIVE_MONTH,
    "signup_cohort_retention": ("date(signup_month)", "month"),
    "yoy_revenue_growth": ("date(yr)", "year"),
    "rolling_active_buyers": ("day", None),
    "rfm_over_time": ("period_end", None),
    "rfm_over_time_monthly": ("period_end", None),
}


def run_report(
    name: str,
    star: Star,
    dates: DateRange | None = None,
    **filters: Sequence[str] | None
) -> DataFrame:
    """Run a report with the given `slice_star` filters.

    Reports that need history run over all dates, then are filtered to periods overlapping `dates`.
    """
    if dates is None or name not in _HISTORY_REPORT_PERIODS:
        return REPORTS[name](slice_star(star, dates, **filters))
    (start, end), (period_expr, unit) = map(F.lit, dates), _HISTORY_REPORT_PERIODS[name]
    in_range = F.expr(period_expr).between(F.trunc(start, unit) if unit else start, end)
    return REPORTS[name](slice_star(star, **filters)).filter(in_range)
