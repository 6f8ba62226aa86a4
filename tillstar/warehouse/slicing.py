"""Filter the fact table and enrich it with dimension attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import calendar_attributes
from tillstar.functions.measures import has_status
from tillstar.operators.joins import lookup_join, sparse_lookup_join
from tillstar.rules import ALL, DELIVERED
from tillstar.scratch import materialize
from tillstar.warehouse.star import Star
from tillstar.warehouse.storage import DateRange, filter_date_range


def filter_delivered(df: DataFrame) -> DataFrame:
    """Filter to delivered lines or orders, which are the ones that count towards revenue."""
    return df.filter(has_status(DELIVERED))


def filter_channel(df: DataFrame, channel: str) -> DataFrame:
    """Filter lines or orders by channel. `All` keeps every row, including null channels."""
    return df if channel == ALL else df.filter(F.col("channel") == channel)


def _filter_by_customers(star: Star, customers: DataFrame) -> Star:
    customer_ids = customers.select("customer_id")
    return star.transform(
        lambda df: lookup_join(df, customer_ids, "customer_id", "left_semi"),
        "customer_id",
    )


def filter_registered_customers(star: Star, many_reports: bool = False) -> Star:
    """Exclude orders from unregistered customers, matching the dashboard.

    Use `many_reports` on a stored star schema to eagerly materialize the unregistered ids once,
    so that each report avoids shuffling the whole fact table by customer.
    """
    if not many_reports:
        return _filter_by_customers(star, star.customer_ids)
    join_key = "customer_id"
    fact_customer_ids = star.sales.select(join_key).distinct()
    unregistered_ids = materialize(
        lookup_join(fact_customer_ids, star.customer_ids, join_key, "left_anti"),
        "unregistered",
    )
    return star.transform(
        lambda df: sparse_lookup_join(df, unregistered_ids, join_key, "left_anti"),
        join_key,
    )


def slice_star(
    star: Star,
    dates: DateRange | None = None,
    regions: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    brands: Sequence[str] | None = None,
) -> Star:
    """Apply BI slicer filters and return a `Star` that any report can use.

    None disables a filter, and `dates` is inclusive at both ends. Product filters keep only the
    matching lines of each order. Cohorts and prior-period comparisons see only the filtered data,
    so apply the date filter to their output instead, as `reports.catalog.run_report` does.
    """
    if categories is not None or brands is not None:
        products = star.dim_products
        for attribute, values in (("category", categories), ("brand", brands)):
            if values is not None:
                products = products.filter(F.col(attribute).isin(*values))
        product_ids = products.select("product_id")
        star = star.transform_lines(
            lambda lines: lookup_join(lines, product_ids, "product_id", "left_semi")
        )
    if dates is not None:
        star = star.transform(lambda df: filter_date_range(df, dates))
    if channels is not None:
        star = star.transform(
            lambda df: df.filter(F.col("channel").isin(*channels)), "channel"
        )
    if regions is not None:
        star = _filter_by_customers(
            star, star.dim_customers.filter(F.col("region").isin(*regions))
        )
    return star


def join_dimensions(
    df: DataFrame,
    star: Star,
    product: Sequence[Column | str] = (),
    customer: Sequence[Column | str] = (),
    calendar: Sequence[str] = (),
) -> DataFrame:
    """Add the requested dimension columns to lines, orders or any aggregate with the join keys.

    Requesting a customer column drops rows for unregistered customers. Calendar columns are derived
    from the order date and need no join. Reports aggregate before joining where possible.
    """
    if product:
        df = lookup_join(
            df, star.dim_products.select("product_id", *product), "product_id"
        )
    if customer:
        df = lookup_join(
            df, star.dim_customers.select("customer_id", *customer), "customer_id"
        )
    if calendar:
        attributes = calendar_attributes("order_date", star.festive_months)
        df = df.withColumns({name: attributes[name] for name in calendar})
    return df
