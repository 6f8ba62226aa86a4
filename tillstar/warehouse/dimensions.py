"""Builders for the customer, product, date and channel dimension tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import calendar_attributes
from tillstar.operators.dedupe import Dedupe, dedupe_by_key
from tillstar.rules import CHANNELS, FESTIVE_MONTHS
from tillstar.schemas import STAR_SCHEMAS
from tillstar.warehouse import cleaning


def clean_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Clean exported customers and select the dimension columns plus `row_no`."""
    return (
        customers.transform(
            cleaning.normalize_text, ["first_name", "last_name", "gender"]
        )
        .transform(cleaning.derive_full_name)
        .transform(cleaning.blank_to_null, ["email"])
        .transform(cleaning.impute_geography)
        .transform(cleaning.parse_dates, ["signup_date"])
        .transform(cleaning.customer_age_tenure, as_of)
        .select(*STAR_SCHEMAS["dim_customers"].names, "row_no")
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Clean exported products and select the dimension columns plus `row_no`."""
    return (
        products.transform(cleaning.normalize_text, ["product_name"], title=False)
        .transform(cleaning.parse_dates, ["launch_date"])
        .select(*STAR_SCHEMAS["dim_products"].names, "row_no")
    )


def build_dim_customers(
    customers: DataFrame, as_of: date, dedupe: Dedupe = dedupe_by_key
) -> DataFrame:
    """Deduplicate and clean customers, keeping the first exported row per id."""
    return clean_customers(dedupe(customers, "customer_id"), as_of).drop("row_no")


def build_dim_products(products: DataFrame) -> DataFrame:
    """Deduplicate and clean products, keeping the first row even if a later one has newer prices."""
    return clean_products(dedupe_by_key(products, "product_id")).drop("row_no")


def build_dim_date(
    lines: DataFrame, festive_months: Sequence[int] = FESTIVE_MONTHS
) -> DataFrame:
    """Build one row per day from the first to the last order date, regardless of order status."""
    epoch_day = F.unix_date("order_date")
    return (
        lines.agg(F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last"))
        .select(F.explode(F.sequence("first", "last")).alias("number"))
        .select(F.date_from_unix_date("number").alias("date_id"))
        .withColumns(calendar_attributes("date_id", festive_months))
    )


def build_dim_channel(
    spark: SparkSession, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Build the channel dimension from a fixed list, with ids starting at 1."""
    channels_df = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(channels)))
    )
    return channels_df.select(
        (F.col("pos") + 1).alias("channel_id"), F.col("col").alias("channel_name")
    )
