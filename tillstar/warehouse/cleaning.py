"""Data cleaning rules. Each transformation is an idempotent projection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import days_until, parse_iso_date
from tillstar.functions.text import empty_to_null, is_one_of, strip, title_case
from tillstar.rules import CHANNELS, UNKNOWN
from tillstar.schemas import PERCENT


def normalize_text(
    rows: DataFrame, columns: Sequence[str], title: bool = True
) -> DataFrame:
    """Trim whitespace from string columns and, unless `title` is false, title-case them."""
    return rows.withColumns(
        {name: title_case(strip(name)) if title else strip(name) for name in columns}
    )


def blank_to_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null without dropping rows."""
    return rows.withColumns({name: empty_to_null(name) for name in columns})


def parse_dates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse yyyy-MM-dd strings as dates. Invalid values become null instead of failing the load."""
    return rows.withColumns({name: parse_iso_date(name) for name in columns})


def derive_full_name(customers: DataFrame) -> DataFrame:
    """Add `full_name`, which is null if the first or last name is null."""
    return customers.withColumn(
        "full_name", F.concat("first_name", F.lit(" "), "last_name")
    )


def impute_geography(customers: DataFrame) -> DataFrame:
    """Fill a null city, state or region with `UNKNOWN` so the row still appears in reports."""
    return customers.fillna(UNKNOWN, subset=["city", "state", "region"])


def customer_age_tenure(customers: DataFrame, as_of: date) -> DataFrame:
    """Add `age` in calendar years and `tenure_days` since the parsed `signup_date`."""
    return customers.withColumns(
        {
            "age": as_of.year - F.col("birth_year"),
            "tenure_days": days_until("signup_date", as_of),
        }
    )


def standardize_channel(orders: DataFrame) -> DataFrame:
    """Trim and title-case the channel, and add `known_channel`. Unknown channels are kept."""
    channel = F.col("channel")
    # Fast path: nearly all values are already valid and skip the regular expressions.
    normalized = F.when(channel.isin(*CHANNELS), channel).otherwise(
        title_case(strip(channel))
    )
    return orders.withColumn("channel", normalized).withColumn(
        "known_channel", is_one_of(channel, CHANNELS)
    )


def repair_quantity(items: DataFrame) -> DataFrame:
    """Take the absolute quantity, treating negatives as typos, not refunds. Zero is unchanged."""
    return items.withColumn("quantity", F.abs("quantity"))


def impute_discount(items: DataFrame) -> DataFrame:
    """Fill null discounts with zero."""
    return items.withColumn("discount_pct", F.zeroifnull("discount_pct").cast(PERCENT))


def clean_headers(orders: DataFrame) -> DataFrame:
    """Apply the order header cleaning rules. The status is deliberately left unchanged."""
    return parse_dates(standardize_channel(orders), ["order_date"])


def repair_items(items: DataFrame) -> DataFrame:
    """Apply the order item cleaning rules and flag changed rows as `repaired`."""
    needs_repair = F.expr("(quantity < 0) IS TRUE OR discount_pct IS NULL")
    return impute_discount(repair_quantity(items.withColumn("repaired", needs_repair)))
