"""Canonical definitions of the business measures.

Monetary values stay decimal until a ratio is fully computed, so results do not depend on
partitioning. The aggregates work on order lines, orders, and any rollup with the same column names.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import MONEY_TOTAL


def has_status(*statuses: str) -> Column:
    """Return whether `order_status` is in `statuses` (case- and whitespace-sensitive)."""
    return F.col("order_status").isin(*statuses)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts, treating null as 0."""
    return money_or_zero(F.sum(amount))


def count_sum(count: Column | str) -> Column:
    """Sum counts, treating null as 0."""
    return F.coalesce(F.sum(count), F.lit(0))


def revenue() -> Column:
    """Return total sales after discounts, excluding shipping."""
    return money_sum("sales_amount").alias("revenue")


def profit() -> Column:
    """Return total sales minus catalogue cost. Lines with an unknown cost contribute 0."""
    return money_sum("profit_amount").alias("profit")


def ratio(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """Divide exactly and round half away from zero; null if `denominator` is null or zero.

    The quotient is truncated to `decimals + 1` decimal places before rounding, which avoids both
    floating-point error and double rounding.
    """
    scale = decimals + 1
    scaled = F.call_function(
        "div", numerator * 10**scale, F.nullif(denominator, F.lit(0))
    )
    return F.round(scaled * F.lit(Decimal(1).scaleb(-scale)), decimals).cast("double")


def percent(part: Column, total: Column, decimals: int | None = 2) -> Column:
    """Return `part` as a percentage of `total`, unrounded if `decimals` is None."""
    if decimals is None:
        return F.try_divide((part * 100).cast("double"), total.cast("double"))
    return ratio(part * 100, total, decimals)


def margin_pct(decimals: int = 2) -> Column:
    """Return the profit margin percentage from the `profit` and `revenue` columns."""
    return percent(F.col("profit"), F.col("revenue"), decimals)


def growth_pct(current_col: str, previous_col: str) -> Column:
    """Return the percentage change from `previous_col` to `current_col`."""
    return percent(F.col(current_col) - F.col(previous_col), F.col(previous_col))
