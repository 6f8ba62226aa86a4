"""Strict date parsing and calendar arithmetic. Nothing here depends on the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.rules import FESTIVE_MONTHS

# Match yyyy-MM-dd exactly. Year 0000 is rejected because it is not a valid calendar year.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Use lookups because date formatting casts to a time-zone-dependent timestamp.
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()


def parse_iso_date(column: str) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for malformed or invalid dates."""
    return F.expr(
        f"if(`{column}` RLIKE r'{_ISO_DATE_PATTERN}', try_cast(`{column}` AS DATE), NULL)"
    )


def days_until(day: Column | str, as_of: date | Column) -> Column:
    """Return the number of days from `day` to `as_of`; negative if `day` is later."""
    return F.datediff(F.lit(as_of), day)


def month_number(day: Column | str) -> Column:
    """Return a consecutive month index, for computing month differences and ranges."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` index."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def month_label(month_index: Column) -> Column:
    """Format a `month_number` index as yyyy-MM."""
    return F.substring(month_start(month_index).cast("string"), 1, 7)


def year_label(year: Column) -> Column:
    """Format a year as four zero-padded digits."""
    return F.lpad(year.cast("string"), 4, "0")


def calendar_attributes(
    day: Column | str, festive_months: Sequence[int] = FESTIVE_MONTHS
) -> dict[str, Column]:
    """Return the calendar dimension columns for a date, keyed by column name."""
    return {
        "day": F.dayofmonth(day),
        "day_name": F.get(F.lit(DAY_NAMES), F.weekday(day)),
        "month": F.month(day),
        "month_name": F.get(F.lit(MONTH_NAMES), F.month(day) - 1),
        "quarter": F.quarter(day),
        "year": F.year(day),
        "is_weekend": F.weekday(day) >= 5,
        "is_festive_season": F.month(day).isin(*festive_months),
    }
