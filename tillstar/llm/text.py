"""Column expressions for text. Whitespace means ASCII whitespace; null is treated as empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(r"\S+")).cast("long")


def collapse_white_space(text: Column | str) -> Column:
    """Replace each run of whitespace with one space. Single spaces are skipped to avoid a copy."""
    return F.regexp_replace(null_to_empty(text), r"\s(?:\s+|(?<! ))", " ")
