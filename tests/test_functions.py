"""Test column expressions against plain Python equivalents. The malformed strings are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
import regex
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillstar.functions import dates, measures, text

few_examples = hypothesis_settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)

EDGE_CASE_TEXT = st.text(" \t\n\u00a0\u3000'-.,3$\\aBzÉöāИвक", max_size=12)
AMOUNT = st.decimals(Decimal("-1e12"), Decimal("1e12"), places=2)


def evaluate_column(spark, column, rows, schema):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_whitespace_matches_unicode_property():
    all_chars = "".join(map(chr, range(0x110000)))
    assert sorted(text.WHITE_SPACE) == regex.findall(r"\p{White_Space}", all_chars)


@few_examples
@given(st.lists(EDGE_CASE_TEXT, min_size=100, max_size=100))
@example(["d'ora-LIN", "b2b  PORTAL", "", " ", "a" + " " * 50_000 + "b"])
def test_strip_and_title_case_match_python_and_are_idempotent(spark, texts):
    normalized = text.title_case(text.strip("value"))
    both_passes = F.array(normalized, text.title_case(text.strip(normalized)))
    actual = evaluate_column(
        spark, both_passes, [(value,) for value in texts], "value string"
    )
    assert actual == [[value.strip().title()] * 2 for value in texts]


def test_parses_only_strictly_valid_iso_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "2024-2-09",
        "2024-02-09\n",
        " 2024-02-09",
        "2024-02-09T00",
        "2024",
    ]
    invalid += ["0000-01-01", "२०२४-०२-०९", "+2024-02-09", "", None]
    actual = evaluate_column(
        spark, dates.parse_iso_date("d"), [(d,) for d in valid + invalid], "d string"
    )
    assert actual == [*map(date.fromisoformat, valid), *[None] * len(invalid)]


@pytest.mark.parametrize("zone", ["Pacific/Apia", "America/Sao_Paulo"])
def test_calendar_ignores_the_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    # Samoa skipped the first of these dates, and Brazil skipped midnight on the second (DST).
    days = [date(2011, 12, 30), date(2018, 11, 4), date(2024, 1, 31)]
    attributes = dates.calendar_attributes("d")
    columns = F.struct(
        dates.month_label(dates.month_number("d")),
        *(attributes[name] for name in ("day_name", "month_name", "is_weekend")),
    )
    actual = evaluate_column(spark, columns, [(day,) for day in days], "d date")
    assert actual == [
        (f"{day:%Y-%m}", f"{day:%A}", f"{day:%B}", day.weekday() > 4) for day in days
    ]


@few_examples
@given(st.lists(st.tuples(AMOUNT, AMOUNT), min_size=50, max_size=50))
@example(
    [
        (Decimal(a), Decimal(b))
        for a, b in [("2.01", 2), ("-2.01", 2), (1, 8), (1, 0), (0, 0)]
    ]
)
def test_ratio_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    ratio = measures.ratio(F.col("a"), F.col("b"))
    actual = evaluate_column(spark, ratio, pairs, "a decimal(22,2), b decimal(22,2)")
    with localcontext() as context:
        context.prec = 60
        cent = Decimal("0.01")
        expected = [
            float((a / b).quantize(cent, ROUND_HALF_UP)) if b else None
            for a, b in pairs
        ]
    assert actual == expected
