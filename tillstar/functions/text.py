"""Unicode-aware text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's default `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs, line breaks and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_padded(text: Column | str) -> Column:
    """Return whether the text has leading or trailing whitespace. Much cheaper than `strip`."""
    leading, trailing = (
        F.contains(F.lit(WHITE_SPACE), F.substring(text, i, 1)) for i in (1, -1)
    )
    return (F.octet_length(text) > 0) & (leading | trailing)


def title_case(text: Column | str) -> Column:
    """Capitalise each run of cased letters, so `d'ora-LIN` becomes `D'Ora-Lin`.

    `initcap` only treats spaces as word boundaries, so a temporary space is added before each run.
    """
    spaced = F.regexp_replace(text, f"{_CASED_LETTER}+", " $0")
    return F.regexp_replace(F.initcap(spaced), f" (?={_CASED_LETTER})", "")


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))


def comparable(text: Column | str) -> Column:
    """Normalise text for matching by trimming and lowercasing; null if the result is empty."""
    return empty_to_null(F.lower(strip(text)))


def is_one_of(text: Column, allowed_values: tuple[str, ...]) -> Column:
    """Return whether text exactly matches an allowed value. Unlike `isin`, null returns false."""
    return F.coalesce(text.isin(*allowed_values), F.lit(False))
