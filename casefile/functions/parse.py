"""Strict, ANSI-safe parsers for raw text fields.

Every parser first checks the text against an explicit pattern and only then casts,
so that a value is accepted exactly when it has the documented form. Spark's own casts
are more lenient (``'1.5d'`` casts to 1.5, ``'NaN'`` to NaN), which would let bad
values into means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number with an optional sign.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
# Digits only: no sign, no separators.
DIGITS_PATTERN = r"^[0-9]+$"
# Day/month/two-digit year, one or two digits for day and month.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
# A capped census income: digits with optional thousands commas, then '+' or '-'.
CAPPED_INCOME_PATTERN = r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)([+-])$"

WHITE_SPACE = " \t\n\r\f\v\u00a0"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without surrounding white space: spaces, tabs and line ends."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Trim surrounding white space; empty text becomes null."""
    t = trimmed(c)
    return F.when(t != "", t)


def parse_decimal(c: Column | str) -> Column:
    """A finite double from trimmed text, else null."""
    t = trimmed(c)
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(v) < F.lit(_INF)), v)


def parse_whole(c: Column | str, type_: str = "int") -> Column:
    """A whole number (optional sign) from trimmed text, else null; overflow is null."""
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast(type_))


def parse_digits(c: Column | str, type_: str = "bigint") -> Column:
    """A number written with digits only (no sign or separators), else null."""
    t = trimmed(c)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast(type_))


def parse_day_month_year(c: Column | str) -> Column:
    """A real calendar day written ``d/M/yy`` (year 20yy), else null.

    The pattern check rejects other layouts such as ``yyyy-MM-dd``; the strict date
    parser rejects impossible days such as ``31/02/16``.
    """
    t = trimmed(c)
    return F.when(t.rlike(DAY_MONTH_YEAR_PATTERN), F.try_to_date(t, "d/M/yy"))


def parse_flag(c: Column | str) -> Column:
    """True only for the text 'true' in any case; everything else, null included, is false."""
    return F.coalesce(F.lower(trimmed(c)) == F.lit("true"), F.lit(False))


def first_char_upper(c: Column | str) -> Column:
    """The first character of the cleaned text, upper-cased ('Male' gives 'M')."""
    return F.upper(F.substring(clean_text(c), 1, 1))


def strip_enclosing_quotes(c: Column) -> Column:
    """Remove one pair of double quotes enclosing the whole text."""
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def first_name(c: Column | str) -> Column:
    """Text before the first space; the whole text when it has none; null stays null."""
    return F.substring_index(_col(c), " ", 1)


def parse_capped_income(c: Column | str) -> Column:
    """For a capped value such as '250,000+' or '2,500-', its number; else null."""
    t = trimmed(c)
    digits = F.regexp_replace(F.regexp_extract(t, CAPPED_INCOME_PATTERN, 1), ",", "")
    return F.when(t.rlike(CAPPED_INCOME_PATTERN), digits.try_cast("double"))


def capped_income_side(c: Column | str) -> Column:
    """'above' for a '+' cap, 'below' for a '-' cap, else null."""
    t = trimmed(c)
    sign = F.regexp_extract(t, CAPPED_INCOME_PATTERN, 3)
    return F.when(t.rlike(CAPPED_INCOME_PATTERN), F.when(sign == "+", "above").otherwise("below"))


def utc_day(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone.

    ``to_date`` on a timestamp uses the session time zone; shifting the wall clock from
    the session zone to UTC first makes the day independent of the session.
    """
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))
