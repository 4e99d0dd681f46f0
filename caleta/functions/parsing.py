"""Parsing of locale-formatted text into numbers and dates.

Every parser is a native column expression (no Python per row) and turns
unparseable text into null instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caleta.config import LAT_RANGE, LON_RANGE, NULL_TOKENS

# A plain decimal number after the comma has become a dot: optional sign,
# digits with an optional fraction or a fraction alone, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Day-month-year with dashes; day and month of one or two digits.
DMY_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"

# Dates a pandas timestamp can hold; outside this window a date is a typo.
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"

_SPACE = " \t\n\x0b\f\r"
_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null when the text equals one of ``tokens`` exactly (case and padding matter)."""
    col = _col(c)
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def decimal_text(c: Column | str) -> Column:
    """Outer white space dropped and every comma turned into a dot."""
    return F.replace(F.btrim(_col(c), F.lit(_SPACE)), F.lit(","), F.lit("."))


def number_from_decimal_text(c: Column | str) -> Column:
    """Double when the text is a plain decimal number, else null (before the finiteness check)."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def finite_or_null(c: Column | str) -> Column:
    """Null for infinite values (an overflowing exponent), the value otherwise."""
    col = _col(c)
    return F.when(F.abs(col) < F.lit(_INF), col)


def parse_decimal_comma(c: Column | str) -> Column:
    """Decimal-comma text to double, or null.

    Outer white space is dropped and every comma becomes a dot; the result
    must then be a plain decimal number. There are no thousands separators, so
    ``1.080`` is 1.08 while ``1.080.466.662``, ``1.234,5`` and ``<0,01`` are
    null. Non-finite results are null too.
    """
    return finite_or_null(number_from_decimal_text(decimal_text(c)))


def dmy_date_candidate(c: Column | str) -> Column:
    """The calendar date of day-dash-month-dash-year text, before the range check."""
    col = _col(c)
    return F.when(col.rlike(DMY_PATTERN), F.try_to_date(col, "d-M-yyyy"))


def date_in_range(c: Column | str) -> Column:
    """The date when it lies within 1677-09-22..2262-04-11, else null."""
    col = _col(c)
    return F.when(col.between(F.lit(MIN_DATE).cast("date"), F.lit(MAX_DATE).cast("date")), col)


def parse_dmy_date(c: Column | str) -> Column:
    """Day-dash-month-dash-year text to a date, or null.

    Impossible calendar days (``30-02-2011``), other layouts (``2011-02-03``)
    and years outside 1677-09-22..2262-04-11 give null.
    """
    return date_in_range(dmy_date_candidate(c))


def digits_to_int(c: Column | str) -> Column:
    """Integer when the text is only ASCII digits, else null."""
    col = _col(c)
    return F.when(col.rlike(r"^[0-9]+$"), col.try_cast("int"))


def round_half_even(c: Column | str, places: int = 6) -> Column:
    """Round to ``places`` decimals as NumPy does: scale, round half to even, unscale."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def in_bounds(lat: Column | str, lon: Column | str, lat_range=LAT_RANGE, lon_range=LON_RANGE) -> Column:
    """Both coordinates inside the inclusive box; null coordinates are out. Never null."""
    inside = _col(lat).between(lat_range[0], lat_range[1]) & _col(lon).between(lon_range[0], lon_range[1])
    return F.coalesce(inside, F.lit(False))
