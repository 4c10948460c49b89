"""Parsing of raw export text and floats into typed columns.

All parsers are total: a value that does not parse becomes null instead of
failing the job, so callers can flag and quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, optionally followed by a time of day, as the list tool exports it.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# A request rating: a star count 1 to 5, optionally written with a ".0".
REQUEST_RATING_PATTERN = r"^[1-5](\.0)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_calendar_date(text: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` text to a date.

    Other layouts, empty text and impossible calendar dates give null.
    """
    t = _col(text)
    return F.when(
        t.rlike(DATE_TEXT_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    ).cast("date")


def parse_star_rating(rating: Column | str) -> Column:
    """A raw floating star rating to a tinyint when it is a whole 1 to 5, else null."""
    r = _col(rating)
    return F.when(r.isin(1.0, 2.0, 3.0, 4.0, 5.0), r.cast("tinyint")).cast("tinyint")


def parse_request_rating(text: Column | str) -> Column:
    """Rating text of a scoring request to an int 1 to 5, else null.

    Surrounding spaces are ignored; ``4`` and ``4.0`` both give 4.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(REQUEST_RATING_PATTERN), F.substring(t, 1, 1).cast("int")).cast("int")


def request_rating_is_invalid(text: Column | str) -> Column:
    """True when rating text is present (not null, not blank) but is no valid rating."""
    t = F.trim(_col(text))
    return F.coalesce((t != F.lit("")) & ~t.rlike(REQUEST_RATING_PATTERN), F.lit(False))


def whole_number(value: Column | str) -> Column:
    """A float to a bigint by truncation toward zero; null, NaN, infinities and overflow give null."""
    v = _col(value)
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite, v.try_cast("bigint")).cast("bigint")


def utc_day(timestamp: str) -> Column:
    """The UTC day of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))
