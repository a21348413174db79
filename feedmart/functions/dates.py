"""Selling-date normalisation.

Vendors send the last selling date as free text: ISO dates, unpadded ``2024-1-5``, the sentinel
``NOT APPLICABLE`` and junk. The warehouse stores ``yyyy-MM-dd`` text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel text that stands for "no last selling date" and the date it is stored as.
NOT_APPLICABLE = "NOT APPLICABLE"
NOT_APPLICABLE_DATE = "1991-04-15"

_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def real_date(c: Column | str) -> Column:
    """The text as a date if it is a real one written y-M-d, with spaces around it at most; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_YMD), F.try_to_date(t, "y-M-d"))


def normalize_date(c: Column | str, sentinel: str = NOT_APPLICABLE,
                   sentinel_date: str = NOT_APPLICABLE_DATE) -> Column:
    """Trim; the exact sentinel becomes ``sentinel_date``; a real y-M-d date becomes yyyy-MM-dd.

    Anything else (other formats, impossible dates, junk, NULL) becomes NULL.
    """
    t = F.trim(_col(c))
    parsed = F.date_format(F.try_to_date(t, "y-M-d"), "yyyy-MM-dd")
    return (F.when(t == F.lit(sentinel), F.lit(sentinel_date))
            .when(t.rlike(_YMD), parsed))


def date_class(c: Column | str, sentinel: str = NOT_APPLICABLE) -> Column:
    """Classify raw date text: 'valid', 'sentinel', 'missing' (NULL or blank) or 'invalid'."""
    t = F.trim(_col(c))
    valid = t.rlike(_YMD) & F.try_to_date(t, "y-M-d").isNotNull()
    return (F.when(t.isNull() | (t == ""), F.lit("missing"))
            .when(t == F.lit(sentinel), F.lit("sentinel"))
            .when(valid, F.lit("valid"))
            .otherwise(F.lit("invalid")))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))
