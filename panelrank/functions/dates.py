"""Trade-date parsing and date arithmetic.

Vendors send ``yyyyMMdd`` text, older loads wrote ``yyyy-MM-dd``, and a few rows
carry junk (empty, ``N/A``, ``0``, ``2025/3/7``, ``2025-02-30``).  The format is
decided per row, and text that does not name a real calendar date becomes NULL
instead of an error, so that callers can quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted trade_date layouts: vendor text and ISO text.
VENDOR_PATTERN = r"^[0-9]{8}$"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_vendor_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; anything else is NULL."""
    s = _col(c).cast("string")
    return F.when(s.rlike(VENDOR_PATTERN), F.try_to_date(s, "yyyyMMdd"))


def parse_trade_date(c: Column | str) -> Column:
    """``yyyyMMdd`` or ``yyyy-MM-dd`` text (or a date, or an integer) to a date.

    The layout is chosen per row; text naming no real calendar date is NULL.
    """
    s = _col(c).cast("string")
    return F.coalesce(
        F.when(s.rlike(VENDOR_PATTERN), F.try_to_date(s, "yyyyMMdd")),
        F.when(s.rlike(ISO_PATTERN), F.try_to_date(s, "yyyy-MM-dd")),
    )


def years_back(as_of: Column | str, years: int) -> Column:
    """``as_of`` minus whole calendar years; 29 February becomes 28 February."""
    return F.add_months(_col(as_of), -12 * years)


def as_date(value) -> Column:
    """A literal date from ``yyyy-MM-dd`` text, a ``datetime.date`` or a Column."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def date_bounds(day: Column | str, years: int = 3, days: int = 365) -> dict[str, Column]:
    """Vendor-format (``yyyyMMdd``) bounds around ``day``: the next day, ``years``
    calendar years back and ``days`` days back."""
    d = _col(day)
    return {
        "next_day": F.date_format(F.date_add(d, 1), "yyyyMMdd"),
        "years_back": F.date_format(years_back(d, years), "yyyyMMdd"),
        "days_back": F.date_format(F.date_sub(d, days), "yyyyMMdd"),
    }
