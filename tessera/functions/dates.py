"""Date expressions: strict parsing, completed calendar years, elapsed hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a date: exactly four digits, dash, two digits, dash, two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` text into a DATE, or null.

    Null unless the text is exactly in that shape and names a real calendar
    date (29 February only in leap years).  No trimming: padded text is null.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def completed_years(earlier, later) -> Column:
    """Whole calendar years from ``earlier`` to ``later``.

    The year difference, less one when the later date's (month, day) comes
    before the earlier's.  A 29 February date is therefore reached on
    1 March in other years.
    """
    a, b = _col(earlier), _col(later)
    before = (F.month(b) < F.month(a)) | (
        (F.month(b) == F.month(a)) & (F.dayofmonth(b) < F.dayofmonth(a)))
    return (F.year(b) - F.year(a) - F.when(before, 1).otherwise(0)).cast("int")


def elapsed_hours(start, end) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative when end is earlier).

    Uses whole microseconds, exact for TIMESTAMP_NTZ and zone-independent.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(MICROS_PER_HOUR)


# Microseconds in one hour.
MICROS_PER_HOUR = 3.6e9


def elapsed_micros(start, end) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
