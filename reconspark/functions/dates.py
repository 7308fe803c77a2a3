"""Calendar expressions: serial day numbers, labels and weekday arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial day numbers count days from this date (2016-01-01 is 42370).
SERIAL_EPOCH = "1899-12-30"

# Month names used in the month folder label, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# 1970-01-05 was a Monday; unix_date() of it is 4.
_MONDAY_UNIX_DAY = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_serial(c) -> Column:
    """Days from 1899-12-30 to the date, as INT (no 16-bit wrap; negative before the epoch)."""
    return F.datediff(_col(c), F.lit(SERIAL_EPOCH).cast("date")).cast("int")


def serial_key(day, business_id) -> Column:
    """Display key: serial day number followed by the business id, no separator."""
    return F.concat(date_serial(day).cast("string"), _col(business_id).cast("string"))


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def is_weekend(c) -> Column:
    """Saturday or Sunday (Spark's weekday(): Monday 0 .. Sunday 6)."""
    return F.weekday(_col(c)) >= 5


def weekdays_through(c) -> Column:
    """Monday-to-Friday days from a fixed Monday epoch up to and including the date."""
    n = F.unix_date(_col(c)) - F.lit(_MONDAY_UNIX_DAY)
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)) + 1, F.lit(5))


def weekdays_between(start, end) -> Column:
    """Monday-to-Friday days in the inclusive range start..end (0 when start > end)."""
    start, end = _col(start), _col(end)
    n = weekdays_through(end) - weekdays_through(F.date_sub(start, 1))
    return F.greatest(n, F.lit(0)).cast("int")


def iso_day(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def month_label(c, names=MONTH_NAMES) -> Column:
    """Two-digit month, '_' and the month's name from ``names``: '03_March'."""
    c = _col(c)
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.month(c))
    return F.concat(F.date_format(c, "MM"), F.lit("_"), name)


def month_last_day(c) -> Column:
    return F.dayofmonth(F.last_day(_col(c)))
