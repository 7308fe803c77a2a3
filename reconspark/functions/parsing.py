"""Value rules for dirty codes, numbers and dates.

All expressions are null-safe and never raise under ANSI mode: a value that
does not meet its rule becomes null, one value at a time, so a single bad
value never spoils a column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared ranges of the unsigned code columns.
UINT16_MAX = 65535
UINT32_MAX = 4294967295

# Whole-number text, optionally followed by a fraction of zeros ("27", "27.0").
WHOLE_NUMBER_PATTERN = r"^[0-9]+(\.0+)?$"
# The same, with the digits as its first group.
WHOLE_NUMBER_DIGITS = r"^([0-9]+)(?:\.0+)?$"
# Optionally signed decimal numeral with '.' as decimal mark.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Day or day-and-time text in ISO form.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_in_range(c, upper: int, cast: str = "int") -> Column:
    """A numeric code kept when it lies in 0..upper, else null."""
    c = _col(c)
    return F.when(c.between(0, upper), c.cast(cast))


def uint16(c) -> Column:
    return code_in_range(c, UINT16_MAX, "int")


def uint32(c) -> Column:
    return code_in_range(c, UINT32_MAX, "bigint")


def is_whole_number_text(c) -> Column:
    return F.regexp_like(_col(c), F.lit(WHOLE_NUMBER_PATTERN))


def whole_number_text(c, upper: int, cast: str = "bigint") -> Column:
    """Integer of whole-number text (zero fraction allowed) within 0..upper, else null.

    '27' and '27.0' give 27; '5.9', '-1', '1,0', 'N/D', '' and out-of-range
    values give null.
    """
    value = F.regexp_extract(_col(c), WHOLE_NUMBER_DIGITS, 1).try_cast("bigint")
    return F.when(value.between(0, upper), value.cast(cast))


def uint16_text(c) -> Column:
    return whole_number_text(c, UINT16_MAX, "int")


def uint32_text(c) -> Column:
    return whole_number_text(c, UINT32_MAX, "bigint")


def leading_iso_day(c) -> Column:
    """Date of a valid leading yyyy-MM-dd, else null ('2023-02-30', '2024/01/05' give null)."""
    c = _col(c)
    return F.when(
        F.regexp_like(c, F.lit(ISO_DAY_PATTERN)),
        F.substring(c, 1, 10).try_cast("date"),
    )


def iso_timestamp_text(c) -> Column:
    """TIMESTAMP_NTZ of yyyy-MM-dd or yyyy-MM-dd'T'HH:mm:ss[.fraction] text, else null."""
    c = _col(c)
    return F.when(
        F.regexp_like(c, F.lit(ISO_TIMESTAMP_PATTERN)),
        c.try_cast("timestamp_ntz"),
    )


def decimal_text(c) -> Column:
    """Double of an optionally signed decimal numeral ('27', '27.0', '-1'), else null."""
    c = _col(c)
    return F.when(F.regexp_like(c, F.lit(DECIMAL_PATTERN)), c.try_cast("double"))
