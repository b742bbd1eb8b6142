"""Parsing of hand-kept tracker cells, all as native Spark expressions.

Tracker cells are free text: blanks, padding, commas in numbers and several date
spellings. Every helper here is a pure ``Column -> Column`` function so that the
cleaning runs inside whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.config import MONEY

# Date spellings accepted in the cheque tracker, tried in this order.
CHEQUE_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "d-MMM-yyyy")
# Date spellings accepted in the credit collection tracker.
CREDIT_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")


def blank_to_empty(c: Column) -> Column:
    """A NULL cell reads as an empty one."""
    return F.coalesce(c, F.lit(""))


def _digits(c: Column) -> Column:
    return F.regexp_replace(blank_to_empty(c), "[^0-9]", "")


def digits_number(c: Column) -> Column:
    """All digits of the cell read as one whole number; no digits gives 0.

    ``3 days`` is 3, ``2-3 days`` is 23, ``1,234.50`` is 123450. A digit run too long
    for a bigint gives NULL (see :func:`digits_overflow`).
    """
    d = _digits(c)
    return F.when(d == "", F.lit(0).cast("bigint")).otherwise(d.try_cast("bigint"))


def digits_overflow(c: Column) -> Column:
    """True when the cell's digit run does not fit a bigint."""
    d = _digits(c)
    return (d != "") & d.try_cast("bigint").isNull()


def money_text(c: Column) -> Column:
    """Commas removed and outer spaces trimmed; '' when the cell is blank."""
    return F.trim(F.regexp_replace(blank_to_empty(c), ",", ""))


def decimal_text(c: Column, dtype: str = MONEY) -> Column:
    """Cell read as a signed decimal after removing commas; NULL if blank or unreadable.

    An exponent, as in ``5E3``, makes a cell unreadable: trackers hold such text by mistake."""
    t = money_text(c)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), t.try_cast(dtype))


def fit_money(c: Column) -> Column:
    """An amount as money; one too large for the type stays at the largest that fits.

    A mistyped cell then inflates its own store's figures only, and a debt never turns NULL."""
    most = F.lit("9999999999999999.99").cast(MONEY)
    return F.when(c > most, most).when(c < -most, -most).otherwise(c.try_cast(MONEY))


def parse_date_text(c: Column, formats: Sequence[str] = CHEQUE_DATE_FORMATS) -> Column:
    """First format that reads the whole cell, as a date; NULL when none does.

    Formats carrying a time of day keep only the date part.
    """
    tries = []
    for fmt in formats:
        if "H" in fmt:
            tries.append(F.to_date(F.try_to_timestamp(c, F.lit(fmt))))
        else:
            tries.append(F.try_to_date(c, fmt))
    return F.coalesce(*tries)
