"""Numbers from price text, the bar midpoint and the bar key.

Prices arrive as text. A price is a number only when its trimmed text is a
plain decimal, optionally signed and optionally in exponent form; anything
else (``n/a``, ``-``, ``None``, ``NaN``, ``Infinity``, thousands separators,
Java-style suffixes such as ``1d``) is NULL, as is a value that overflows to
infinity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, optionally with an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS_TEXT = r"^[0-9]+$"

# Midpoints at or beyond this magnitude do not fit DECIMAL(18,4).
MIDPOINT_LIMIT = 1e14


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text) -> Column:
    """DOUBLE from price text, NULL unless it is a finite plain decimal."""
    t = F.trim(_col(text))
    d = t.try_cast("double")
    # The pattern excludes NaN; overflow to infinity is the only non-finite case.
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(d) < F.lit(float("inf"))), d)


def digits_only(text) -> Column:
    """True when the trimmed text is one or more ASCII digits."""
    return F.coalesce(F.trim(_col(text)).rlike(DIGITS_TEXT), F.lit(False))


def midpoint(open_num, close_num) -> Column:
    """Mean of open and close as DECIMAL(18,4).

    The mean is taken in double precision and rounded half away from zero at
    four decimals of the double's shortest text, which is what a double to
    decimal cast does. Results of 1e14 or more in magnitude are NULL.
    """
    m = (_col(open_num) + _col(close_num)) / F.lit(2.0)
    return F.when(F.abs(m) < F.lit(MIDPOINT_LIMIT), m.try_cast("decimal(18,4)"))


def row_key(symbol="symbol", week_from="week_from") -> Column:
    """Bar key: symbol directly followed by the date label; NULL if either is."""
    return F.concat(_col(symbol), _col(week_from))
