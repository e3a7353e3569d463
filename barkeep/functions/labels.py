"""Date labels, months and symbols."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_LABEL_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(week_from="week_from") -> Column:
    """Month of a date label: its first seven characters (``yyyy-MM``)."""
    return F.substring(_col(week_from), 1, 7)


def year_of(week_from="week_from") -> Column:
    """Year of a date label: its first four characters."""
    return F.substring(_col(week_from), 1, 4)


def key_year(pk="pk") -> Column:
    """Year of the date label that ends a bar key; ``other`` for a key that is missing or ends otherwise."""
    year = F.regexp_extract(_col(pk), "([0-9]{4})-[0-9]{2}-[0-9]{2}$", 1)
    return F.when(year != "", year).otherwise(F.lit("other"))


def label_date(week_from="week_from") -> Column:
    """DATE of a ``yyyy-MM-dd`` label that names a real day, else NULL."""
    c = _col(week_from)
    return F.when(c.rlike(DATE_LABEL_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def is_valid_date_label(week_from="week_from") -> Column:
    """True when the label is exactly ``yyyy-MM-dd`` and a real calendar day."""
    return label_date(week_from).isNotNull()


def last_weekday_of_month(d: Column) -> Column:
    """Last Monday-to-Friday day of the month of DATE ``d``."""
    end = F.last_day(d)
    dow = F.dayofweek(end)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 1, F.date_sub(end, 2)).when(dow == 7, F.date_sub(end, 1)).otherwise(end)


def clean_symbol(symbol="symbol") -> Column:
    """Symbol without outer blanks, upper-cased; a venue suffix stays."""
    return F.upper(F.trim(_col(symbol)))
