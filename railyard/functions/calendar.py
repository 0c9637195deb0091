"""Calendar expressions: weekday names and numbers, month names, hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first (Monday is weekday number 0).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Short English month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def weekday_num(date: Column) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(date)


def day_name(date: Column) -> Column:
    """Full English weekday name of a date."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.weekday(date) + 1)


def is_weekend(date: Column) -> Column:
    """1 on Saturday and Sunday, else 0; null for a null date."""
    return (F.weekday(date) >= 5).cast("int")


def month_name(month: Column) -> Column:
    """Short month name for a month number 1 to 12, null otherwise."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.when(month.between(1, 12), F.element_at(names, month.cast("int")))


def hour_of(hhmm: Column) -> Column:
    """The hour of an ``HH:MM`` text, null when the text is null or malformed."""
    return F.substring_index(hhmm, ":", 1).try_cast("int")
