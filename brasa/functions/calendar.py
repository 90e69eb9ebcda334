"""Calendar fields read in the session time zone, which plans pin to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brasa.functions.text import col_


def iso_weekday(c) -> Column:
    """1 Monday .. 7 Sunday."""
    return (F.weekday(col_(c)) + 1).cast("int")


def sunday_week(c) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first Sunday are week 0."""
    d = col_(c)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def payday(dom: Column) -> Column:
    """Days of the month around the usual pay dates."""
    return dom.isin(1, 2, 14, 15, 16)
