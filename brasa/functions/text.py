"""Text and number repair as Spark column expressions (all JVM-side, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder the point-of-sale exports write for an unknown value.
SENTINEL = "NO_ESPECIFICADO"

# A plain decimal number: optional minus, digits, at most one point.
NUMBER_PATTERN = r"^-?(\d+\.?\d*|\.\d+)$"
# Currency prefix of sol amounts: optional space, s or S, slash, optional point, optional space.
CURRENCY_PREFIX = r"^\s*[sS]/\.?\s*"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_named(c) -> Column:
    """True for a usable name: not null, not empty and not the sentinel."""
    c = col_(c)
    return c.isNotNull() & (c != "") & (c != SENTINEL)


def is_filled(c) -> Column:
    """True for a slot name that is not null and not empty."""
    c = col_(c)
    return c.isNotNull() & (c != "")


def parse_money(c) -> Column:
    """Strip the sol prefix and read the rest as a number; anything else is null."""
    rest = F.trim(F.regexp_replace(col_(c), CURRENCY_PREFIX, ""))
    return F.when(rest.rlike(NUMBER_PATTERN), rest.try_cast("double"))


def repair_number(c) -> Column:
    """Drop every character but digits, '.' and '-', then keep the leading digits[.digits]."""
    kept = F.regexp_replace(col_(c), r"[^0-9.\-]", "")
    lead = F.regexp_extract(kept, r"^[0-9]*\.?[0-9]*", 0)
    return F.when(lead.rlike(r"[0-9]"), lead.try_cast("double"))


def lower_trim(c) -> Column:
    return F.lower(F.trim(col_(c)))
