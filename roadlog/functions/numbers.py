"""Number parsing column functions.

ANSI mode makes ``cast`` throw on bad text, and ``try_cast`` accepts forms
such as ``NaN`` or ``1d``; the patterns below decide what counts as a number
before any cast runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlog.functions.text import _col, strip_ws

# A finite decimal: optional sign, digits with an optional fraction,
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+$"


def parse_number(c) -> Column:
    """Stripped text that is a finite decimal number -> double, else null."""
    s = strip_ws(_col(c))
    value = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    # An exponent can overflow to infinity; that is not a finite number.
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_digits(c) -> Column:
    """Digits-only text (after stripping) -> bigint, else null."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(DIGITS_PATTERN), s.try_cast("bigint"))


def parse_count(c) -> Column:
    """Injury and death counts: digits-only text -> bigint, anything else 0."""
    return F.coalesce(parse_digits(c), F.lit(0).cast("bigint"))


def parse_age(c) -> Column:
    """A person's age when it is digits only with value 0 to 120, else null."""
    v = parse_digits(c)
    return F.when((v >= 0) & (v <= 120), v)
