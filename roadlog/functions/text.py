"""Text clean-up column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: every code point for which
# str.isspace() holds (all of them lie below U+3001).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Removes white space from both ends, as Python's ``str.strip()`` does
    (Spark's one-argument ``trim`` strips only spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Null for empty text, the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def norm_upper(c) -> Column:
    """Stripped, upper-cased text; empty becomes null (boroughs, street names)."""
    return blank_to_null(F.upper(strip_ws(c)))


def norm_lower(c) -> Column:
    """Stripped, lower-cased text; empty becomes null (vehicle types)."""
    return blank_to_null(F.lower(strip_ws(c)))


def norm_stripped(c) -> Column:
    """Stripped text; empty becomes null (ZIP codes)."""
    return blank_to_null(strip_ws(c))


def is_blank(c) -> Column:
    """True when the value is null or empty after stripping white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")
