"""Combining multi-valued columns (contributing factors, vehicle types)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlog.functions.text import _col, strip_ws

# Placeholders the ETL drops, compared case-insensitively after stripping.
ETL_PLACEHOLDERS = ("unspecified", "nan")
# Values the analysis notebook drops, compared exactly, without stripping.
NOTEBOOK_PLACEHOLDERS = ("", "Unspecified", "unspecified", "nan")


def cleaned_factors(*cols) -> Column:
    """Array of stripped values in column order, without null, blank,
    ``unspecified`` or ``nan`` in any case; repeats keep their first place."""
    stripped = F.transform(F.array(*[_col(c) for c in cols]), lambda x: strip_ws(x))
    kept = F.filter(stripped, lambda x: x.isNotNull() & (x != "")
                    & ~F.lower(x).isin(*ETL_PLACEHOLDERS))
    return F.array_distinct(kept)


def combine_to_string(*cols) -> Column:
    """The ETL's combined factor text: :func:`cleaned_factors` joined with
    ``", "``; ``''`` (never null) when nothing remains."""
    return F.array_join(cleaned_factors(*cols), ", ")


def pack_clean(*cols) -> Column:
    """The notebook's combined list: values in column order, dropping null,
    ``''``, ``Unspecified``, ``unspecified`` and ``nan`` exactly, repeats
    keeping their first place (case-sensitive); ``[]`` when none remain."""
    packed = F.filter(F.array(*[_col(c) for c in cols]),
                      lambda x: x.isNotNull() & ~x.isin(*NOTEBOOK_PLACEHOLDERS))
    return F.array_distinct(packed)
