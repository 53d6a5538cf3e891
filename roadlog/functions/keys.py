"""Merge keys that tie crashes, vehicles and persons together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlog.functions.text import _col, is_blank


def composite_key(*cols) -> Column:
    """``{a}_{b}``; a missing part prints as ``nan`` (``4000253_nan``)."""
    return F.concat_ws("_", *[F.coalesce(_col(c), F.lit("nan")) for c in cols])


def sentinel_key(parent, child) -> Column:
    """``{parent}_NULL`` when the child id is null or blank, else ``{parent}_{child}``.

    The child id is used unstripped.  The parent id stays in the key so "no
    vehicle" only matches "no vehicle" within the same crash, and the keys of
    different crashes never collide on one partition.
    """
    child = _col(child)
    tail = F.when(is_blank(child), F.lit("NULL")).otherwise(child)
    return F.concat(F.coalesce(_col(parent), F.lit("nan")), F.lit("_"), tail)
