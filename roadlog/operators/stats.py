"""Exact order statistics computed without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlog.operators.ordering import running_sum


def _ranked(df: DataFrame, key: str, value: str) -> DataFrame:
    """Distinct values of each ``key`` with their places among its ``__n`` sorted values:
    from ``__lo``, counted from 0, up to but without ``__hi``."""
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(key, value).agg(F.count(F.lit(1)).alias("__c")))
    cum = running_sum(counted, [F.col(key).asc(), F.col(value).asc()], F.col("__c"), "__cum")
    starts = cum.groupBy(key).agg(F.min(F.col("__cum") - F.col("__c")).alias("__start"),
                                  F.sum("__c").alias("__n"))
    return cum.join(starts, key).select(
        key, value, (F.col("__cum") - F.col("__start")).alias("__hi"),
        (F.col("__cum") - F.col("__start") - F.col("__c")).alias("__lo"), "__n")


def exact_medians(df: DataFrame, key: str, value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values
    for an even count); nulls are ignored.

    Values are first counted per (key, value), which spreads a hot key over
    many tasks.  The counted pairs are then globally sorted by (key, value)
    with a running count (range partitioned, so one key's values can span
    several partitions), and the one or two middle values are picked by
    rank.  No step holds a whole group in memory.
    """
    ranked = _ranked(df, key, value)
    lo_rank = F.floor((F.col("__n") + 1) / 2)
    hi_rank = F.floor(F.col("__n") / 2) + 1
    picks = ranked.where(((F.col("__lo") < lo_rank) & (lo_rank <= F.col("__hi")))
                         | ((F.col("__lo") < hi_rank) & (hi_rank <= F.col("__hi"))))
    lo_val = F.when((F.col("__lo") < lo_rank) & (lo_rank <= F.col("__hi")), F.col(value))
    hi_val = F.when((F.col("__lo") < hi_rank) & (hi_rank <= F.col("__hi")), F.col(value))
    return picks.groupBy(key).agg(((F.max(lo_val) + F.max(hi_val)) / 2).alias(name))


def middle_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """What :func:`median_of_others` needs of each ``key`` with two or more values: column ``middle``."""
    ranked = _ranked(df, key, value).where("__n > 1")
    low, high = F.expr("(__n - 2) div 2"), F.expr("(__n - 1) div 2")
    at = lambda place: F.max(F.when((F.col("__lo") <= place) & (place < F.col("__hi")), F.col(value)))
    return ranked.groupBy(key).agg(F.struct(
        at(low).alias("low"), at(low + 1).alias("above_low"),
        at(high).alias("high"), at(high + 1).alias("above_high")).alias("middle"))


def median_of_others(value: Column, middle: Column) -> Column:
    """Median of a group's values without one ``value`` of it.

    Taking a value out moves every place from its own on up by one, so only the
    values around the middle matter, not the group.
    """
    pick = lambda place: F.when(value > middle[place], middle[place]).otherwise(middle[f"above_{place}"])
    return (pick("low") + pick("high")) / 2
