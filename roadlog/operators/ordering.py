"""Sorting, previews, top-k and positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlog.session import shared_dir


def sort_rows(df: DataFrame, col: str, desc: bool = False, nulls: str | None = None) -> DataFrame:
    """Sort on one column; ``nulls`` is ``'first'``, ``'last'`` or None for
    Spark's default (first ascending, last descending)."""
    c = F.col(col)
    if desc:
        c = {"first": c.desc_nulls_first(), "last": c.desc_nulls_last()}.get(nulls, c.desc())
    else:
        c = {"first": c.asc_nulls_first(), "last": c.asc_nulls_last()}.get(nulls, c.asc())
    return df.orderBy(c)


def head_rows(df: DataFrame, n: int = 5, order_by: str = "_seq") -> DataFrame:
    """The first ``n`` rows in arrival order (a top-n, not a full sort)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def top_k(df: DataFrame, order_by: list[Column], k: int = 1, offset: int = 0) -> DataFrame:
    """Rows ``offset .. offset+k-1`` of a sort (plans as a bounded top-n)."""
    return df.orderBy(*order_by).offset(offset).limit(k)


def running_sum(df: DataFrame, order_by: list[Column], value: Column | None = None,
                name: str = "running") -> DataFrame:
    """Running total of ``value`` (or a running row count) in sort order,
    without a single-partition window.

    The table is range partitioned by the sort; each partition sums its own
    rows and adds the total of the partitions before it, taken from a
    per-partition aggregate (one row per partition, broadcast).  The sorted
    rows are checkpointed first so both passes see the same partitioning.
    """
    value = F.lit(1) if value is None else value
    shared_dir(df.sparkSession)
    sorted_df = (df.withColumn("__v", value).orderBy(*order_by)
                 .withColumn("__part", F.spark_partition_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    sizes = sorted_df.groupBy("__part").agg(F.sum("__v").alias("__n"))
    offsets = sizes.select(
        "__part",
        F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("__before"))
    local = Window.partitionBy("__part").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = sorted_df.withColumn("__local", F.sum("__v").over(local))
    return (numbered.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.coalesce(F.col("__before"), F.lit(0)) + F.col("__local"))
            .drop("__part", "__before", "__local", "__v"))


def with_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Number the rows 1..n in sort order (see :func:`running_sum`)."""
    return running_sum(df, order_by, None, name)
