"""Approximate aggregates with bounded memory: distinct counts (HyperLogLog++),
quantiles (Greenwald-Khanna) and heavy hitters (a frequent-items sketch).

Each sketch is merged map-side and across tasks, so no group is ever
materialised in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.functions import norm_upper, parse_age
from roadlog.plans.current import current_crashes, current_persons
from roadlog.sources import landed


def approx_distinct_streets(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct on-street names with crashes per borough."""
    c = current_crashes(landed.crashes(spark, root), "borough", "on_street_name")
    return (c.groupBy(norm_upper("borough").alias("borough"))
            .agg(F.approx_count_distinct(norm_upper("on_street_name"), rsd).alias("approx_streets")))


def approx_age_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid ages per person type."""
    p = current_persons(landed.persons(spark, root), "person_type", "person_age")
    aged = p.select("person_type", parse_age("person_age").cast("double").alias("age")).where(
        F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.5, 0.9, 0.99], accuracy)
    out = aged.groupBy("person_type").agg(F.count(F.lit(1)).alias("persons"), q.alias("q"))
    return out.select("person_type", "persons", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, tracked: int = 10000) -> DataFrame:
    """Values carrying at least ``share`` of the non-null rows, with estimated counts.

    A frequent-items sketch tracking ``tracked`` items estimates each count
    within a small fraction of the total; values are reported when the
    estimate clears three quarters of the threshold, which keeps every true
    heavy hitter and no value below half the threshold.
    """
    k = int(2 / share) + 1
    agg = df.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {k}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    items = agg.select(F.explode("top").alias("t"), "n")
    return (items.where(F.col("t.count") >= F.col("n") * (0.75 * share))
            .select(F.col("t.item").alias(col), F.col("t.count").cast("bigint").alias("est_crashes")))


def approx_top_streets(spark: SparkSession, root: str) -> DataFrame:
    """Streets carrying at least one percent of all crashes, found with bounded memory."""
    c = current_crashes(landed.crashes(spark, root), "on_street_name")
    return heavy_hitters(c.select(norm_upper("on_street_name").alias("on_street")), "on_street")
