"""Connected components: which nodes a chain of links ties together.

Links are drawn towards the smallest node in two alternating steps until every
node hangs on the smallest one of its component.  Each pair of steps shortens
chains to a fraction, so even one long chain takes few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.session import run_dir


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) with the smallest node that ``a`` touches, itself included."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.join(smallest, "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    return _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    found = _towards_smallest(links)
    hung = found.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return hung.where("a <> b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node of each linked node's component, as (``node``, ``component``).

    ``links`` holds pairs of comparable ids, in either order; pairs of a node with
    itself and pairs with a null say nothing and are ignored, so a node without any
    other link is not in the result.  Each round is written to the shared folder, so
    that losing an executor never repeats earlier rounds.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "connected_components")
    pairs = links.dropna(subset=[a, b]).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now = pairs.where("a <> b")
    before, rounds = None, 0
    while True:
        path = f"{folder}/round={rounds}"
        (now.distinct() if rounds == 0 else _small_star(_large_star(now))).write.parquet(path)
        now = spark.read.parquet(path)
        # Links only ever change by pointing to smaller nodes.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.toDF("node", "component").unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, rounds = state, rounds + 1
