"""Splitting documents into even shards that keep linked documents together.

Balanced label propagation: large groups start together, filling one shard after
another, and other documents in random shards.  Round by round they move to the
shard where most of the documents they are linked with are, among those whose
quotas still have room.  Links are given as groups (document, group), so a
group of n documents costs n rows, not n squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.llm.staging import stage, table
from roadlog.operators.ordering import running_sum

SHARDS = 8
ROUNDS = 6
#: Groups are let into a shard in this many lots, by hash.
LOTS = 64


def _share(*cols, parts: int = 1 << 20):
    """A fixed pseudo-random number in [0, 1) for the values of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(parts)) / F.lit(float(parts))


def _deal(share: Column, room: list[float]) -> Column:
    """A shard for each ``share`` in [0, 1): each shard takes a part as wide as its room."""
    dealt = F.lit(len(room) - 1)
    for s in range(len(room) - 2, -1, -1):
        part = sum(room[:s + 1]) / sum(room) if sum(room) else (s + 1) / len(room)
        dealt = F.when(share < part, F.lit(s)).otherwise(dealt)
    return dealt


def place_large(sizes: dict, quota: float, shards: int) -> tuple[list[tuple], list[float]]:
    """Parts (home, from, to, shard) of the groups ``sizes``, largest first, and the room left.

    A group goes to the fullest shard that can hold it.  If none can, it fills the
    emptiest one and goes on with the rest.
    """
    room, parts = [float(quota)] * shards, []
    for home, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        left = size
        while left > 1e-6:
            fits = [s for s in range(shards) if room[s] >= left]
            s = min(fits, key=lambda s: (room[s], s)) if fits else max(range(shards), key=lambda s: (room[s], -s))
            taken = min(left, room[s])
            if taken <= 1e-6:  # all shards are full but for rounding
                taken = left
            parts.append((home, 1 - left / size, 1 - (left - taken) / size, s))
            room[s] = max(0.0, room[s] - taken)
            left -= taken
    return parts, room


def propagate(links: DataFrame, quota: float, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Shard of every linked row of ``links`` (row, group).

    ``quota`` is the number of rows a shard may take.  Groups larger than a lot
    are placed first, so one larger than a quota takes as few shards as can hold
    it.  Per round the groups count their members by shard, each row picks the
    shard with most votes, and each shard lets in whole lots of groups until its
    quota is reached, of the last lot a fitting share of the rows.  Rows that a
    full shard refused vote among the others in the next round.  Ends when no
    row wants to move, or after ``rounds``.
    """
    links = links.select("row", "group")
    labels = links.groupBy("row").agg(F.min("group").alias("home"))
    labels = stage(labels, "shard_homes")
    large = labels.groupBy("home").count().where(F.col("count") > quota / LOTS).collect()
    parts, room = place_large({r["home"]: r["count"] for r in large}, quota, shards)
    kind = labels.schema["home"].dataType.simpleString()
    parts = links.sparkSession.createDataFrame(parts, f"home {kind}, low double, high double, first int")
    start = _share("row", F.lit("start"))
    labels = (labels.withColumn("start", start)
              .join(F.broadcast(parts.withColumnRenamed("home", "large")),
                    F.expr("home = large and start >= low and start < high"), "left")
              .select("row", "home", F.coalesce("first", _deal(F.col("start"), room)).cast("int").alias("shard")))
    labels = stage(labels, "shard_labels")
    full = {s for s in range(shards) if room[s] < 1}
    for k in range(rounds):
        placed = links.join(labels, "row")
        votes = placed.groupBy("group", "shard").agg(F.count("*").alias("votes"))
        wishes = (links.join(votes, "group").groupBy("row", "shard").agg(F.sum("votes").alias("votes"))
                  .join(labels.select("row", "home", F.col("shard").alias("now")), "row")
                  .where((F.col("shard") == F.col("now")) | ~F.col("shard").isin(*full))
                  .withColumn("wish", F.struct("votes", F.xxhash64("home", "shard").alias("tie"), "shard"))
                  .groupBy("row", "home", "now").agg(F.max("wish").alias("wish"))
                  .select("row", "home", "now", F.col("wish.shard").alias("wish"),
                          F.pmod(F.xxhash64("home", F.lit(k)), F.lit(LOTS)).alias("lot")))
        wishes = stage(wishes, "shard_wishes")
        demand = wishes.groupBy("now", "wish", "lot").count().collect()
        if not any(r["now"] != r["wish"] for r in demand):
            break
        admitted = [(s, lot, share) for s in range(shards) for lot, share in _admit(demand, s, quota)]
        full = {s for s in range(shards) if _room(demand, s, quota) < 1}
        admitted = links.sparkSession.createDataFrame(admitted, "wish int, lot long, share double")
        moved = (wishes.join(F.broadcast(admitted), ["wish", "lot"], "left")
                 .withColumn("shard", F.when(_share("row", F.lit(k)) < F.coalesce("share", F.lit(0.0)),
                                             F.col("wish")).otherwise(F.col("now"))))
        labels = stage(moved.select("row", "home", "shard"), "shard_labels")
    return labels.select("row", "shard")


def _room(demand: list, shard: int, quota: float) -> float:
    """What is left of a quota if all rows that wish for ``shard`` are in it."""
    return quota - sum(r["count"] for r in demand if r["wish"] == shard)


def _admit(demand: list, shard: int, quota: float) -> list[tuple[int, float]]:
    """Share of each lot that ``shard`` lets in; its own rows stay."""
    room = quota - sum(r["count"] for r in demand if r["now"] == shard and r["wish"] == shard)
    lots: dict[int, int] = {}
    for r in demand:
        if r["wish"] == shard and r["now"] != shard:
            lots[r["lot"]] = lots.get(r["lot"], 0) + r["count"]
    shares = []
    for lot, rows in sorted(lots.items(), key=lambda x: (x[1], x[0])):
        share = max(0.0, min(1.0, room / rows))
        shares.append((lot, share))
        room -= rows * share
    return shares


def balanced_shards(rows: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows`` (staged: row, group, ...).

    Rows with equal ``group`` are linked; a null group links nothing.  Shard
    sizes differ by at most one row: after the propagation, rows are lined up by
    shard and cut into equal runs.  Unlinked rows stand at both ends of each
    shard's run, so the small shifts of a cut rarely part a group.
    """
    total = rows.count()
    sizes = rows.where(F.col("group").isNotNull()).groupBy("group").count()
    links = stage(rows.join(sizes.where("count > 1"), "group", "left_semi").select("row", "group"),
                  "shard_links")
    labels = propagate(links, total / shards, shards, rounds)
    held = {r["shard"]: r["count"] for r in labels.groupBy("shard").count().collect()}
    gaps = [max(0.0, total / shards - held.get(s, 0)) for s in range(shards)]
    # Unlinked rows fill the shards up: each takes a part of [0, 1) as wide as its gap.
    lined = (rows.join(labels, "row", "left")
             .withColumn("zone", F.when(F.col("shard").isNotNull(), 1)
                         .when(_share("row", F.lit("side")) < 0.5, 0).otherwise(2))
             .withColumn("shard", F.coalesce("shard", _deal(_share("row"), gaps))))
    order = [F.col(c) for c in ("shard", "zone", "group", "row")]
    lined = running_sum(lined, order, name="place")
    place = F.col("place") - 1
    shard = F.floor(place * shards / F.lit(max(total, 1))).cast("int")
    return (lined.withColumn("shard", shard)
            .withColumn("slot", (place - F.ceil(F.col("shard") * F.lit(total) / shards)).cast("long"))
            .drop("zone", "place"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by at most one.

    Documents with equal texts are linked.  ``size`` is the text's bytes plus
    one; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, root, "documents").select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("group"))
    placed = balanced_shards(stage(rows, "shard_rows"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
