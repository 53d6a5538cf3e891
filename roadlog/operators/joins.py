"""Equi-joins between parent and child tables, and their cardinality guards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.operators.folding import fold, folded_columns, unfold


class CardinalityError(ValueError):
    """A join key that must be unique on the left side repeats."""


def key_violations(df: DataFrame, keys) -> DataFrame:
    """Key values that occur on more than one row (null counts as one value),
    with their number of rows in ``copies``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def require_unique(df: DataFrame, keys, what: str = "join") -> None:
    """Raise :class:`CardinalityError` when a key repeats.

    This runs as its own action on the key columns only, so it cannot be
    pruned away by the optimizer the way an unused assertion column can.
    """
    bad = key_violations(df, keys)
    sample = bad.take(5)
    if sample:
        raise CardinalityError(f"{what}: left join key repeats, e.g. {[r.asDict() for r in sample]}")


def hot_keys(children: DataFrame, key: str, share: float = 1 / 2000) -> list[tuple]:
    """Child keys holding at least ``share`` of all child rows, with their
    row counts.  At most ``1 / share`` keys can qualify, so the list is
    bounded whatever the data size."""
    total = children.count()
    if total == 0:
        return []
    threshold = max(2, int(total * share))
    counts = children.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    hot = counts.where(F.col("__n") >= threshold).collect()
    return [(r["__k"], r["__n"], threshold) for r in hot]


def attach_children(parent: DataFrame, children: DataFrame, parent_key: str,
                    child_key: str, null_safe: bool = False,
                    drop_child_key: bool = False, hot_share: float = 1 / 2000,
                    shuffled: bool = False) -> DataFrame:
    """Left join of a parent table (one row per key) to its children.

    Every parent appears once per matching child, or once with null child
    columns when it has none; children without a parent are dropped.  The
    parent and child columns must not clash except for the keys.

    Skew: a parent key whose children exceed ``hot_share`` of all child
    rows (one crash may hold a third of all persons) is salted.  Its
    children are spread over ``ceil(rows / (share * total))`` salts by a
    hash of the whole row, and its parent row is repeated once per salt, so
    the key's work is split over that many tasks.  Salted copies of a hot
    parent that meet no child are dropped afterwards (a hot key always has
    children), which keeps the result exactly that of the plain left join.
    The list of hot keys is bounded by ``1 / hot_share`` and is broadcast.
    With ``shuffled`` the children never are, however small Spark takes them to be.
    """
    child_cols = [c for c in children.columns if not (drop_child_key and c == child_key)]
    out_cols = parent.columns + child_cols
    hot = hot_keys(children, child_key, hot_share)

    def matches(pk, ck):
        return pk.eqNullSafe(ck) if null_safe else pk == ck

    def side(df):
        return df.hint("merge") if shuffled else df

    if not hot:
        joined = parent.join(side(children), matches(parent[parent_key], children[child_key]), "left")
        return joined.select(*[parent[c] for c in parent.columns], *[children[c] for c in child_cols])

    spark = parent.sparkSession
    key_type = dict(children.dtypes)[child_key]
    salts = spark.createDataFrame(
        [(k, max(1, -(-n // t))) for k, n, t in hot], f"__hk {key_type}, __salts int")
    salts = F.broadcast(salts)
    # A row's own id spreads a hot key evenly and needs no other column to be read.
    spread = [c for c in ("_seq", "unique_id") if c in children.columns] or children.columns
    kids = children.join(salts, matches(children[child_key], salts["__hk"]), "left")
    kids = kids.withColumn("__salt", F.when(F.col("__salts").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*spread), F.col("__salts"))))
    kids = kids.select(*[children[c] for c in children.columns], "__salt",
                       F.lit(True).alias("__child"))
    parents = parent.join(salts, matches(parent[parent_key], salts["__hk"]), "left")
    parents = parents.select(*[parent[c] for c in parent.columns],
                             F.col("__salts").isNotNull().alias("__hot"),
                             F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__salts"), F.lit(1)) - 1))
                             .alias("__psalt"))
    cond = matches(parents[parent_key], kids[child_key]) & (parents["__psalt"] == kids["__salt"])
    joined = parents.join(side(kids), cond, "left")
    kept = joined.where(~F.col("__hot") | F.col("__child").isNotNull())
    return kept.select(*[parents[c] for c in parent.columns], *[kids[c] for c in child_cols]) \
        .select(*out_cols)


def attach_whole_children(parent: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                          null_safe: bool = False, drop_child_key: bool = False) -> DataFrame:
    """:func:`attach_children` for callers that use every column; rows move folded.

    Spark takes a folded row for a short one, so the children are kept from being broadcast.
    """
    joined = attach_children(fold(parent, [parent_key], "__parent_texts"), fold(children, [child_key], "__child_texts"),
                             parent_key, child_key, null_safe=null_safe, drop_child_key=drop_child_key, shuffled=True)
    joined = unfold(joined, folded_columns(parent, [parent_key]), "__parent_texts")
    joined = unfold(joined, folded_columns(children, [child_key]), "__child_texts")
    return joined.select(*parent.columns, *[c for c in children.columns if not (drop_child_key and c == child_key)])


def already_seen(batch: DataFrame, existing: DataFrame, key: str = "collision_id",
                 existing_key: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose non-null key is already in ``existing``.

    A semi join: each batch row appears once however often its key repeats
    in ``existing``; null keys never match.
    """
    existing_key = existing_key or key
    keys = existing.select(F.col(existing_key).alias("__seen")).where("__seen IS NOT NULL")
    return batch.join(keys, batch[key] == keys["__seen"], "left_semi")
