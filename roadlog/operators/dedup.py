"""Order-dependent de-duplication over the arrival order ``_seq``.

"First" and "last" delivery are decided by ``_seq`` (never by
``dropDuplicates``, whose survivor is arbitrary).  A null key is one group.

The keep-one operators are ``row_number() == 1`` windows: Catalyst turns
them into a partial ``WindowGroupLimit`` before the shuffle, so even a key
that holds a third of all rows sends at most one row per map task across
the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def keep_one(df: DataFrame, keys, order_by, keep: str = "first",
             drop_null_keys: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (``first``) or largest
    (``last``) ordering value.  Rows sharing the ordering value must be copies."""
    keys = _keys(keys)
    order = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    order = [o.asc() for o in order] if keep == "first" else [o.desc() for o in order]
    if drop_null_keys:
        df = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def keep_first(df: DataFrame, keys="collision_id", order_by="_seq") -> DataFrame:
    """Earliest delivery per key (the analysis notebook's rule)."""
    return keep_one(df, keys, order_by, "first")


def keep_last(df: DataFrame, keys="collision_id", order_by="_seq",
              drop_null_keys: bool = False) -> DataFrame:
    """Latest delivery per key; the whole later row wins, nulls included."""
    return keep_one(df, keys, order_by, "last", drop_null_keys)


def upsert(existing: DataFrame, batch: DataFrame, keys="collision_id",
           order_by="_seq") -> DataFrame:
    """Merge a batch into loaded rows: per key the latest row replaces the
    earlier one whole.  Usable from ``foreachBatch``."""
    return keep_last(existing.unionByName(batch, allowMissingColumns=True), keys, order_by)


def duplicate_rows(df: DataFrame, keys, count_col: str | None = None) -> DataFrame:
    """Every copy of every key that occurs on more than one row.

    Nulls count as one key.  The repeat count comes from an aggregate with
    map-side combining, joined back on the key, so a hot key is never
    gathered into a single window partition.
    """
    keys = _keys(keys)
    counts = (df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
              .agg(F.count(F.lit(1)).alias("__copies")).where("__copies > 1"))
    cond = [df[k].eqNullSafe(counts[f"__k{i}"]) for i, k in enumerate(keys)]
    if count_col is None:
        return df.join(counts, cond, "left_semi")
    return df.join(counts, cond, "inner").select(*[df[c] for c in df.columns],
                                                 counts["__copies"].alias(count_col))


def page_duplicate_flags(df: DataFrame, key: str = "collision_id",
                         page_col: str = "_page") -> DataFrame:
    """Adds ``within_page`` and ``seen_earlier`` to every row.

    ``within_page``: another row on the same page has the same key (null
    matches null there).  ``seen_earlier``: the key is non-null and appears
    on a smaller page.  Both come from aggregates joined back, so the rows of
    a hot key are never gathered in one task.  There are about as many flags as
    rows, so they are shuffled and never sent through Spark's driver.
    """
    per_page = df.groupBy(F.col(key).alias("__k"), F.col(page_col).alias("__p")).agg(
        F.count(F.lit(1)).alias("__n"))
    first_page = (df.where(F.col(key).isNotNull())
                  .groupBy(F.col(key).alias("__fk")).agg(F.min(page_col).alias("__first_page")))
    flags = (per_page.join(first_page.hint("merge"), per_page["__k"] == first_page["__fk"], "left")
             .select("__k", "__p", (F.col("__n") > 1).alias("within_page"),
                     F.coalesce(F.col("__first_page") < F.col("__p"), F.lit(False))
                     .alias("seen_earlier")))
    joined = df.join(flags.hint("merge"), df[key].eqNullSafe(flags["__k"]) & (df[page_col] == flags["__p"]), "left")
    return joined.drop("__k", "__p")


def page_duplicate_audit(df: DataFrame, key: str = "collision_id",
                         page_col: str = "_page") -> DataFrame:
    """Rows repeated inside their page or whose key came on an earlier page.

    A row alone on its page is not reported when only a later page repeats it.
    """
    return page_duplicate_flags(df, key, page_col).where("within_page OR seen_earlier")


def repeated_or_loaded(records: DataFrame, loaded: DataFrame, key: str = "collision_id",
                       page_col: str = "_page") -> DataFrame:
    """:func:`page_duplicate_audit` of new records, where keys in ``loaded`` count as seen earlier.

    Only keys of ``records`` are looked up.  Keys are shuffled and never sent through Spark's driver.
    """
    asked = records.select(F.col(key).alias("__asked")).distinct()
    known = loaded.select(F.col(key).alias("__known"))
    known = known.join(asked.hint("merge"), known["__known"] == asked["__asked"], "left_semi").distinct()
    flags = page_duplicate_flags(records, key, page_col)
    return (flags.join(known.hint("merge"), flags[key] == known["__known"], "left")
            .withColumn("seen_earlier", F.col("seen_earlier") | F.col("__known").isNotNull())
            .drop("__known").where("within_page OR seen_earlier"))
