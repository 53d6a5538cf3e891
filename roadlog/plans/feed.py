"""Later crash deliveries from the feed: scan, merge, replay, rebuild.

The feed delivers pages of JSON crash records after the initial load.  A
record replaces the whole earlier row of its crash ("latest delivery
wins").  Delivery order is: every landed crash row by ``_seq``, then every
feed record by ``_seq`` and then ``_page``.  Keeping, per crash, the row
with the greatest delivery order is associative and commutative, so
merging page by page, in batches, or all at once gives the same table, and
a restarted run that re-applies a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlog import schemas
from roadlog.operators.dedup import keep_last
from roadlog.operators.ordering import running_sum
from roadlog.plans import sql_parts as _q
from roadlog.plans.etl import run_etl, transform_crashes_sql, wide_table_sql
from roadlog.session import run_dir, state_dir
from roadlog.sources import landed
from roadlog.sources.deliveries import DeliveryTable, Progress
from roadlog.sources.json_pages import scan_pages, unreadable_pages

ORDER_COLS = ("__origin", "_seq", "_page")

# A crash row with its delivery order: origin 0 for landed rows, 1 for feed records.
DELIVERY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in schemas.CRASH_COLUMNS]
    + [T.StructField("_seq", T.LongType()), T.StructField("_page", T.LongType()),
       T.StructField("__origin", T.IntegerType())])


def delivery_rows(crashes: DataFrame, records: DataFrame) -> DataFrame:
    """Landed crash rows and feed records with their delivery order."""
    base = crashes.select(*schemas.CRASH_COLUMNS, "_seq", "_page", F.lit(0).alias("__origin"))
    later = records.select(*schemas.CRASH_COLUMNS, "_seq", "_page", F.lit(1).alias("__origin"))
    return base.unionByName(later)


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per collision_id (null ids one group) the row with the greatest
    delivery order, keeping the order columns for later merges."""
    return keep_last(rows, "collision_id", [F.col(c) for c in ORDER_COLS])


def merge_feed(crashes: DataFrame, pages: DataFrame) -> DataFrame:
    """The crash table after all feed pages, in one pass (29 columns)."""
    return latest_rows(delivery_rows(crashes, scan_pages(pages, skip_damaged=True))).select(*schemas.CRASH_COLUMNS)


def loaded_before(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Feed records whose crash was landed or came on an earlier page.

    That depends on the pages alone, not on the batches they are merged in.
    """
    keys = records.select("collision_id").distinct()
    came = F.when(F.col("__origin") == 0, -1).otherwise(F.col("_page"))
    first = (deliveries.join(keys, "collision_id", "left_semi")
             .groupBy("collision_id").agg(F.min(came).alias("__first")))
    return records.join(first, "collision_id").where("__first < _page").drop("__first")


class FeedUpsert:
    """Restartable page-by-page merge of feed pages into the crash table.

    Landed crashes and feed records are appended to a table of deliveries; the latest
    one of each crash is chosen on reading.  Records whose crash was already loaded, and
    pages that could not be read, are logged beside it.  Each batch of pages is noted
    when all of it is written, so a stopped run goes on after the last noted page.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.deliveries = DeliveryTable(spark, f"{folder}/deliveries", DELIVERY_SCHEMA)
        self.seen = DeliveryTable(spark, f"{folder}/seen_log", "collision_id string, _page long, _seq long")
        self.unreadable = DeliveryTable(spark, f"{folder}/unreadable_pages", "page_id long, page_offset long, body string")
        self.progress = Progress(spark, f"{folder}/progress")

    def table(self) -> DataFrame:
        return latest_rows(self.deliveries.rows()).select(*schemas.CRASH_COLUMNS)

    def seen_log(self) -> DataFrame:
        """Feed records whose crash was already loaded, each once."""
        return self.seen.rows().dropDuplicates(["_page", "_seq"]).drop("batch")

    def unreadable_log(self) -> DataFrame:
        return self.unreadable.rows().dropDuplicates(["page_id"]).drop("batch")

    def apply(self, pages: DataFrame, batch: int) -> None:
        """Append the records of some pages and log what is odd about them."""
        records = scan_pages(pages, skip_damaged=True).withColumn("__origin", F.lit(1))
        self.deliveries.append(records, batch)
        deliveries = self.deliveries.rows()
        self.seen.append(loaded_before(deliveries.where((F.col("batch") == batch) & (F.col("__origin") == 1)),
                                       deliveries), batch)
        self.unreadable.append(unreadable_pages(pages), batch)

    def run(self, crashes: DataFrame, pages: DataFrame, pages_per_batch: int | None = None,
            max_batches: int | None = None) -> DataFrame:
        """Merge pending pages in batches of ``pages_per_batch`` (all at once when None),
        stopping after ``max_batches`` batches when given.  Returns the current table."""
        if self.progress.last_page() is None:
            self.deliveries.append(delivery_rows(crashes, crashes.limit(0)), Progress.BEFORE_PAGES)
            self.progress.note(Progress.BEFORE_PAGES)
        for batch, end in self.progress.pending(pages, pages_per_batch, max_batches):
            self.apply(batch, end)
        return self.table()


def current_crash_table(spark: SparkSession, root: str) -> DataFrame:
    """The crash table with every feed page merged, going on where an earlier run stopped."""
    return FeedUpsert(spark, state_dir(spark, "crash_feed", root)).run(
        landed.crashes(spark, root), landed.feed_pages(spark, root))


def crash_feed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Crash table after merging the feed; the merged table is written as Parquet."""
    merged = current_crash_table(spark, root)
    path = f"{run_dir(spark, 'crash_feed_upsert')}/crashes"
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def json_page_scan(spark: SparkSession, root: str) -> DataFrame:
    """Feed pages turned into rows of the crash schema with page and position."""
    return scan_pages(landed.feed_pages(spark, root))


def replay_growth(crashes: DataFrame, key: str = "collision_id") -> DataFrame:
    """Per page, in page order: rows on the page, keys in the accumulated
    table after it, and keys on it that were already present before it.

    Equivalent to replaying the accumulate-and-replace loop page by page,
    but computed from each key's first page: a key is new on its first page
    and a replacement on every later page it appears on.
    """
    rows = crashes.groupBy("_page").agg(F.count(F.lit(1)).alias("rows_in_page"))
    key_pages = crashes.select(F.col(key).alias("__k"), "_page").distinct()
    first = key_pages.groupBy("__k").agg(F.min("_page").alias("__first"))
    flagged = key_pages.join(first, key_pages["__k"].eqNullSafe(first["__k"]), "inner")
    per_page = flagged.groupBy("_page").agg(
        F.count_if(F.col("__first") == F.col("_page")).alias("__new"),
        F.count_if(F.col("__first") < F.col("_page")).alias("replaced"))
    joined = rows.join(per_page, "_page", "inner")
    out = running_sum(joined, [F.col("_page").asc()], F.col("__new"), "keys_after")
    return out.select("_page", "rows_in_page", F.col("keys_after").cast("bigint"), "replaced")


def paged_upsert_replay(spark: SparkSession, root: str) -> DataFrame:
    """Growth of the accumulated crash table after each delivered page."""
    return replay_growth(landed.crashes(spark, root).select("collision_id", "_page"))


def wide_table_after_feed(spark: SparkSession, root: str) -> DataFrame:
    """The wide table rebuilt with the feed merged into the crashes."""
    folder = run_dir(spark, "wide_table_after_feed")
    etl = run_etl(spark, current_crash_table(spark, root), landed.vehicles(spark, root),
                  landed.persons(spark, root), folder=f"{folder}/etl", crashes_deduplicated=True)
    return etl.wide


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REC_FIELDS = ", ".join(f'"{c}": "VARCHAR"' for c in schemas.CRASH_COLUMNS)

JSON_PAGE_SCAN_SQL = f"""
WITH p AS (SELECT page_id, page_offset, from_json(body, '[{{{_REC_FIELDS}}}]') AS recs
           FROM crash_feed_pages WHERE http_status = 200),
e AS (SELECT page_id, page_offset, unnest(recs) AS r, generate_subscripts(recs, 1) AS i FROM p)
SELECT {', '.join(f'r.{c} AS {c}' for c in schemas.CRASH_COLUMNS)},
       page_id AS _page, page_offset + i - 1 AS _seq
FROM e
"""

CRASH_FEED_UPSERT_SQL = f"""
WITH feed AS ({JSON_PAGE_SCAN_SQL}),
d AS (SELECT {', '.join(schemas.CRASH_COLUMNS)}, 0 AS origin, _seq, _page FROM crashes
      UNION ALL
      SELECT {', '.join(schemas.CRASH_COLUMNS)}, 1, _seq, _page FROM feed)
SELECT {', '.join(schemas.CRASH_COLUMNS)} FROM d
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY origin DESC, _seq DESC, _page DESC) = 1
"""

SEMI_JOIN_SEEN_KEYS_SQL = f"""
SELECT collision_id, _page, _seq FROM ({JSON_PAGE_SCAN_SQL}) f
WHERE collision_id IS NOT NULL AND collision_id IN
      (SELECT collision_id FROM crashes WHERE collision_id IS NOT NULL)
"""

PAGED_UPSERT_REPLAY_SQL = """
WITH kp AS (SELECT DISTINCT collision_id, _page FROM crashes),
f AS (SELECT collision_id, min(_page) AS fp FROM kp GROUP BY 1),
j AS (SELECT kp._page, kp.collision_id, f.fp FROM kp JOIN f
      ON kp.collision_id IS NOT DISTINCT FROM f.collision_id),
pp AS (SELECT _page, count(*) FILTER (WHERE fp = _page) AS new_keys,
              count(*) FILTER (WHERE fp < _page) AS replaced FROM j GROUP BY 1),
r AS (SELECT _page, count(*) AS rows_in_page FROM crashes GROUP BY 1)
SELECT r._page, rows_in_page,
       (sum(new_keys) OVER (ORDER BY r._page))::BIGINT AS keys_after, replaced
FROM r JOIN pp ON r._page = pp._page
"""

WIDE_TABLE_AFTER_FEED_SQL = wide_table_sql(transform_crashes_sql(CRASH_FEED_UPSERT_SQL))

STREAM_MONTHLY_COUNTS_SQL = f"""
WITH t AS ({CRASH_FEED_UPSERT_SQL}), d AS (SELECT {_q.ts('crash_date')} AS ts FROM t)
SELECT {_q.ym('ts')} AS crash_date_YM, strftime(ts, '%B') AS crash_date_Month, count(*) AS n_crashes
FROM d WHERE ts IS NOT NULL GROUP BY 1, 2
"""

STREAM_PAGE_AUDIT_SQL = f"""
WITH r AS ({JSON_PAGE_SCAN_SQL})
SELECT collision_id, _page, _seq, within_page, seen_earlier FROM (
  SELECT collision_id, _page, _seq,
         count(*) OVER (PARTITION BY collision_id, _page) > 1 AS within_page,
         coalesce(collision_id IS NOT NULL AND (
             min(_page) OVER (PARTITION BY collision_id) < _page
             OR collision_id IN (SELECT collision_id FROM crashes WHERE collision_id IS NOT NULL)),
           false) AS seen_earlier
  FROM r)
WHERE within_page OR seen_earlier
"""
