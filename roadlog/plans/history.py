"""Keeping what was delivered: record versions, the raw snapshot, the duplicate log."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlog import schemas
from roadlog.operators.dedup import page_duplicate_audit, repeated_or_loaded
from roadlog.plans.feed import JSON_PAGE_SCAN_SQL, ORDER_COLS, STREAM_PAGE_AUDIT_SQL, delivery_rows
from roadlog.session import run_dir
from roadlog.sources import landed
from roadlog.sources.audit_log import append_audit
from roadlog.sources.json_pages import page_records, scan_pages, unreadable_pages

# ---------------------------------------------------------------- versions


def _comparable(column: str) -> Column:
    """What a crash column is compared by: its text, but a location's parsed content."""
    if column != "location":
        return F.col(column)
    # Parsed objects print with their fields in alphabetical order.
    return F.coalesce(F.to_json(F.try_parse_json(column)), F.col(column))


def record_versions(deliveries: DataFrame, key: str = "collision_id", order: tuple[str, ...] = ORDER_COLS,
                    columns: tuple[str, ...] = schemas.CRASH_COLUMNS) -> DataFrame:
    """Runs of equal deliveries of a key, in order, as its versions.

    A delivery equal to the one just before it continues that version; any other
    starts a new one, even if it brings old values back.  Adds ``version``,
    ``deliveries``, ``first_order`` (the order columns of its first delivery) and
    ``is_current``.  Rows without a key are left out.
    """
    in_order = Window.partitionBy(key).orderBy(*order)
    digest = F.struct(*[_comparable(c) for c in columns])
    rows = deliveries.where(F.col(key).isNotNull()).withColumn("__same", digest)
    starts = ~F.col("__same").eqNullSafe(F.lag("__same").over(in_order))
    numbered = (rows.withColumn("__starts", starts.cast("long")).drop("__same")
                .withColumn("version", F.sum("__starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    place = F.struct(*order)
    versions = numbered.groupBy(key, "version").agg(
        F.max_by(F.struct(*columns), place).alias("__row"), F.min(place).alias("first_order"),
        F.count("*").alias("deliveries"))
    last = F.max("version").over(Window.partitionBy(key))
    return versions.withColumn("is_current", F.col("version") == last).select(
        *[F.col(f"__row.{c}").alias(c) for c in columns], "version", "deliveries", "first_order", "is_current")


def crash_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each crash record over first load and feed, written as a table."""
    crashes = landed.crashes(spark, root).dropDuplicates(["_seq"])
    versions = record_versions(delivery_rows(crashes, scan_pages(landed.feed_pages(spark, root), skip_damaged=True)))
    source = F.when(F.col("first_order.__origin") == 0, "load").otherwise("feed")
    out = versions.select(*schemas.CRASH_COLUMNS, "version", "deliveries", source.alias("first_source"),
                          F.col("first_order._seq").alias("first_seq"), "is_current")
    path = f"{run_dir(spark, 'crash_version_history')}/versions"
    out.write.parquet(path)
    return spark.read.schema(out.schema).parquet(path)


# ---------------------------------------------------------------- raw snapshot


@contextmanager
def exact_names(spark: SparkSession):
    """Columns whose names differ in case only are different columns meanwhile."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def append_records(rows: DataFrame, records: DataFrame) -> DataFrame:
    """``rows`` followed by feed records, widened by every field that a record has.

    ``records`` has a map of ``fields`` per record.  A field that is null in all
    records becomes a column as well.  Only field names go through the driver.
    """
    sent = {r[0] for r in records.select(F.explode(F.map_keys("fields"))).distinct().collect()}
    columns = [*rows.columns, *sorted(sent - set(rows.columns))]
    return rows.unionByName(records.select(*[F.col("fields")[c].alias(c) for c in columns]), allowMissingColumns=True)


def raw_snapshot_append(spark: SparkSession, root: str) -> DataFrame:
    """Landed and fetched crash records in one snapshot with every field; reports its columns.

    Also writes the pages that could not be read.
    """
    pages = landed.feed_pages(spark, root)
    folder = run_dir(spark, "raw_snapshot")
    unreadable_pages(pages).write.parquet(f"{folder}/unreadable_pages")
    with exact_names(spark):
        crashes = landed.crashes(spark, root).select(*schemas.CRASH_COLUMNS)
        whole = append_records(crashes, page_records(pages))
        whole.write.parquet(f"{folder}/snapshot")
        snapshot = spark.read.schema(whole.schema).parquet(f"{folder}/snapshot")
        quoted = ["`" + c.replace("`", "``") + "`" for c in snapshot.columns]
        total, *filled = snapshot.agg(F.count("*"), *[F.count(c) for c in quoted]).first()
    report = [(c, c not in schemas.CRASH_COLUMNS, n, total) for c, n in zip(snapshot.columns, filled)]
    return spark.createDataFrame(report, "column_name string, is_new boolean, non_null long, snapshot_rows long")


# ---------------------------------------------------------------- duplicate log

#: One layout for all runs that write to the duplicate log.
DUPLICATE_LOG = T.StructType([T.StructField("within_page", T.BooleanType()), T.StructField("seen_earlier", T.BooleanType()),
                              T.StructField("_page", T.LongType()), T.StructField("_seq", T.LongType()),
                              *schemas.text_schema(schemas.CRASH_COLUMNS, with_arrival=False)])


def log_summary(log: DataFrame) -> DataFrame:
    """Logged rows per run and page, and why they were logged."""
    return log.groupBy("run_id", "_page").agg(
        F.count("*").alias("logged_rows"), F.count_if("within_page").alias("within_page"),
        F.count_if("seen_earlier").alias("seen_earlier"))


def audit_log_history(spark: SparkSession, root: str) -> DataFrame:
    """Log the repeats of the first load and of the feed as two runs, and read the log back."""
    path = f"{run_dir(spark, 'audit_log_history')}/log"
    crashes = landed.crashes(spark, root)
    append_audit(page_duplicate_audit(crashes), path, "load", DUPLICATE_LOG)
    records = scan_pages(landed.feed_pages(spark, root), skip_damaged=True)
    append_audit(repeated_or_loaded(records, crashes), path, "feed", DUPLICATE_LOG)
    log = spark.read.schema(T.StructType([*DUPLICATE_LOG, T.StructField("run_id", T.StringType())])).parquet(path)
    return log_summary(log)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COLUMNS = ", ".join(schemas.CRASH_COLUMNS)
#: A location's parts, each as text, whatever their order and spacing.
_PARSED = "[location ->> '$.latitude', location ->> '$.longitude', location ->> '$.human_address']"
_SAME = f"({', '.join(_PARSED if c == 'location' else c for c in schemas.CRASH_COLUMNS)})"

CRASH_VERSION_HISTORY_SQL = f"""
WITH d AS (
  SELECT {_COLUMNS}, 0 AS origin, _seq, _page FROM (SELECT DISTINCT ON (_seq) * FROM crashes)
  UNION ALL SELECT {_COLUMNS}, 1, _seq, _page FROM ({JSON_PAGE_SCAN_SQL})),
s AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR CAST({_SAME} AS VARCHAR) <> lag(CAST({_SAME} AS VARCHAR)) OVER w THEN 1 ELSE 0 END AS starts
  FROM d WHERE collision_id IS NOT NULL WINDOW w AS (PARTITION BY collision_id ORDER BY origin, _seq, _page)),
v AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY collision_id ORDER BY origin, _seq, _page) AS BIGINT) AS version FROM s)
SELECT {_COLUMNS}, version, count(*) OVER o AS deliveries,
       CASE WHEN min(origin) OVER o = 0 THEN 'load' ELSE 'feed' END AS first_source,
       first_value(_seq) OVER (PARTITION BY collision_id, version ORDER BY origin, _seq, _page) AS first_seq,
       version = max(version) OVER (PARTITION BY collision_id) AS is_current
FROM v WINDOW o AS (PARTITION BY collision_id, version)
QUALIFY row_number() OVER (PARTITION BY collision_id, version ORDER BY origin DESC, _seq DESC, _page DESC) = 1
"""

AUDIT_LOG_HISTORY_SQL = f"""
WITH l AS (
  SELECT 'load' AS run_id, _page, count(*) OVER (PARTITION BY collision_id, _page) > 1 AS within_page,
         collision_id IS NOT NULL AND min(_page) OVER (PARTITION BY collision_id) < _page AS seen_earlier FROM crashes
  UNION ALL SELECT 'feed', _page, within_page, seen_earlier FROM ({STREAM_PAGE_AUDIT_SQL}))
SELECT run_id, _page, count(*) AS logged_rows, count(*) FILTER (WHERE within_page) AS within_page,
       count(*) FILTER (WHERE seen_earlier) AS seen_earlier
FROM l WHERE within_page OR seen_earlier GROUP BY 1, 2
"""
