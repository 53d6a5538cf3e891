"""Keeping the crash table, its monthly counts and the duplicate log current
from a stream of fetched feed pages.

Fetched pages land as Parquet files in a landing folder, in fetch order.  A
Structured Streaming query reads the folder (``maxFilesPerTrigger`` page files per
micro-batch) and hands every micro-batch of pages to :class:`FeedStreamProcessor`
through ``foreachBatch``.  The stream's checkpoint records which files were consumed,
so a restart goes on after them.

The processor only appends, and each appended row names its batch:

* deliveries: the landed crashes, then the records of every batch.  The latest
  delivery of each crash is chosen on reading.
* count changes: per batch, the months of the replaced rows count down and those of
  the new rows up, touching only the crashes in the batch.
* duplicate log: records repeated within their page, or whose id was already loaded
  or delivered on an earlier page.

A batch that the stream runs again after a stop appends the same rows again, and
readers take one copy of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog import schemas
from roadlog.functions import month_name, parse_date, year_month
from roadlog.operators.dedup import repeated_or_loaded
from roadlog.plans.feed import DELIVERY_SCHEMA, ORDER_COLS, delivery_rows, latest_rows
from roadlog.sources.deliveries import DeliveryTable
from roadlog.sources.json_pages import scan_pages, unreadable_pages

MONTH = ("crash_date_YM", "crash_date_Month")
LANDED = -1
AUDIT_SCHEMA = (", ".join(f"{c} string" for c in schemas.CRASH_COLUMNS)
                + ", _seq long, _page long, within_page boolean, seen_earlier boolean")


def _month_counts(rows: DataFrame, sign: int = 1) -> DataFrame:
    d = parse_date("crash_date")
    return (rows.where(d.isNotNull())
            .groupBy(year_month(d).alias(MONTH[0]), month_name(d).alias(MONTH[1]))
            .agg((F.count(F.lit(1)) * sign).alias("n_crashes")))


class FeedStreamProcessor:
    """``foreachBatch`` handler that keeps tables under ``folder`` current."""

    def __init__(self, spark: SparkSession, folder: str):
        folder = folder.rstrip("/")
        self.deliveries = DeliveryTable(spark, f"{folder}/deliveries", DELIVERY_SCHEMA)
        self.changes = DeliveryTable(spark, f"{folder}/count_changes",
                                     "crash_date_YM string, crash_date_Month string, n_crashes long")
        self.audit = DeliveryTable(spark, f"{folder}/duplicate_log", AUDIT_SCHEMA)
        self.unreadable = DeliveryTable(spark, f"{folder}/unreadable_pages", "page_id long, page_offset long, body string")

    def table(self) -> DataFrame:
        return latest_rows(self.deliveries.rows()).select(*schemas.CRASH_COLUMNS)

    def monthly_counts(self) -> DataFrame:
        """Current crashes per month, from the changes of all batches."""
        return (self.changes.rows().dropDuplicates(["batch", *MONTH]).groupBy(*MONTH)
                .agg(F.sum("n_crashes").alias("n_crashes")).where("n_crashes > 0"))

    def duplicate_log(self) -> DataFrame:
        """Flagged records of every batch."""
        return self.audit.rows().dropDuplicates(["_page", "_seq"])

    def initialise(self, crashes: DataFrame) -> None:
        """Take over the landed crashes unless an earlier run did."""
        if not self.changes.rows().isEmpty():
            return
        self.deliveries.append(delivery_rows(crashes, crashes.limit(0)), LANDED)
        self.changes.append(_month_counts(self.table()), LANDED)

    def __call__(self, pages: DataFrame, batch: int) -> None:
        self.unreadable.append(unreadable_pages(pages), batch)
        self.deliveries.append(scan_pages(pages, skip_damaged=True).withColumn("__origin", F.lit(1)), batch)
        rows = self.deliveries.rows()
        records = rows.where(F.col("batch") == batch).dropDuplicates(["_page", "_seq"])
        before = rows.where(F.col("batch") < batch).select("collision_id", "crash_date", *ORDER_COLS)
        keys = rows.where(F.col("batch") == batch).select(F.col("collision_id").alias("__k")).distinct()
        # Looked up once for both tables: each lookup sends the batch's keys to all executors.
        touched = before.join(keys, before["collision_id"].eqNullSafe(keys["__k"]), "left_semi").persist()
        try:
            self.audit.append(repeated_or_loaded(records, touched), batch)
            change = _month_counts(latest_rows(touched.unionByName(records.select(*touched.columns)))).unionByName(
                _month_counts(latest_rows(touched), -1))
            self.changes.append(change.groupBy(*MONTH).agg(F.sum("n_crashes").alias("n_crashes")), batch)
        finally:
            touched.unpersist()


def feed_page_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame of landed pages."""
    return (spark.readStream.schema(schemas.FEED_PAGE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def run_feed_stream(spark: SparkSession, crashes: DataFrame, landing_dir: str, state_dir: str,
                    files_per_batch: int = 1) -> FeedStreamProcessor:
    """Consume every landed page file not yet consumed, then stop.

    Restarting with the same ``state_dir`` goes on after the consumed files.
    """
    processor = FeedStreamProcessor(spark, state_dir)
    processor.initialise(crashes)
    query = (feed_page_stream(spark, landing_dir, files_per_batch).writeStream
             .foreachBatch(processor)
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return processor
