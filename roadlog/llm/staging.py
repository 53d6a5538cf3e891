"""Text tables and intermediate tables of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.session import run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps then start from files that survive a lost executor, and every
    reader sees the same rows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of whole texts that cross to a Python worker together.
TEXT_ROWS = 1000


def hand_over_few_texts(spark: SparkSession) -> None:
    """Bound the memory that texts take on their way to Python workers and back.

    Spark hands over 10,000 rows at once unless told otherwise, in buffers that the
    executor keeps beside its heap.  This sets the session's limit for what runs next.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS))


#: A table of up to so many rows of ids is sent to every executor; a longer one is joined.
BROADCAST_ROWS = 1_000_000


def join_few(df: DataFrame, few: DataFrame, on: str, how: str, size: int) -> DataFrame:
    """Join ``df`` with ``few``, without moving ``df`` if ``few`` is small.

    ``size`` is the counted number of ids that ``few`` holds.
    """
    return df.join(F.broadcast(few) if size <= BROADCAST_ROWS else few, on, how)
