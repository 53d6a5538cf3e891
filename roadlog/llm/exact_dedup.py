"""Exact de-duplication against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by
digest.  A new delivery is reduced to one row per digest, anti-joined with the
index by sort-merge, and only what is new is appended.  The index side of that
join is never shuffled, so a delivery costs what it holds itself.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.llm.staging import stage, table
from roadlog.session import run_dir


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased and no other change; a null
    text counts as the empty text."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")),
                              string.ascii_uppercase, string.ascii_lowercase), 256)


class DigestIndex:
    """Index stored under ``path``; opening an existing path continues it.

    ``buckets`` sets the number of parallel tasks of a merge.  An index keeps
    the count it was made with, whatever a later caller passes.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.name = f"digest_index_{uuid.uuid4().hex}"
        probe = f"{self.name}_probe"
        fields = "digest STRING, keep_id BIGINT, buckets INT"
        spark.sql(f"CREATE TABLE {probe} ({fields}) USING parquet LOCATION '{path}'")
        made = spark.table(probe).select("buckets").take(1)
        spark.sql(f"DROP TABLE {probe}")
        self.buckets = made[0][0] if made else buckets
        spark.sql(f"CREATE TABLE {self.name} ({fields}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, delivery: DataFrame) -> None:
        """Add the digests of ``delivery`` (digest, id) that are not indexed yet.

        Within a delivery the largest id of a digest is kept; a digest that an
        earlier delivery brought keeps its id.  Adding a delivery again, for
        example after a failure, changes nothing.
        """
        distinct = delivery.groupBy("digest").agg(F.max("id").alias("keep_id"))
        fresh = distinct.join(self.rows().hint("merge"), "digest", "left_anti")
        (fresh.withColumn("buckets", F.lit(self.buckets))
         .repartition(self.buckets, "digest").write.insertInto(self.name))
        self.spark.catalog.refreshTable(self.name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for its text.

    Texts are equal when they differ at most in the case of A-Z.  The largest
    ``doc_id`` of equal texts stays, so documents reach the index in two
    deliveries, the newer half of the ids first.  Rows that repeat a
    ``doc_id`` are one document and share its decision; a null id stays only
    where no other id has the text.
    """
    rows = stage(table(spark, root, "documents")
                 .select(F.col("doc_id").alias("id"), text_digest(F.col("text")).alias("digest")),
                 "exact_duplicates_digests")
    index = DigestIndex(spark, run_dir(spark, "exact_duplicates_index"),
                        int(spark.conf.get("spark.sql.shuffle.partitions")))
    middle = rows.agg(F.expr("(min(id) + max(id)) / 2")).first()[0]
    newer = F.coalesce(F.col("id") >= F.lit(middle), F.lit(False))
    index.add(rows.where(newer))
    index.add(rows.where(~newer))
    groups = (rows.groupBy("digest").agg(F.count("*").alias("group_size"))
              .join(index.rows().select("digest", "keep_id"), "digest"))
    groups = stage(groups, "exact_duplicates_groups")
    return rows.join(groups, "digest").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
