"""Reading landed datasets with their declared schemas.

Landed tables are Parquet, one folder or file per dataset under a root.
Reading with the declared schema (never inference) keeps every delivered
field as text and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlog.schemas import DATASETS


def dataset_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read dataset ``name`` under ``root`` with its declared schema."""
    schema = DATASETS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(dataset_path(root, name))


def crashes(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "crashes")


def vehicles(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "vehicles")


def persons(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "persons")


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "crash_feed_pages")


def vehicle_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "vehicle_feed_pages")


def geo_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "geo_replies")


def movies(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "movie")
