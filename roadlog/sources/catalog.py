"""Stored catalog tables: create, check, load and scan.

Tables are external Parquet tables whose data folder is chosen by the
caller, so replacing a table definition never deletes data files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """(Re)create ``name`` with ``schema`` over a new, empty ``location``."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def sql_literal(value) -> str:
    """A text, number or null as SQL text."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else repr(value)


def insert_literals(spark: SparkSession, name: str, rows: list[tuple]) -> None:
    """Insert a few rows as one statement of literals."""
    if rows:
        groups = ", ".join("(" + ", ".join(map(sql_literal, row)) + ")" for row in rows)
        spark.sql(f"INSERT INTO {name} VALUES {groups}")


def append_rows(df: DataFrame, name: str) -> None:
    """Append a DataFrame's rows to a stored table (by position), with the rows
    bound to the statement as a parameter."""
    df.sparkSession.sql(f"INSERT INTO {name} SELECT * FROM {{rows}}", rows=df)


def scan_table(spark: SparkSession, name: str, cols=None) -> DataFrame:
    df = spark.table(name)
    return df.select(*cols) if cols else df
