"""Headed CSV output and input.

Output is written as gzip-compressed part files (one per task), without an index
column; Spark and pandas read them as they read plain ones.
Arrays are written as JSON text.  The writer is told not to trim values and
to quote with a double quote, so padded street names survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "compression": "gzip",
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
}


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV part files into a new folder ``path``."""
    _csv_ready(df).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV; infer types unless a schema is given."""
    reader = spark.read.options(header="true", escape='"', multiLine="true",
                                ignoreLeadingWhiteSpace="false",
                                ignoreTrailingWhiteSpace="false")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
