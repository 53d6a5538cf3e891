"""Append-only audit log that outlives single runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.operators.columns import conform


def append_audit(df: DataFrame, path: str, run_id: str, schema=None) -> None:
    """Append audit rows, conformed to ``schema`` when given, under a
    ``run_id`` partition of the log at ``path``.  Earlier runs stay intact."""
    rows = conform(df, schema) if schema is not None else df
    (rows.withColumn("run_id", F.lit(run_id))
     .write.mode("append").partitionBy("run_id").parquet(path))
