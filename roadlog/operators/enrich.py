"""Enriching flagged rows with coordinates from an external resolver.

Only flagged rows are sent, each distinct address once.  The distinct
requests are resolved in Python workers (``mapInPandas``), with the
rate-limit rule: a 429 reply waits and retries, at most three attempts;
any other error gives nulls.  The resolved pairs are written out before
they are joined back, so task retries and recomputation never call the
resolver twice for a settled request.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlog.functions.records import parse_coord_pair, resolver_request
from roadlog.session import ship_with_tasks

Resolver = Callable[[str], tuple[int, str | None]]

RESOLVED_SCHEMA = T.StructType([
    T.StructField("request_text", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("reply", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])


def resolve_with_retries(resolver: Resolver, request: str, attempts: int = 3,
                         wait_seconds: float = 60.0,
                         sleep: Callable[[float], None] = time.sleep) -> tuple[int | None, str | None, int]:
    """Call ``resolver`` until a non-429 reply or ``attempts`` calls."""
    status, reply = None, None
    for attempt in range(1, attempts + 1):
        status, reply = resolver(request)
        if status != 429:
            return status, reply, attempt
        if attempt < attempts:
            sleep(wait_seconds)
    return status, reply, attempts


def resolve_requests(requests: DataFrame, resolver: Resolver, attempts: int = 3,
                     wait_seconds: float = 60.0, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Resolve a column ``request_text`` of distinct requests in Python workers."""
    ship_with_tasks(__name__)

    def run(batches):
        for pdf in batches:
            out = [resolve_with_retries(resolver, r, attempts, wait_seconds, sleep)
                   for r in pdf["request_text"]]
            yield pd.DataFrame({
                "request_text": pdf["request_text"],
                "http_status": pd.array([o[0] for o in out], dtype="Int32"),
                "reply": [o[1] for o in out],
                "attempts": pd.array([o[2] for o in out], dtype="Int32"),
            })

    return requests.mapInPandas(run, RESOLVED_SCHEMA)


def parsed_reply(status: str = "http_status", reply: str = "reply"):
    """Parse a settled reply: a 200 reply through the pair parser, else nulls."""
    pair = parse_coord_pair(reply)
    ok = F.col(status) == 200
    return F.when(ok, pair["lat"]), F.when(ok, pair["lon"])


def enrich(df: DataFrame, flag: str, resolver: Resolver, stage_path: str,
           attempts: int = 3, wait_seconds: float = 60.0,
           sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Adds ``Lat_x_AI``/``Lon_y_AI`` from the resolver for flagged rows;
    other rows get nulls.  Resolved requests are staged at ``stage_path``."""
    flagged = df.where(F.col(flag)).withColumn("__request", resolver_request())
    requests = flagged.select(F.col("__request").alias("request_text")).distinct()
    resolved = resolve_requests(requests, resolver, attempts, wait_seconds, sleep)
    resolved.write.mode("errorifexists").parquet(stage_path)
    settled = df.sparkSession.read.parquet(stage_path)
    lat, lon = parsed_reply()
    settled = settled.select(F.col("request_text").alias("__request"), lat.alias("Lat_x_AI"),
                             lon.alias("Lon_y_AI"))
    # Only flagged rows take part in the join; the others would all share
    # a null request key and pile up in one partition.
    enriched = flagged.join(settled, "__request", "left").drop("__request")
    others = df.where(~F.col(flag)).withColumns({"Lat_x_AI": F.lit(None).cast("double"),
                                                 "Lon_y_AI": F.lit(None).cast("double")})
    return others.unionByName(enriched)
