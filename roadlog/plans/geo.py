"""Coordinate repair jobs: resolver requests, reply parsing, enrichment
from recorded resolver replies, and imputation from neighbouring crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlog.functions import parse_coord_pair, resolver_request
from roadlog.operators.coords import with_coord_flags
from roadlog.operators.dedup import keep_first
from roadlog.operators.impute import impute_coords as fill_coords
from roadlog.plans import sql_parts as _q
from roadlog.plans.cleaning import CLEAN_COLUMNS, FLAG, analysis_rows
from roadlog.session import run_dir
from roadlog.sources import landed
from roadlog.sources.csv_io import write_csv

ADDRESS = ("borough", "zip_code", "on_street_name", "off_street_name", "cross_street_name")


def first_flagged(spark: SparkSession, root: str) -> DataFrame:
    """First deliveries with their address, parsed coordinates and the flag for missing ones."""
    first = keep_first(landed.crashes(spark, root).select(
        "collision_id", "latitude", "longitude", *ADDRESS, "_seq"))
    return with_coord_flags(first)


def resolver_requests(spark: SparkSession, root: str) -> DataFrame:
    """The address request text for each keep-first crash with missing coordinates."""
    flagged = first_flagged(spark, root).where(F.col(FLAG))
    return flagged.select("collision_id", resolver_request().alias("request_text"))


def parse_coord_pair_job(spark: SparkSession, root: str) -> DataFrame:
    """Recorded resolver replies with status 200, parsed into lat and lon."""
    replies = landed.geo_replies(spark, root).where(F.col("http_status") == 200)
    pair = parse_coord_pair("reply")
    return replies.select("reply_id", "collision_id", pair["lat"].alias("lat"),
                          pair["lon"].alias("lon"))


def settle_replies(replies: DataFrame, attempts: int = 3) -> DataFrame:
    """Per collision_id, the outcome of the rate-limit rule over its replies
    in request order: the first non-429 reply among the first ``attempts``
    decides; a 200 is parsed, anything else (or only 429s) gives nulls."""
    w = Window.partitionBy("collision_id").orderBy("requested_at", "reply_id")
    first_n = (replies.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= attempts)
               .where(F.col("http_status") != 429))
    decided = first_n.groupBy("collision_id").agg(
        F.min_by(F.struct("http_status", "reply"), "__n").alias("d"))
    pair = parse_coord_pair("d.reply")
    ok = F.col("d.http_status") == 200
    return decided.select("collision_id", F.when(ok, pair["lat"]).alias("Lat_x_AI"),
                          F.when(ok, pair["lon"]).alias("Lon_y_AI"))


def enrich_flagged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Resolver coordinates for keep-first crashes with missing coordinates,
    taken from the recorded replies; unflagged crashes get nulls.

    Only flagged crashes are looked up, each once.
    """
    crashes = first_flagged(spark, root).where(F.col("collision_id").isNotNull())
    flagged = crashes.where(F.col(FLAG))
    replies = landed.geo_replies(spark, root).join(
        flagged.select("collision_id"), "collision_id", "left_semi")
    settled = settle_replies(replies)
    enriched = flagged.join(settled, "collision_id", "left")
    others = crashes.where(~F.col(FLAG)).withColumns({
        "Lat_x_AI": F.lit(None).cast("double"), "Lon_y_AI": F.lit(None).cast("double")})
    return others.unionByName(enriched.select(*others.columns)).select(
        "collision_id", F.col(FLAG).alias("flag_orig_latlong_missing"), "Lat_x_AI", "Lon_y_AI")


def impute_coords(spark: SparkSession, root: str) -> DataFrame:
    """Keep-first crashes with coordinates filled from neighbouring crashes."""
    filled = fill_coords(first_flagged(spark, root))
    return filled.select("collision_id", "Lat_x", "Lon_y", "coord_source")


def clean_crashes_imputed(spark: SparkSession, root: str) -> DataFrame:
    """The analysis table with imputed coordinates instead of dropping
    crashes whose coordinates are missing; written as CSV."""
    folder = run_dir(spark, "clean_crashes_imputed")
    analysis = analysis_rows(landed.crashes(spark, root))
    filled = fill_coords(analysis).where(F.col("Lat_x").isNotNull())
    out = filled.select(*CLEAN_COLUMNS, "coord_source")
    out.write.mode("errorifexists").parquet(f"{folder}/stage")
    out = spark.read.parquet(f"{folder}/stage")
    write_csv(out, f"{folder}/final_collision_data_imputed")
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FIRST_FLAGGED = f"SELECT *, {_q.flag()} AS flagged FROM ({_q.FIRST_CRASHES})"

RESOLVER_REQUESTS_SQL = f"""
SELECT collision_id,
       concat(chr(10), 'Input:', chr(10),
              {", ".join(f"'{c}: ', coalesce({c}, 'None'), chr(10)" for c in
                         ("latitude", "longitude", *ADDRESS))}) AS request_text
FROM ({_FIRST_FLAGGED}) WHERE flagged
"""

_ITEM = r"(-?[0-9]+(?:\.[0-9]+)?|None)"
_PAIR = rf"^\( *{_ITEM} *, *{_ITEM} *\)$"


def _side(i: int) -> str:
    s = _q.strip("reply")
    item = f"regexp_extract({s}, '{_PAIR}', {i})"
    return (f"CASE WHEN regexp_matches({s}, '{_PAIR}') AND {item} <> 'None' "
            f"THEN TRY_CAST({item} AS DOUBLE) END")


PARSE_COORD_PAIR_SQL = f"""
SELECT reply_id, collision_id, {_side(1)} AS lat, {_side(2)} AS lon
FROM geo_replies WHERE http_status = 200
"""

ENRICH_FLAGGED_ROWS_SQL = f"""
WITH c AS ({_FIRST_FLAGGED}),
r AS (SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY requested_at, reply_id) AS n
      FROM geo_replies),
d AS (SELECT collision_id, http_status, {_side(1)} AS lat, {_side(2)} AS lon FROM r
      WHERE n <= 3 AND http_status <> 429
      QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY n) = 1)
SELECT c.collision_id, c.flagged AS flag_orig_latlong_missing,
       CASE WHEN c.flagged AND d.http_status = 200 THEN d.lat END AS Lat_x_AI,
       CASE WHEN c.flagged AND d.http_status = 200 THEN d.lon END AS Lon_y_AI
FROM c LEFT JOIN d ON c.collision_id = d.collision_id
WHERE c.collision_id IS NOT NULL
"""


def _norm(c: str) -> str:
    return f"NULLIF(lower({_q.strip(c)}), '')"


def _impute_sql(source: str) -> str:
    return f"""
WITH c AS (SELECT *, {_q.number('latitude')} AS lat, {_q.number('longitude')} AS lon,
                  {_q.flag()} AS flagged,
                  {_norm('borough')} AS nb, {_norm('on_street_name')} AS nn,
                  {_norm('off_street_name')} AS nf, {_norm('zip_code')} AS nz
           FROM ({source})),
v AS (SELECT * FROM c WHERE NOT flagged),
i AS (SELECT nb, nn, nf, median(lat) AS mlat, median(lon) AS mlon FROM v
      WHERE nb IS NOT NULL AND nn IS NOT NULL AND nf IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT nb, nn, median(lat) AS mlat, median(lon) AS mlon FROM v
      WHERE nb IS NOT NULL AND nn IS NOT NULL GROUP BY 1, 2),
z AS (SELECT nz, median(lat) AS mlat, median(lon) AS mlon FROM v WHERE nz IS NOT NULL GROUP BY 1)
SELECT c.*,
       CASE WHEN NOT flagged THEN lat ELSE coalesce(i.mlat, s.mlat, z.mlat) END AS Lat_x,
       CASE WHEN NOT flagged THEN lon ELSE coalesce(i.mlon, s.mlon, z.mlon) END AS Lon_y,
       CASE WHEN NOT flagged THEN 'original' WHEN i.mlat IS NOT NULL THEN 'intersection'
            WHEN s.mlat IS NOT NULL THEN 'street' WHEN z.mlat IS NOT NULL THEN 'zip_code'
            ELSE 'none' END AS coord_source
FROM c LEFT JOIN i ON flagged AND c.nb = i.nb AND c.nn = i.nn AND c.nf = i.nf
       LEFT JOIN s ON flagged AND c.nb = s.nb AND c.nn = s.nn
       LEFT JOIN z ON flagged AND c.nz = z.nz
"""


IMPUTE_COORDS_SQL = f"SELECT collision_id, Lat_x, Lon_y, coord_source FROM ({_impute_sql(_q.FIRST_CRASHES)})"


def _clean_imputed_sql() -> str:
    from roadlog.plans.cleaning import _features_sql, _notebook_list
    from roadlog import schemas
    features = _features_sql("(" + _q.FIRST_CRASHES + ")")
    return f"""
WITH f AS ({_impute_sql('(' + features + ')')})
SELECT ts AS crash_date, crash_date_YM, crash_date_Month, t12 AS crash_time_fmat_12hr,
       part AS hour_classification, time_text AS crash_time, borough, zip_code, location,
       on_street_name, off_street_name, cross_street_name, {', '.join(schemas.COUNT_COLUMNS)},
       collision_id, flagged AS flag_orig_latlong_missing, Lat_x, Lon_y,
       {_notebook_list(schemas.FACTOR_COLUMNS)} AS combined_contributing_factors,
       {_notebook_list(schemas.VEHICLE_TYPE_COLUMNS)} AS combined_vehicle_types, coord_source
FROM f WHERE Lat_x IS NOT NULL
"""


CLEAN_CRASHES_IMPUTED_SQL = _clean_imputed_sql()
