"""How far estimated crash coordinates are off, judged on crashes whose own are known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.operators.impute import DEFAULT_LEVELS, level_key
from roadlog.operators.stats import exact_medians, median_of_others, middle_values
from roadlog.plans import geo
from roadlog.plans import sql_parts as _q
from roadlog.plans.cleaning import FLAG
from roadlog.session import run_dir
from roadlog.sources import landed

EARTH_RADIUS_M = 6_371_000.0
RESOLVER = "resolver"


def on_earth(lat: str, lon: str) -> Column:
    """Whether both coordinates are known and in range."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def distance_m(lat: str, lon: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance in metres."""
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2)
    h = half(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half(lon, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def neighbour_estimates(valid: DataFrame, levels=DEFAULT_LEVELS) -> DataFrame:
    """For each address level of each crash of ``valid``, the medians of the other crashes that share it.

    ``valid`` has ``Lat_x``, ``Lon_y`` and the address parts.  Returns ``source`` (the
    level), the crash's own coordinates and the estimate ``lat``, ``lon``.  A crash
    alone at its address has none.
    """
    at_level = F.explode(F.array(*[F.struct(F.lit(name).alias("source"), level_key(parts).alias("addr"))
                                   for name, parts in levels]))
    rows = (valid.select(at_level.alias("l"), "Lat_x", "Lon_y").where("l.addr is not null")
            .select("l.source", F.concat_ws("\u0001", "l.source", "l.addr").alias("key"), "Lat_x", "Lon_y"))
    middles = (middle_values(rows, "key", "Lat_x").withColumnRenamed("middle", "mid_lat")
               .join(middle_values(rows, "key", "Lon_y").withColumnRenamed("middle", "mid_lon"), "key"))
    return rows.join(middles, "key").select(
        "source", "Lat_x", "Lon_y", median_of_others(F.col("Lat_x"), F.col("mid_lat")).alias("lat"),
        median_of_others(F.col("Lon_y"), F.col("mid_lon")).alias("lon"))


def coordinate_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Median error of each way to fill in missing coordinates.

    Every crash with good coordinates is treated as if they were missing: each
    address level estimates it from the other crashes there, and the resolver by its
    recorded replies.  One row per source, with how many crashes were judged and how
    many of them it had an estimate for.
    """
    path = f"{run_dir(spark, 'coordinate_accuracy')}/valid"
    geo.first_flagged(spark, root).where(~F.col(FLAG)).write.parquet(path)
    valid = spark.read.parquet(path)
    judged = valid.where(on_earth("Lat_x", "Lon_y"))

    known = judged.where("collision_id is not null").select("collision_id", "Lat_x", "Lon_y")
    replies = landed.geo_replies(spark, root).join(known, "collision_id", "left_semi")
    resolved = known.join(geo.settle_replies(replies), "collision_id").select(
        F.lit(RESOLVER).alias("source"), "Lat_x", "Lon_y", F.col("Lat_x_AI").alias("lat"), F.col("Lon_y_AI").alias("lon"))
    errors = (neighbour_estimates(valid).union(resolved)
              .where(on_earth("Lat_x", "Lon_y") & on_earth("lat", "lon"))
              .select("source", distance_m("Lat_x", "Lon_y", "lat", "lon").alias("error")))
    errors.write.parquet(f"{path}_errors")
    errors = spark.read.parquet(f"{path}_errors")

    sources = F.explode(F.array(*[F.lit(name) for name, _ in DEFAULT_LEVELS], F.lit(RESOLVER)))
    return (judged.agg(F.count("*").alias("judged")).select(sources.alias("source"), "judged")
            .join(errors.groupBy("source").agg(F.count("*").alias("estimated")), "source", "left")
            .join(exact_medians(errors, "source", "error", "median_error_m"), "source", "left")
            .select("source", "judged", F.coalesce("estimated", F.lit(0)).cast("long").alias("estimated"), "median_error_m"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _range(lat: str, lon: str) -> str:
    return f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"


def _others_sql(name: str, parts: tuple[str, ...]) -> str:
    same = " AND ".join(f"{_q.lower_('a.' + p)} = {_q.lower_('b.' + p)}" for p in parts)
    return f"""SELECT '{name}' AS source, a.lat, a.lon, median(b.lat) AS lat2, median(b.lon) AS lon2
               FROM v a JOIN v b ON a.n <> b.n AND {same} GROUP BY a.n, a.lat, a.lon"""


COORDINATE_ACCURACY_SQL = f"""
WITH v AS (SELECT *, {_q.number('latitude')} AS lat, {_q.number('longitude')} AS lon, row_number() OVER () AS n
           FROM ({_q.FIRST_CRASHES}) WHERE NOT {_q.flag()}),
r AS (SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY requested_at, reply_id) AS k FROM geo_replies),
d AS (SELECT collision_id, {geo._side(1)} AS lat2, {geo._side(2)} AS lon2, http_status FROM r
      WHERE k <= 3 AND http_status <> 429 QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY k) = 1),
e AS ({" UNION ALL ".join(_others_sql(name, parts) for name, parts in DEFAULT_LEVELS)}
      UNION ALL SELECT '{RESOLVER}', lat, lon, lat2, lon2 FROM v JOIN d USING (collision_id) WHERE http_status = 200),
m AS (SELECT source, 2 * {EARTH_RADIUS_M} * asin(sqrt(least(1, sin(radians(lat - lat2) / 2) ** 2
             + cos(radians(lat)) * cos(radians(lat2)) * sin(radians(lon - lon2) / 2) ** 2))) AS error
      FROM e WHERE {_range('lat', 'lon')} AND {_range('lat2', 'lon2')})
SELECT s.source, (SELECT count(*) FROM v WHERE {_range('lat', 'lon')}) AS judged,
       count(error) AS estimated, median(error) AS median_error_m
FROM (VALUES {", ".join(f"('{name}')" for name in [*(n for n, _ in DEFAULT_LEVELS), RESOLVER])}) s(source)
LEFT JOIN m ON s.source = m.source GROUP BY s.source
"""
