"""Where crashes happen, from coordinates alone: zones, map tiles, follow-up crashes.

All jobs here start from the latest delivery of each crash and leave out crashes
whose coordinates are missing, zero or not on the globe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.functions import parse_count, parse_date
from roadlog.functions.dates import time_seconds
from roadlog.functions.text import strip_ws
from roadlog.operators.components import connected_components
from roadlog.operators.coords import with_coord_flags
from roadlog.operators.nearby import join_earlier_nearby
from roadlog.plans import sql_parts as _q
from roadlog.plans.current import current_crashes
from roadlog.session import run_dir
from roadlog.sources import landed

FLAG = "flag_orig_latlong_missing"
#: Cells to a degree.
CELLS_PER_DEGREE = 200
#: A cell is hot from so many times the mean count on.
HOT_FACTOR = 2
FINEST_ZOOM, COARSEST_ZOOM = 17, 9
NEAR_METRES, NEAR_MINUTES = 3000, 120


def located_crashes(crashes: DataFrame, *cols: str) -> DataFrame:
    """Current crashes with usable coordinates: ``lat``, ``lon``, ``collision_id`` and ``cols``.

    ``lat_exact`` and ``lon_exact`` hold the delivered decimals, for rules on exact
    edges that a binary fraction would miss.
    """
    exact = lambda c: strip_ws(F.col(c)).try_cast("decimal(33,30)")
    rows = with_coord_flags(current_crashes(crashes, "latitude", "longitude", *cols))
    return (rows.where(~F.col(FLAG) & F.col("latitude_num").between(-90, 90) & F.col("longitude_num").between(-180, 180))
            .select("collision_id", F.col("latitude_num").alias("lat"), F.col("longitude_num").alias("lon"),
                    exact("latitude").alias("lat_exact"), exact("longitude").alias("lon_exact"), *cols))


# ---------------------------------------------------------------- hot zones


def touching(cells: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of cells that touch at a side or corner.

    A cell is a struct of ``cell_y`` and ``cell_x``.  Looking at four of the eight
    neighbours finds each pair once.
    """
    neighbour = lambda y, x: F.struct((F.col("cell_y") + y).alias("cell_y"), (F.col("cell_x") + x).alias("cell_x"))
    cell = neighbour(0, 0)
    around = F.array(neighbour(0, 1), neighbour(1, -1), neighbour(1, 0), neighbour(1, 1))
    asked = cells.select(cell.alias("a"), F.explode(around).alias("b"))
    return asked.join(cells.select(cell.alias("b")), "b").select("a", "b")


def hot_zones(cells: DataFrame, factor: int = HOT_FACTOR) -> DataFrame:
    """Hot cells with their zone.

    ``cells`` has one row per ``cell_y`` and ``cell_x`` with its ``crashes``.  A cell is
    hot with at least ``factor`` times the mean; hot cells that touch form one zone,
    named by its lowest cell.
    """
    total, n = cells.agg(F.coalesce(F.sum("crashes"), F.lit(0)), F.count("*")).first()
    hot = cells.where(F.col("crashes") * F.lit(n) >= F.lit(factor * total))
    zone = connected_components(touching(hot)).select(
        F.col("node.cell_y").alias("cell_y"), F.col("node.cell_x").alias("cell_x"),
        F.col("component.cell_y").alias("zone_y"), F.col("component.cell_x").alias("zone_x"))
    # A hot cell without hot neighbours is a zone of its own.
    named = hot.join(zone, ["cell_y", "cell_x"], "left").withColumns({
        "zone_y": F.coalesce("zone_y", "cell_y"), "zone_x": F.coalesce("zone_x", "cell_x")})
    sums = named.groupBy("zone_y", "zone_x").agg(F.sum("crashes").alias("zone_crashes"))
    return named.join(sums, ["zone_y", "zone_x"]).select(
        "cell_y", "cell_x", "crashes", "zone_y", "zone_x", "zone_crashes")


def crash_hot_zones(spark: SparkSession, root: str) -> DataFrame:
    """Connected areas with unusually many crashes, one row per hot cell.

    Cells are 0.005 degrees square.  They are counted once and staged, since the
    mean, the neighbours and the zones all need them.
    """
    cell = lambda c: F.floor(F.col(c) * CELLS_PER_DEGREE).cast("long")
    cells = (located_crashes(landed.crashes(spark, root))
             .groupBy(cell("lat_exact").alias("cell_y"), cell("lon_exact").alias("cell_x"))
             .agg(F.count("*").alias("crashes")))
    path = f"{run_dir(spark, 'crash_hot_zones')}/cells"
    cells.write.parquet(path)
    return hot_zones(spark.read.parquet(path))


# ---------------------------------------------------------------- map tiles


def tile_pyramid(tiles: DataFrame, finest: int = FINEST_ZOOM, coarsest: int = COARSEST_ZOOM) -> DataFrame:
    """Totals per tile at every zoom, each zoom summed from the next finer one.

    ``tiles`` has one row per ``tile_x`` and ``tile_y`` of the finest zoom; all other
    columns are added up.
    """
    sums = [c for c in tiles.columns if c not in ("tile_x", "tile_y")]
    level, out = tiles, tiles.withColumn("zoom", F.lit(finest))
    for zoom in range(finest - 1, coarsest - 1, -1):
        level = level.groupBy(F.shiftright("tile_x", 1).alias("tile_x"), F.shiftright("tile_y", 1).alias("tile_y")).agg(
            *[F.sum(c).alias(c) for c in sums])
        out = out.unionByName(level.withColumn("zoom", F.lit(zoom)))
    return out.select("zoom", "tile_x", "tile_y", *sums)


def crash_map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Crashes, injured and killed per web map tile at zooms 9 to 17."""
    n = 1 << FINEST_ZOOM
    lat = F.radians("lat")
    crashes = located_crashes(landed.crashes(spark, root), "number_of_persons_injured", "number_of_persons_killed")
    finest = (crashes.where(F.col("lat").between(-85, 85) & (F.col("lon") < 180))
              .groupBy(F.floor(n * (F.col("lon") + 180) / 360).alias("tile_x"),
                       F.floor(n * (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2).alias("tile_y"))
              .agg(F.count("*").alias("crashes"), F.sum(parse_count("number_of_persons_injured")).alias("injured"),
                   F.sum(parse_count("number_of_persons_killed")).alias("killed")))
    path = f"{run_dir(spark, 'crash_map_tiles')}/finest"
    finest.write.parquet(path)
    return tile_pyramid(spark.read.parquet(path))


# ---------------------------------------------------------------- secondary crashes


def secondary_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Crashes up to two hours after and 3 km from another one, with the latest such one."""
    rows = located_crashes(landed.crashes(spark, root), "crash_date", "crash_time")
    moment = F.unix_date(parse_date("crash_date").cast("date")).cast("long") * 86400 + time_seconds("crash_time")
    pairs = join_earlier_nearby(rows.withColumn("moment", moment), NEAR_METRES, 60 * NEAR_MINUTES, "collision_id")
    latest = F.min(F.struct("seconds_after", "distance_m", "earlier_id"))
    return (pairs.groupBy(F.col("id").alias("collision_id")).agg(F.count("*").alias("near_earlier"), latest.alias("p"))
            .select("collision_id", "near_earlier", F.col("p.earlier_id").alias("previous_id"),
                    (F.col("p.seconds_after") / 60).alias("minutes_after"), F.col("p.distance_m").alias("distance_m")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LOCATED = f"""
SELECT *, {_q.number('latitude')} AS lat, {_q.number('longitude')} AS lon,
       TRY_CAST({_q.strip('latitude')} AS DECIMAL(33, 30)) AS lat_exact,
       TRY_CAST({_q.strip('longitude')} AS DECIMAL(33, 30)) AS lon_exact
FROM ({_q.CURRENT_CRASHES})
WHERE NOT {_q.flag()} AND {_q.number('latitude')} BETWEEN -90 AND 90
  AND {_q.number('longitude')} BETWEEN -180 AND 180
"""

#: Zones by walking from each hot cell to all cells it can reach.
CRASH_HOT_ZONES_SQL = f"""
WITH RECURSIVE cells AS (
  SELECT CAST(floor(lat_exact * 200) AS BIGINT) AS y, CAST(floor(lon_exact * 200) AS BIGINT) AS x, count(*) AS n
  FROM ({_LOCATED}) GROUP BY 1, 2),
hot AS (SELECT * FROM cells WHERE n >= 2 * (SELECT avg(n) FROM cells)),
reach AS (
  SELECT y, x, y AS ty, x AS tx FROM hot
  UNION
  SELECT r.y, r.x, h.y, h.x FROM reach r JOIN hot h ON h.y BETWEEN r.ty - 1 AND r.ty + 1 AND h.x BETWEEN r.tx - 1 AND r.tx + 1),
zones AS (SELECT y, x, min((ty, tx)) AS z FROM reach GROUP BY y, x)
SELECT h.y AS cell_y, h.x AS cell_x, h.n AS crashes, z[1] AS zone_y, z[2] AS zone_x,
       CAST(sum(h.n) OVER (PARTITION BY z) AS BIGINT) AS zone_crashes
FROM hot h JOIN zones USING (y, x)
"""

CRASH_MAP_TILES_SQL = f"""
SELECT CAST(zoom AS INT) AS zoom,
       CAST(floor(2 ** zoom * (lon + 180) / 360) AS BIGINT) AS tile_x,
       CAST(floor(2 ** zoom * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2) AS BIGINT) AS tile_y,
       count(*) AS crashes, CAST(sum({_q.count_('number_of_persons_injured')}) AS BIGINT) AS injured,
       CAST(sum({_q.count_('number_of_persons_killed')}) AS BIGINT) AS killed
FROM ({_LOCATED}), range(9, 18) t(zoom)
WHERE lat BETWEEN -85 AND 85 AND lon < 180
GROUP BY 1, 2, 3
"""

SECONDARY_CRASHES_SQL = f"""
WITH e AS (
  SELECT collision_id, lat, lon,
         CAST(epoch(CAST({_q.ts('crash_date')} AS DATE)) AS BIGINT) + {_q.seconds('crash_time')} AS t
  FROM ({_LOCATED})),
p AS (
  SELECT b.collision_id, a.collision_id AS previous_id, (b.t - a.t) / 60 AS minutes_after,
         2 * 6371000 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat))
           * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_m
  FROM e a JOIN e b ON a.t < b.t AND a.t >= b.t - 7200)
SELECT collision_id, count(*) OVER (PARTITION BY collision_id) AS near_earlier, previous_id, minutes_after, distance_m
FROM p WHERE distance_m <= 3000
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY minutes_after, distance_m, previous_id) = 1
"""
