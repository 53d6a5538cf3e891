"""Points on the globe: distances, and joins on nearness in place and time.

A join on "at most so far and so long apart" is no equality, so Spark would compare
all pairs.  Here places become points in space and fall into cubes, moments fall
into spans, and only events in the same cube and span are compared.  Events near an
edge look into the neighbouring cubes and spans as well, so no pair is lost; cubes,
unlike cells of latitude and longitude, are equally large everywhere and have no
edge at the date line or at the poles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lat1, lon1, lat2, lon2) -> Column:
    """Metres between two points in degrees along the surface of the globe."""
    lat1, lon1, lat2, lon2 = (F.radians(F.col(c) if isinstance(c, str) else c) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _axes(lat: str, lon: str) -> list[Column]:
    """The point in space, in metres from the middle of the globe."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [EARTH_RADIUS_M * x for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def join_earlier_nearby(events: DataFrame, metres: float, seconds: int, key: str = "id",
                        lat: str = "lat", lon: str = "lon", moment: str = "moment") -> DataFrame:
    """Pairs of an event and an earlier one nearby.

    ``moment`` is in seconds.  An earlier event is near when it happened more than 0
    and at most ``seconds`` before and lies at most ``metres`` away.  Returns
    ``id``, ``earlier_id``, ``seconds_after`` and ``distance_m``.  Events without a
    place or moment have no pairs.
    """
    side, span = 4 * metres, 4 * seconds
    known = events.select(F.col(key).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"),
                          F.col(moment).alias("moment")).dropna(subset=["lat", "lon", "moment"])
    cell = lambda value, size: F.floor(value / size).cast("long")
    axes = _axes("lat", "lon")
    earlier = known.select(
        F.col("id").alias("earlier_id"), F.col("lat").alias("earlier_lat"), F.col("lon").alias("earlier_lon"),
        F.col("moment").alias("earlier_moment"), cell(F.col("moment"), span).alias("span"),
        *[cell(x, side).alias(n) for n, x in zip("xyz", axes)])
    reach = 1.001 * metres
    looking = known.withColumn("span", F.explode(F.sequence(
        cell(F.col("moment") - seconds, span), cell(F.col("moment"), span))))
    for name, axis in zip("xyz", axes):
        looking = looking.withColumn(name, F.explode(F.sequence(cell(axis - reach, side), cell(axis + reach, side))))
    after = F.col("moment") - F.col("earlier_moment")
    return (looking.join(earlier, ["span", "x", "y", "z"])
            .where((after > 0) & (after <= seconds))
            .select("id", "earlier_id", after.alias("seconds_after"),
                    great_circle_m("lat", "lon", "earlier_lat", "earlier_lon").alias("distance_m"))
            .where(F.col("distance_m") <= metres))
