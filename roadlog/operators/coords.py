"""Coordinate validation: parse, flag missing-or-zero, mask, split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlog.functions import parse_number


def coords_missing(lat, lon) -> Column:
    """True when either coordinate is null or exactly 0 (no range check)."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return (F.coalesce(lat, F.lit(0.0)) == 0) | (F.coalesce(lon, F.lit(0.0)) == 0)


def with_coord_flags(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
                     flag: str = "flag_orig_latlong_missing") -> DataFrame:
    """Adds parsed ``latitude_num``/``longitude_num``, the missing flag and
    ``Lat_x``/``Lon_y``, which hold the pair when it is valid and are both
    null otherwise."""
    out = df.withColumns({"latitude_num": parse_number(lat), "longitude_num": parse_number(lon)})
    out = out.withColumn(flag, coords_missing("latitude_num", "longitude_num"))
    return out.withColumns({
        "Lat_x": F.when(~F.col(flag), F.col("latitude_num")),
        "Lon_y": F.when(~F.col(flag), F.col("longitude_num")),
    })


def split(df: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
    """(usable rows, flagged rows)."""
    return df.where(~F.col(flag)), df.where(F.col(flag))


def in_city_box(lat, lon) -> Column:
    """Inside the city's bounding box (40.45..40.95, -74.30..-73.65)."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return lat.between(40.45, 40.95) & lon.between(-74.30, -73.65)
