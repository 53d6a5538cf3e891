"""Filling missing coordinates from crashes at the same address.

A crash with missing coordinates takes the median latitude and the median
longitude of the valid crashes that share its most specific available
address level.  The levels are configurable; the default is intersection
(borough, on street, off street), then street (borough, on street), then
ZIP code.  Address parts are compared stripped and case-folded; a null or
empty part never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlog.functions.text import strip_ws
from roadlog.operators.stats import exact_medians

DEFAULT_LEVELS = (
    ("intersection", ("borough", "on_street_name", "off_street_name")),
    ("street", ("borough", "on_street_name")),
    ("zip_code", ("zip_code",)),
)
_SEP = "\u0001"


def level_key(parts) -> Column:
    """Normalised address key of one level; null when any part is blank."""
    normed = [F.lower(strip_ws(p)) for p in parts]
    complete = None
    for n in normed:
        ok = n.isNotNull() & (n != "")
        complete = ok if complete is None else complete & ok
    return F.when(complete, F.concat_ws(_SEP, *normed))


def level_medians(valid: DataFrame, levels=DEFAULT_LEVELS, lat: str = "Lat_x",
                  lon: str = "Lon_y") -> DataFrame:
    """Median latitude and longitude per (level, address key) over valid rows."""
    stacked = valid.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("level"), level_key(parts).alias("addr"))
        for name, parts in levels])).alias("l"), F.col(lat).alias("__lat"), F.col(lon).alias("__lon"))
    stacked = stacked.where(F.col("l.addr").isNotNull()).select(
        F.concat_ws(_SEP, "l.level", "l.addr").alias("__key"), "__lat", "__lon")
    coords = stacked.select("__key", F.explode(F.array(
        F.struct(F.lit("lat").alias("axis"), F.col("__lat").alias("v")),
        F.struct(F.lit("lon").alias("axis"), F.col("__lon").alias("v")))).alias("c"))
    coords = coords.select(F.concat_ws(_SEP, "c.axis", "__key").alias("__gk"), F.col("c.v").alias("v"))
    med = exact_medians(coords, "__gk", "v", "m")
    return med.select(
        F.substring_index("__gk", _SEP, 1).alias("axis"),
        F.expr(f"substr(__gk, instr(__gk, '{_SEP}') + 1)").alias("__key"), "m"
    ).groupBy("__key").pivot("axis", ["lat", "lon"]).agg(F.first("m"))


def impute_coords(df: DataFrame, flag: str = "flag_orig_latlong_missing", levels=DEFAULT_LEVELS,
                  lat: str = "Lat_x", lon: str = "Lon_y") -> DataFrame:
    """Keep valid coordinates (``coord_source`` 'original'); fill flagged rows
    from the first level with valid neighbours, naming it in
    ``coord_source``, or leave them null with 'none'."""
    valid = df.where(~F.col(flag))
    flagged = df.where(F.col(flag))
    medians = level_medians(valid, levels, lat, lon)
    out = flagged
    lat_choices, lon_choices, sources = [], [], []
    for i, (name, parts) in enumerate(levels):
        m = medians.select(F.col("__key").alias(f"__k{i}"), F.col("lat").alias(f"__lat{i}"),
                           F.col("lon").alias(f"__lon{i}"))
        key = level_key(parts)
        out = out.join(m, F.when(key.isNotNull(), F.concat_ws(_SEP, F.lit(name), key)) == m[f"__k{i}"],
                       "left")
        lat_choices.append(F.col(f"__lat{i}"))
        lon_choices.append(F.col(f"__lon{i}"))
        sources.append((F.col(f"__k{i}").isNotNull(), name))
    source = F.lit("none")
    for cond, name in reversed(sources):
        source = F.when(cond, name).otherwise(source)
    filled = out.withColumns({lat: F.coalesce(*lat_choices), lon: F.coalesce(*lon_choices),
                              "coord_source": source})
    filled = filled.drop(*[c for c in filled.columns if c.startswith("__")])
    return valid.withColumn("coord_source", F.lit("original")).unionByName(filled)
