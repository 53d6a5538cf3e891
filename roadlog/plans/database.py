"""Crashes, vehicles and persons as three linked stored tables.

A row is stored only if what it refers to is stored as well; all others are set aside
with the reason, so that every row is in exactly one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.functions.text import is_blank
from roadlog.plans import sql_parts as _q
from roadlog.plans.etl import (TRANSFORM_CRASHES_SQL, TRANSFORM_PERSONS_SQL, TRANSFORM_VEHICLES_SQL, transform_crashes,
                               transform_persons, transform_vehicles)
from roadlog.session import run_dir
from roadlog.sources import landed
from roadlog.sources.catalog import create_table

LOADED = "loaded"


def _found(rows: DataFrame, stored: DataFrame, keys: dict[str, str], name: str) -> DataFrame:
    """``rows`` with a flag ``name``: whether ``stored`` has their key, given as {own column: stored column}."""
    known = stored.select(*[F.col(theirs).alias(f"__{own}") for own, theirs in keys.items()]).distinct()
    match = [rows[own] == known[f"__{own}"] for own in keys]
    return rows.join(known, match, "left").withColumn(name, F.col(f"__{next(iter(keys))}").isNotNull()).drop(
        *[f"__{own}" for own in keys])


def _with_outcome(rows: DataFrame, outcome: Column, *flags: str) -> DataFrame:
    return rows.withColumn("outcome", outcome).drop(*flags)


def route_crashes(crashes: DataFrame) -> DataFrame:
    """Crashes with their ``outcome``: those without an id have no key."""
    return _with_outcome(crashes, F.when(is_blank(F.col("collision_id")), "no key").otherwise(LOADED))


def route_vehicles(vehicles: DataFrame, crashes: DataFrame) -> DataFrame:
    """Vehicles with their ``outcome``, given the stored crashes."""
    found = _found(vehicles, crashes, {"collision_id": "collision_id"}, "__crash")
    no_key = is_blank(F.col("collision_id")) | is_blank(F.col("unique_id"))
    return _with_outcome(found, F.when(no_key, "no key").when(~F.col("__crash"), "no crash").otherwise(LOADED), "__crash")


def route_persons(persons: DataFrame, crashes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Persons with their ``outcome``, given the stored crashes and vehicles.

    A person need not have been in a vehicle, but a named one must be stored for the
    same crash.
    """
    found = _found(persons, crashes, {"collision_id": "collision_id"}, "__crash")
    found = _found(found, vehicles, {"collision_id": "collision_id", "vehicle_id": "unique_id"}, "__vehicle")
    outcome = (F.when(is_blank(F.col("collision_id")), "no key").when(~F.col("__crash"), "no crash")
               .when(~is_blank(F.col("vehicle_id")) & ~F.col("__vehicle"), "no vehicle").otherwise(LOADED))
    return _with_outcome(found, outcome, "__crash", "__vehicle")


def store(routed: DataFrame, name: str, folder: str) -> DataFrame:
    """Put loaded rows into the stored table ``name`` and the others beside it.

    Routed rows are written once first, so that both parts come from the same rows.
    Returns the routed rows.
    """
    spark = routed.sparkSession
    routed.write.parquet(f"{folder}/routed/{name}")
    rows = spark.read.schema(routed.schema).parquet(f"{folder}/routed/{name}")
    loaded = rows.where(F.col("outcome") == LOADED).drop("outcome")
    create_table(spark, name, loaded.schema, f"{folder}/tables/{name}")
    loaded.write.insertInto(name)
    rows.where(F.col("outcome") != LOADED).write.parquet(f"{folder}/set_aside/{name}")
    return rows


def collision_database(spark: SparkSession, root: str, prefix: str = "collision_database") -> DataFrame:
    """Load the transformed tables as ``<prefix>_crashes``, ``_vehicles`` and ``_persons``.

    Returns what became of each input row.
    """
    folder = run_dir(spark, "collision_database")
    table = lambda name: spark.table(f"{prefix}_{name}")
    routed = {"crashes": store(route_crashes(transform_crashes(landed.crashes(spark, root))), f"{prefix}_crashes", folder)}
    vehicles = transform_vehicles(landed.vehicles(spark, root))
    routed["vehicles"] = store(route_vehicles(vehicles, table("crashes")), f"{prefix}_vehicles", folder)
    persons = transform_persons(landed.persons(spark, root))
    routed["persons"] = store(route_persons(persons, table("crashes"), table("vehicles")), f"{prefix}_persons", folder)
    report = None
    for name, rows in routed.items():
        own_id = F.col("unique_id") if "unique_id" in rows.columns else F.lit(None).cast("string")
        part = rows.select(F.lit(name).alias("table_name"), "collision_id", own_id.alias("unique_id"), "outcome")
        report = part if report is None else report.unionByName(part)
    return report


# ---------------------------------------------------------------- reference SQL (DuckDB)

_BLANK = lambda c: f"coalesce({_q.strip(c)}, '') = ''"

COLLISION_DATABASE_SQL = f"""
WITH c AS (SELECT collision_id, CASE WHEN {_BLANK('collision_id')} THEN 'no key' ELSE 'loaded' END AS outcome
           FROM ({TRANSFORM_CRASHES_SQL})),
v AS (SELECT collision_id, unique_id,
             CASE WHEN {_BLANK('collision_id')} OR {_BLANK('unique_id')} THEN 'no key'
                  WHEN collision_id NOT IN (SELECT collision_id FROM c WHERE outcome = 'loaded') THEN 'no crash'
                  ELSE 'loaded' END AS outcome FROM ({TRANSFORM_VEHICLES_SQL})),
p AS (SELECT collision_id, unique_id,
             CASE WHEN {_BLANK('collision_id')} THEN 'no key'
                  WHEN collision_id NOT IN (SELECT collision_id FROM c WHERE outcome = 'loaded') THEN 'no crash'
                  WHEN NOT {_BLANK('vehicle_id')} AND (collision_id, vehicle_id) NOT IN
                       (SELECT (collision_id, unique_id) FROM v WHERE outcome = 'loaded') THEN 'no vehicle'
                  ELSE 'loaded' END AS outcome FROM ({TRANSFORM_PERSONS_SQL}))
SELECT 'crashes' AS table_name, collision_id, NULL AS unique_id, outcome FROM c
UNION ALL SELECT 'vehicles', * FROM v UNION ALL SELECT 'persons', * FROM p
"""
