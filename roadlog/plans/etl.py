"""The collision ETL: land, audit, de-duplicate, transform and join.

Raw crashes, vehicles and persons become one wide table with one row per
crash x vehicle x person::

    crashes  --keep last--> transform_crashes --+
    vehicles --keep first-> transform_vehicles -+-> crash_vehicle_merge --+
    persons  ------------> transform_persons ---------------------------+-> wide table

The joins are left joins, so every crash appears at least once.  Before
each join the left key must be unique, or the job fails and writes no
final table.  Persons are attached through a sentinel key
``{collision_id}_NULL`` meaning "no vehicle"; it exists on the left only for
a crash without vehicles or a vehicle with a blank id.  So a pedestrian with
no vehicle id, in a crash whose vehicles are identified, is not in the wide
table, and neither are persons or vehicles without a delivered crash (see
``dropped_persons``).  Do not count people from the wide table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog import schemas
from roadlog.functions import combine_to_string, composite_key, parse_date, sentinel_key
from roadlog.operators.columns import drop_columns, rename_columns
from roadlog.operators.dedup import duplicate_rows, keep_first, keep_last, page_duplicate_audit
from roadlog.operators.folding import with_folded
from roadlog.operators.joins import attach_children, attach_whole_children, key_violations, require_unique
from roadlog.plans import sql_parts as _q
from roadlog.session import log_dir, new_run_id, run_dir
from roadlog.sources import landed
from roadlog.sources.audit_log import append_audit
from roadlog.sources.csv_io import write_csv

CRASH_DROPPED = ("location", *schemas.FACTOR_COLUMNS, *schemas.VEHICLE_TYPE_COLUMNS, "_page", "_seq")
PERSON_RENAMES = {"unique_id": "unique_id_person", "collision_id": "collision_id_person",
                  "vehicle_id": "vehicle_id_person"}


def transform_crash_rows(crashes: DataFrame) -> DataFrame:
    """Crash table columns for already de-duplicated crashes (29 -> 19).

    ``crash_date`` becomes a timestamp; ``event_collision_factors`` combines
    the five factor columns; location, factor and vehicle-type columns are
    dropped.  ``crash_time`` stays text.
    """
    out = crashes.withColumn("crash_date", parse_date("crash_date")).withColumn(
        "event_collision_factors", combine_to_string(*schemas.FACTOR_COLUMNS))
    return drop_columns(out, [c for c in CRASH_DROPPED if c in crashes.columns])


def transform_crashes(crashes: DataFrame) -> DataFrame:
    """Latest delivery per crash, then :func:`transform_crash_rows`."""
    return transform_crash_rows(keep_last(crashes, "collision_id", "_seq"))


def whole_crashes(crashes: DataFrame) -> DataFrame:
    """:func:`transform_crashes` for callers that use every column; rows move folded."""
    used = crashes.drop("location", *schemas.VEHICLE_TYPE_COLUMNS, "_page")
    return transform_crash_rows(with_folded(used, ["collision_id"], lambda rows: keep_last(rows, "collision_id", "_seq")))


def vehicle_rows(vehicles: DataFrame) -> DataFrame:
    """Vehicle columns for every landed row, before de-duplication (24 -> 23).

    ``merge_key_vehicle`` is ``{collision_id}_{unique_id}`` with missing parts
    printed as ``nan``; ``_seq`` is kept for the de-duplication step.
    """
    out = drop_columns(vehicles, ["crash_date", "crash_time", "_page"])
    out = rename_columns(out, {"contributing_factor_1": "vehicle_contributing_factor_1",
                               "contributing_factor_2": "vehicle_contributing_factor_2"})
    return out.withColumn("merge_key_vehicle", composite_key("collision_id", "unique_id"))


def vehicle_duplicates(vehicles: DataFrame) -> DataFrame:
    """Every landed vehicle row whose merge key repeats, all copies."""
    return with_folded(vehicle_rows(vehicles).drop("_seq"), ["merge_key_vehicle"],
                       lambda rows: duplicate_rows(rows, "merge_key_vehicle"))


def transform_vehicles(vehicles: DataFrame) -> DataFrame:
    """First delivery per merge key."""
    return keep_first(vehicle_rows(vehicles), "merge_key_vehicle", "_seq").drop("_seq")


def whole_vehicles(vehicles: DataFrame) -> DataFrame:
    """:func:`transform_vehicles` for callers that use every column; rows move folded."""
    return with_folded(vehicle_rows(vehicles), ["merge_key_vehicle"],
                       lambda rows: keep_first(rows, "merge_key_vehicle", "_seq")).drop("_seq")


def transform_persons(persons: DataFrame) -> DataFrame:
    """Every delivered person row (no de-duplication) with a sentinel key."""
    out = drop_columns(persons, ["crash_date", "crash_time", "_page", "_seq"])
    out = rename_columns(out, {"contributing_factor_1": "person_contributing_factor_1",
                               "contributing_factor_2": "person_contributing_factor_2"})
    return out.withColumn("merge_key_person", sentinel_key("collision_id", "vehicle_id"))


def crash_vehicle_join(crashes_t: DataFrame, vehicles_t: DataFrame, attach=attach_children) -> DataFrame:
    """Transformed crashes left-joined to transformed vehicles on
    ``collision_id`` (null ids match each other; one copy of the key is
    kept), then re-keyed with the sentinel vehicle key."""
    joined = attach(crashes_t, vehicles_t, "collision_id", "collision_id",
                    null_safe=True, drop_child_key=True)
    return joined.withColumn("merge_key_vehicle", sentinel_key("collision_id", "unique_id"))


def wide_join(crash_vehicle: DataFrame, persons_t: DataFrame) -> DataFrame:
    """Crash-vehicle rows left-joined to persons on the sentinel keys."""
    right = rename_columns(persons_t, PERSON_RENAMES)
    return attach_whole_children(crash_vehicle, right, "merge_key_vehicle", "merge_key_person")


def join_violations(crashes_t: DataFrame, crash_vehicle: DataFrame) -> DataFrame:
    """Left-side join keys that repeat, for both joins, in one table."""
    a = key_violations(crashes_t, "collision_id").select(
        F.lit("crash_vehicle").alias("join_name"), F.col("collision_id").alias("key_value"), "copies")
    b = key_violations(crash_vehicle, "merge_key_vehicle").select(
        F.lit("vehicle_person").alias("join_name"), F.col("merge_key_vehicle").alias("key_value"),
        "copies")
    return a.unionByName(b)


def dropped_persons(crashes_t: DataFrame, crash_vehicle: DataFrame, persons_t: DataFrame) -> DataFrame:
    """Person rows the wide table loses, with the reason.

    ``no_crash``: no kept crash has the person's collision_id (or it is
    null); ``no_vehicle_id``: the sentinel key ends in ``_NULL``;
    ``unknown_vehicle``: otherwise.
    """
    keys = crash_vehicle.select(F.col("merge_key_vehicle").alias("__k")).distinct()
    lost = persons_t.join(keys, persons_t["merge_key_person"] == keys["__k"], "left_anti")
    crash_ids = crashes_t.select(F.col("collision_id").alias("__cid")).where("__cid IS NOT NULL").distinct()
    flagged = lost.join(crash_ids, lost["collision_id"] == crash_ids["__cid"], "left")
    reason = (F.when(F.col("__cid").isNull(), "no_crash")
              .when(F.col("merge_key_person").endswith("_NULL"), "no_vehicle_id")
              .otherwise("unknown_vehicle"))
    return flagged.select("unique_id", "collision_id", "vehicle_id", "merge_key_person",
                          reason.alias("reason"))


@dataclass
class EtlOutputs:
    """Where one ETL run wrote its outputs, and the final table."""
    folder: str
    crashes: DataFrame
    vehicles: DataFrame
    persons: DataFrame
    crash_vehicle: DataFrame
    wide: DataFrame


def _stage(df: DataFrame, path: str, sort_key: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back: the staged copy is reused
    by guards, CSV writers and joins without recomputing its lineage."""
    out = df.sortWithinPartitions(sort_key) if sort_key else df
    out.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def run_etl(spark: SparkSession, crashes: DataFrame, vehicles: DataFrame, persons: DataFrame,
            folder: str | None = None, audit_log: str | None = None,
            crashes_deduplicated: bool = False) -> EtlOutputs:
    """Run the whole ETL with its side outputs.

    Writes (all under ``folder``): transformed crashes, vehicles and persons
    as CSV, the vehicle duplicate merge-key report (even when empty), the
    crash-vehicle join and the final wide table (CSV, plus Parquet sorted by
    ``collision_id`` for keyed lookups).  Crash rows repeated within their
    page or seen on an earlier page are appended to ``audit_log``.  Fails
    with :class:`CardinalityError` before a join whose left key repeats.
    """
    folder = folder or run_dir(spark, "collision_etl")
    if audit_log is not None and "_page" in crashes.columns:
        append_audit(page_duplicate_audit(crashes), audit_log, new_run_id())

    crashes_t = _stage(transform_crash_rows(crashes) if crashes_deduplicated
                       else whole_crashes(crashes), f"{folder}/stage/crashes")
    write_csv(crashes_t, f"{folder}/transformed_collision_crash")

    write_csv(vehicle_duplicates(vehicles), f"{folder}/duplicate_merge_keys_vehicle")
    vehicles_t = _stage(whole_vehicles(vehicles), f"{folder}/stage/vehicles")
    write_csv(vehicles_t, f"{folder}/transformed_collision_vehicle")

    persons_t = transform_persons(persons)  # row by row, so it is not worth a staged copy
    write_csv(persons_t, f"{folder}/transformed_collision_person")

    require_unique(crashes_t, "collision_id", "crash_vehicle")
    crash_vehicle = _stage(crash_vehicle_join(crashes_t, vehicles_t, attach_whole_children),
                           f"{folder}/stage/crash_vehicle")
    write_csv(crash_vehicle, f"{folder}/crash_vehicle_data_merge1")

    require_unique(crash_vehicle, "merge_key_vehicle", "vehicle_person")
    wide = _stage(wide_join(crash_vehicle, persons_t), f"{folder}/final_parquet", "collision_id")
    write_csv(wide, f"{folder}/final_collision_data")
    return EtlOutputs(folder, crashes_t, vehicles_t, persons_t, crash_vehicle, wide)


def etl_from_root(spark: SparkSession, root: str, folder: str | None = None) -> EtlOutputs:
    return run_etl(spark, landed.crashes(spark, root), landed.vehicles(spark, root),
                   landed.persons(spark, root), folder=folder,
                   audit_log=log_dir(spark, "crash_duplicates"))


# ---------------------------------------------------------------- jobs


def collision_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole ETL over the landed tables under ``root``; returns the wide table."""
    return etl_from_root(spark, root).wide


def transform_crashes_job(spark: SparkSession, root: str) -> DataFrame:
    """Transformed crashes, also written as CSV."""
    folder = run_dir(spark, "transform_crashes")
    out = _stage(whole_crashes(landed.crashes(spark, root)), f"{folder}/stage")
    write_csv(out, f"{folder}/transformed_collision_crash")
    return out


def transform_vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    """Transformed vehicles; writes the duplicate merge-key report (even when
    empty) and the transformed vehicles as CSV."""
    folder = run_dir(spark, "transform_vehicles")
    vehicles = landed.vehicles(spark, root)
    write_csv(vehicle_duplicates(vehicles), f"{folder}/duplicate_merge_keys_vehicle")
    out = _stage(whole_vehicles(vehicles), f"{folder}/stage")
    write_csv(out, f"{folder}/transformed_collision_vehicle")
    return out


def transform_persons_job(spark: SparkSession, root: str) -> DataFrame:
    """Transformed persons, also written as CSV."""
    folder = run_dir(spark, "transform_persons")
    out = _stage(transform_persons(landed.persons(spark, root)), f"{folder}/stage")
    write_csv(out, f"{folder}/transformed_collision_person")
    return out


def crash_vehicle_merge(spark: SparkSession, root: str) -> DataFrame:
    """Crashes joined to their vehicles and re-keyed; guarded and written as CSV."""
    folder = run_dir(spark, "crash_vehicle_merge")
    crashes_t = _stage(whole_crashes(landed.crashes(spark, root)), f"{folder}/stage/crashes")
    vehicles_t = whole_vehicles(landed.vehicles(spark, root))
    require_unique(crashes_t, "collision_id", "crash_vehicle")
    out = _stage(crash_vehicle_join(crashes_t, vehicles_t, attach_whole_children), f"{folder}/stage/crash_vehicle")
    require_unique(out, "merge_key_vehicle", "vehicle_person")
    write_csv(out, f"{folder}/crash_vehicle_data_merge1")
    return out


def vehicle_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle row whose merge key repeats; written even when empty."""
    folder = run_dir(spark, "vehicle_duplicate_report")
    out = _stage(vehicle_duplicates(landed.vehicles(spark, root)), f"{folder}/stage")
    write_csv(out, f"{folder}/duplicate_merge_keys_vehicle")
    return out


def join_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated left-side keys of both ETL joins; empty means both pass."""
    crashes_t = transform_crashes(landed.crashes(spark, root))
    vehicles_t = transform_vehicles(landed.vehicles(spark, root))
    return join_violations(crashes_t, crash_vehicle_join(crashes_t, vehicles_t))


def wide_table_dropped_persons(spark: SparkSession, root: str) -> DataFrame:
    """Delivered persons the wide table loses, with the reason each is lost."""
    crashes_t = transform_crashes(landed.crashes(spark, root))
    vehicles_t = transform_vehicles(landed.vehicles(spark, root))
    persons_t = transform_persons(landed.persons(spark, root))
    return dropped_persons(crashes_t, crash_vehicle_join(crashes_t, vehicles_t), persons_t)


def lookup_by_key(spark: SparkSession, root: str, cid: str = "3876543") -> DataFrame:
    """All wide-table rows of one crash, read back from the written table.

    The written Parquet copy is sorted by ``collision_id`` within files, so
    the equality filter is pushed into the scan and skips row groups.  The
    matching rows are also written as CSV.
    """
    etl = etl_from_root(spark, root)
    rows = spark.read.parquet(f"{etl.folder}/final_parquet").where(F.col("collision_id") == cid)
    write_csv(rows, f"{etl.folder}/lookup_{cid}")
    return rows


def wide_table_csv_readback(spark: SparkSession, root: str) -> DataFrame:
    """The written wide table read back from its CSV with inferred types."""
    from roadlog.sources.csv_io import read_csv
    etl = etl_from_root(spark, root)
    return read_csv(spark, f"{etl.folder}/final_collision_data")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CRASH_KEEP = [c for c in schemas.CRASH_COLUMNS if c not in CRASH_DROPPED and c != "crash_date"]
_FACTORS = _q.etl_factor_list(schemas.FACTOR_COLUMNS)

def transform_crashes_sql(source: str) -> str:
    """Reference SQL of the crash transform over already de-duplicated crashes."""
    return f"""
WITH last AS ({source}),
f AS (SELECT *, {_FACTORS} AS fl FROM last)
SELECT {_q.ts('crash_date')} AS crash_date, {', '.join(_CRASH_KEEP)},
       array_to_string({_q.first_seen('fl')}, ', ') AS event_collision_factors
FROM f
"""


TRANSFORM_CRASHES_SQL = transform_crashes_sql(_q.LAST_CRASHES)

_VEHICLE_OUT = ["unique_id", "collision_id", *[c for c in schemas.VEHICLE_COLUMNS
                if c not in ("unique_id", "collision_id", "crash_date", "crash_time",
                             "contributing_factor_1", "contributing_factor_2")]]
_VEHICLE_ROWS = f"""
SELECT {', '.join(_VEHICLE_OUT)},
       contributing_factor_1 AS vehicle_contributing_factor_1,
       contributing_factor_2 AS vehicle_contributing_factor_2,
       concat(coalesce(collision_id, 'nan'), '_', coalesce(unique_id, 'nan')) AS merge_key_vehicle,
       _seq
FROM vehicles
"""

TRANSFORM_VEHICLES_SQL = f"""
SELECT * EXCLUDE (_seq) FROM ({_VEHICLE_ROWS})
QUALIFY row_number() OVER (PARTITION BY merge_key_vehicle ORDER BY _seq) = 1
"""

VEHICLE_DUPLICATES_SQL = f"""
SELECT * EXCLUDE (_seq) FROM ({_VEHICLE_ROWS})
QUALIFY count(*) OVER (PARTITION BY merge_key_vehicle) > 1
"""

_PERSON_OUT = [c for c in schemas.PERSON_COLUMNS if c not in ("crash_date", "crash_time")]
_PERSON_SELECT = ", ".join(
    f"{c} AS person_{c}" if c.startswith("contributing_factor") else c for c in _PERSON_OUT)

TRANSFORM_PERSONS_SQL = f"""
SELECT {_PERSON_SELECT},
       concat(coalesce(collision_id, 'nan'), '_',
              CASE WHEN vehicle_id IS NULL OR {_q.strip('vehicle_id')} = '' THEN 'NULL'
                   ELSE vehicle_id END) AS merge_key_person
FROM persons
"""

def crash_vehicle_merge_sql(crashes_sql: str) -> str:
    return f"""
WITH tc AS ({crashes_sql}), tv AS ({TRANSFORM_VEHICLES_SQL})
SELECT tc.*, tv.* EXCLUDE (collision_id, merge_key_vehicle),
       concat(coalesce(tc.collision_id, 'nan'), '_',
              CASE WHEN tv.unique_id IS NULL OR {_q.strip('tv.unique_id')} = '' THEN 'NULL'
                   ELSE tv.unique_id END) AS merge_key_vehicle
FROM tc LEFT JOIN tv ON tc.collision_id IS NOT DISTINCT FROM tv.collision_id
"""


def wide_table_sql(crashes_sql: str) -> str:
    """Reference SQL of the wide table for a given transformed-crash query."""
    return f"""
WITH cvm AS ({crash_vehicle_merge_sql(crashes_sql)}), tp AS ({TRANSFORM_PERSONS_SQL})
SELECT cvm.*, tp.unique_id AS unique_id_person, tp.collision_id AS collision_id_person,
       tp.person_id, tp.person_type, tp.vehicle_id AS vehicle_id_person,
       tp.* EXCLUDE (unique_id, collision_id, person_id, person_type, vehicle_id)
FROM cvm LEFT JOIN tp ON cvm.merge_key_vehicle = tp.merge_key_person
"""


CRASH_VEHICLE_MERGE_SQL = crash_vehicle_merge_sql(TRANSFORM_CRASHES_SQL)
COLLISION_WIDE_TABLE_SQL = wide_table_sql(TRANSFORM_CRASHES_SQL)

LOOKUP_BY_KEY_SQL = f"SELECT * FROM ({COLLISION_WIDE_TABLE_SQL}) WHERE collision_id = '3876543'"

JOIN_KEY_VIOLATIONS_SQL = f"""
WITH tc AS ({TRANSFORM_CRASHES_SQL}), cvm AS ({CRASH_VEHICLE_MERGE_SQL})
SELECT 'crash_vehicle' AS join_name, collision_id AS key_value, count(*) AS copies
FROM tc GROUP BY collision_id HAVING count(*) > 1
UNION ALL
SELECT 'vehicle_person', merge_key_vehicle, count(*) FROM cvm
GROUP BY merge_key_vehicle HAVING count(*) > 1
"""

WIDE_TABLE_DROPPED_PERSONS_SQL = f"""
WITH tc AS ({TRANSFORM_CRASHES_SQL}), cvm AS ({CRASH_VEHICLE_MERGE_SQL}),
tp AS ({TRANSFORM_PERSONS_SQL})
SELECT unique_id, collision_id, vehicle_id, merge_key_person,
       CASE WHEN collision_id IS NULL
                 OR collision_id NOT IN (SELECT collision_id FROM tc WHERE collision_id IS NOT NULL)
            THEN 'no_crash'
            WHEN merge_key_person LIKE '%\\_NULL' ESCAPE '\\' THEN 'no_vehicle_id'
            ELSE 'unknown_vehicle' END AS reason
FROM tp WHERE merge_key_person NOT IN (SELECT merge_key_vehicle FROM cvm)
"""
