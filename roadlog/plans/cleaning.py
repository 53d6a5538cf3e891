"""The analysis table: first delivery per crash, time features, valid
coordinates only, and cleaned factor and vehicle-type lists.

One de-duplication shuffle and one projection feed three outputs: the
monthly counts, the coordinate rejects and the clean rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog import schemas
from roadlog.functions import (day_part, month_name, pack_clean, parse_date, parse_time,
                               time_12h, year_month)
from roadlog.operators.coords import with_coord_flags
from roadlog.operators.dedup import duplicate_rows, keep_first
from roadlog.plans import sql_parts as _q
from roadlog.session import run_dir
from roadlog.sources import landed
from roadlog.sources.csv_io import write_csv

FLAG = "flag_orig_latlong_missing"

CLEAN_COLUMNS = (
    "crash_date", "crash_date_YM", "crash_date_Month", "crash_time_fmat_12hr",
    "hour_classification", "crash_time", "borough", "zip_code", "location",
    "on_street_name", "off_street_name", "cross_street_name", *schemas.COUNT_COLUMNS,
    "collision_id", FLAG, "Lat_x", "Lon_y", "combined_contributing_factors",
    "combined_vehicle_types",
)

REJECT_COLUMNS = ("collision_id", "latitude", "longitude", "borough", "zip_code",
                  "on_street_name", "off_street_name", "cross_street_name", FLAG)


def with_time_features(df: DataFrame) -> DataFrame:
    """Parsed date and time, month period and name, 12-hour text, day parts.

    ``crash_time`` is replaced by its ``HH:mm:ss`` form (null when it does
    not parse); the four time columns are null for a null time.
    """
    out = df.withColumns({"crash_date": parse_date("crash_date"),
                          "crash_time": parse_time("crash_time")})
    return out.withColumns({
        "crash_date_YM": year_month("crash_date"),
        "crash_date_Month": month_name("crash_date"),
        "crash_time_fmat_12hr": time_12h("crash_time"),
        "hour_classification": day_part("crash_time"),
        "hour_classification_as_written": day_part("crash_time", as_written=True),
    })


def count_by_month(df: DataFrame, date_col: str = "crash_date") -> DataFrame:
    """Rows per (year-month, month name) for a parsed date; null dates are
    left out.  Ordered by month."""
    d = F.col(date_col)
    return (df.where(d.isNotNull())
            .groupBy(year_month(d).alias("crash_date_YM"), month_name(d).alias("crash_date_Month"))
            .agg(F.count(F.lit(1)).alias("n_crashes"))
            .orderBy("crash_date_YM"))


def analysis_rows(crashes: DataFrame) -> DataFrame:
    """Keep-first crashes with time features, coordinate flags and lists."""
    first = keep_first(crashes, "collision_id", "_seq")
    featured = with_coord_flags(with_time_features(first))
    return featured.withColumns({
        "combined_contributing_factors": pack_clean(*schemas.FACTOR_COLUMNS),
        "combined_vehicle_types": pack_clean(*schemas.VEHICLE_TYPE_COLUMNS),
    })


def clean_rows(analysis: DataFrame) -> DataFrame:
    return analysis.where(~F.col(FLAG)).select(*CLEAN_COLUMNS)


def reject_rows(crashes_first: DataFrame) -> DataFrame:
    """Flagged crashes with their original coordinate text."""
    flagged = with_coord_flags(crashes_first)
    return flagged.where(F.col(FLAG)).select(*REJECT_COLUMNS)


@dataclass
class CleaningOutputs:
    folder: str
    clean: DataFrame
    monthly: DataFrame
    rejects: DataFrame


def run_cleaning(spark: SparkSession, crashes: DataFrame, folder: str | None = None) -> CleaningOutputs:
    """The analysis notebook as one job.

    Writes the raw rows as fetched, all copies of repeated ids sorted by id
    (only when any exist), the monthly counts, the rejects (only when any
    exist) and the final table.  The de-duplicated, featured rows are staged
    once as Parquet and feed all three results.
    """
    folder = folder or run_dir(spark, "clean_crashes")
    write_csv(crashes, f"{folder}/raw_collision_data")
    duplicate_rows(crashes, "collision_id").write.mode("errorifexists").parquet(
        f"{folder}/stage/duplicates")
    dups = spark.read.parquet(f"{folder}/stage/duplicates")
    if not dups.isEmpty():
        write_csv(dups.orderBy("collision_id", "_seq"), f"{folder}/collision_data_duplicates")

    analysis = analysis_rows(crashes)
    analysis.write.mode("errorifexists").parquet(f"{folder}/stage/analysis")
    staged = spark.read.parquet(f"{folder}/stage/analysis")

    monthly = count_by_month(staged)
    write_csv(monthly, f"{folder}/year_month_count")
    rejects = staged.where(F.col(FLAG)).select(*REJECT_COLUMNS)
    if not rejects.isEmpty():
        write_csv(rejects, f"{folder}/baddata_latlon")
    clean = clean_rows(staged)
    write_csv(clean, f"{folder}/final_collision_data")
    return CleaningOutputs(folder, clean, monthly, rejects)


# ---------------------------------------------------------------- jobs


def clean_crashes(spark: SparkSession, root: str) -> DataFrame:
    """The analysis table (26 columns), with all the notebook's outputs written."""
    return run_cleaning(spark, landed.crashes(spark, root)).clean


def monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Crashes per calendar month over keep-first crashes; written as CSV."""
    folder = run_dir(spark, "monthly_counts")
    first = keep_first(landed.crashes(spark, root).select("collision_id", "crash_date", "_seq"))
    counts = count_by_month(first.withColumn("crash_date", parse_date("crash_date")))
    counts.write.mode("errorifexists").parquet(f"{folder}/stage")
    out = spark.read.parquet(f"{folder}/stage")
    write_csv(out, f"{folder}/year_month_count")
    return out


def coordinate_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Keep-first crashes held back for missing or zero coordinates; written
    as a separate output."""
    folder = run_dir(spark, "coordinate_rejects")
    out = reject_rows(keep_first(landed.crashes(spark, root)))
    out.write.mode("errorifexists").parquet(f"{folder}/stage")
    out = spark.read.parquet(f"{folder}/stage")
    write_csv(out, f"{folder}/baddata_latlon")
    return out


def usable_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total, rejected and usable keep-first crashes."""
    first = keep_first(landed.crashes(spark, root).select(
        "collision_id", "latitude", "longitude", "_seq"))
    flagged = with_coord_flags(first)
    return flagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(FLAG)).alias("rejected"),
        F.count_if(~F.col(FLAG)).alias("usable"),
    )


def crash_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Time features for every delivered crash row (one per distinct ``_seq``)."""
    rows = landed.crashes(spark, root).select("_seq", "collision_id", "crash_date", "crash_time")
    one = rows.dropDuplicates(["_seq"])
    return with_time_features(one).select(
        "_seq", "collision_id", "crash_date", "crash_date_YM", "crash_date_Month", "crash_time",
        "crash_time_fmat_12hr", "hour_classification", "hour_classification_as_written")


def flag_missing_coords(spark: SparkSession, root: str) -> DataFrame:
    """Parsed coordinates, the missing flag and the masked pair per delivered row."""
    rows = landed.crashes(spark, root).select("_seq", "collision_id", "latitude", "longitude")
    one = rows.dropDuplicates(["_seq"])
    return with_coord_flags(one, flag="flag").select(
        "_seq", "collision_id", "latitude_num", "longitude_num", "flag", "Lat_x", "Lon_y")


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The earliest delivered row of each crash, all 31 columns."""
    return keep_first(landed.crashes(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SECS = _q.seconds("crash_time")


def _time_features_sql(src: str) -> str:
    return f"SELECT *, {_q.ts('crash_date')} AS ts, {_SECS} AS secs FROM {src}"


def _features_sql(src: str) -> str:
    return f"""
SELECT *, {_q.ym('ts')} AS crash_date_YM, strftime(ts, '%B') AS crash_date_Month,
       CASE WHEN secs IS NOT NULL THEN {_q.hms('secs')} END AS time_text,
       CASE WHEN secs IS NOT NULL THEN printf('%02d:%02d %s',
            CASE WHEN (secs // 3600) % 12 = 0 THEN 12 ELSE (secs // 3600) % 12 END,
            (secs % 3600) // 60, CASE WHEN secs // 3600 < 12 THEN 'AM' ELSE 'PM' END) END AS t12,
       {_q.day_part('secs // 3600')} AS part,
       CASE WHEN secs IS NULL THEN NULL WHEN secs // 3600 >= 23 OR secs // 3600 <= 6 THEN 'Night'
            ELSE 'Morning' END AS part_written,
       {_q.number('latitude')} AS lat_num, {_q.number('longitude')} AS lon_num,
       {_q.flag()} AS flagged
FROM ({_time_features_sql(src)})
"""


def _notebook_list(cols) -> str:
    items = ", ".join(cols)
    lst = f"list_filter([{items}], lambda x: x IS NOT NULL AND x NOT IN ('', 'Unspecified', 'unspecified', 'nan'))"
    return _q.first_seen(lst)


MONTHLY_COUNTS_SQL = f"""
WITH d AS (SELECT {_q.ts('crash_date')} AS ts FROM ({_q.FIRST_CRASHES}))
SELECT {_q.ym('ts')} AS crash_date_YM, strftime(ts, '%B') AS crash_date_Month, count(*) AS n_crashes
FROM d WHERE ts IS NOT NULL GROUP BY 1, 2
"""

CLEAN_CRASHES_SQL = f"""
WITH f AS ({_features_sql('(' + _q.FIRST_CRASHES + ')')})
SELECT ts AS crash_date, crash_date_YM, crash_date_Month, t12 AS crash_time_fmat_12hr,
       part AS hour_classification, time_text AS crash_time, borough, zip_code, location,
       on_street_name, off_street_name, cross_street_name, {', '.join(schemas.COUNT_COLUMNS)},
       collision_id, flagged AS flag_orig_latlong_missing, lat_num AS Lat_x, lon_num AS Lon_y,
       {_notebook_list(schemas.FACTOR_COLUMNS)} AS combined_contributing_factors,
       {_notebook_list(schemas.VEHICLE_TYPE_COLUMNS)} AS combined_vehicle_types
FROM f WHERE NOT flagged
"""

COORDINATE_REJECTS_SQL = f"""
SELECT collision_id, latitude, longitude, borough, zip_code, on_street_name, off_street_name,
       cross_street_name, true AS flag_orig_latlong_missing
FROM ({_q.FIRST_CRASHES}) WHERE {_q.flag()}
"""

USABLE_COUNTS_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE {_q.flag()}) AS rejected,
       count(*) FILTER (WHERE NOT {_q.flag()}) AS usable
FROM ({_q.FIRST_CRASHES})
"""

CRASH_TIME_FEATURES_SQL = f"""
WITH f AS ({_features_sql('(SELECT DISTINCT ON (_seq) * FROM crashes)')})
SELECT _seq, collision_id, ts AS crash_date, crash_date_YM, crash_date_Month, time_text AS crash_time,
       t12 AS crash_time_fmat_12hr, part AS hour_classification,
       part_written AS hour_classification_as_written
FROM f
"""

FLAG_MISSING_COORDS_SQL = f"""
WITH f AS ({_features_sql('(SELECT DISTINCT ON (_seq) * FROM crashes)')})
SELECT _seq, collision_id, lat_num AS latitude_num, lon_num AS longitude_num, flagged AS flag,
       CASE WHEN NOT flagged THEN lat_num END AS Lat_x, CASE WHEN NOT flagged THEN lon_num END AS Lon_y
FROM f
"""

DEDUP_KEEP_FIRST_SQL = _q.FIRST_CRASHES
