"""Data-quality audits: key uniqueness, fill profiles, duplicates,
referential integrity and per-field parse failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog import schemas
from roadlog.functions import parse_date, parse_digits, parse_number, parse_time, strip_ws
from roadlog.operators.dedup import duplicate_rows, keep_last, page_duplicate_audit, page_duplicate_flags
from roadlog.operators.joins import already_seen
from roadlog.operators.ordering import head_rows as first_rows
from roadlog.plans import sql_parts as _q
from roadlog.session import log_dir, new_run_id, run_dir
from roadlog.sources import landed
from roadlog.sources.audit_log import append_audit
from roadlog.sources.csv_io import write_csv
from roadlog.sources.json_pages import scan_pages


def key_profile(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-null, exact distinct and repeated counts of one key column."""
    return df.agg(F.count(key).alias("non_null"), F.count_distinct(key).alias("distinct_values")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "non_null",
        "distinct_values", (F.col("non_null") - F.col("distinct_values")).alias("repeated"))


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Record-id uniqueness of the three datasets over all landed rows."""
    return (key_profile(landed.crashes(spark, root), "crashes", "collision_id")
            .unionByName(key_profile(landed.vehicles(spark, root), "vehicles", "unique_id"))
            .unionByName(key_profile(landed.persons(spark, root), "persons", "unique_id")))


def profile(df: DataFrame) -> DataFrame:
    """Name, position, type and non-null count per column, with the row
    count; one aggregation pass, then an unpivot."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f.name)).alias(f"__c{i}") for i, f in enumerate(fields)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__c{i}").alias("non_null"))
        for i, f in enumerate(fields)]))
    return agg.select(stacked.alias("s"), F.col("__rows").alias("row_count")).select(
        "s.column_name", "s.position", "s.data_type", "s.non_null", "row_count")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Schema and fill profile of the delivered crash table."""
    return profile(landed.crashes(spark, root))


def has_nulls(df: DataFrame, cols) -> DataFrame:
    """Whether each column holds any null, and how many."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(c).alias("null_rows")) for c in cols]))
    return agg.select(stacked.alias("s")).select(
        "s.column_name", (F.col("s.null_rows") > 0).alias("has_nulls"), "s.null_rows")


def null_presence(spark: SparkSession, root: str) -> DataFrame:
    """Whether latitude and longitude hold any missing value before parsing."""
    return has_nulls(landed.crashes(spark, root), ["latitude", "longitude"])


def duplicate_crash_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every copy of every repeated crash id, with the group's row count;
    the report is written sorted by id when it is not empty."""
    rows = landed.crashes(spark, root).select("collision_id", "_page", "_seq")
    out = duplicate_rows(rows, "collision_id", count_col="copies")
    folder = run_dir(spark, "duplicate_rows")
    out.write.mode("errorifexists").parquet(f"{folder}/stage")
    out = spark.read.parquet(f"{folder}/stage")
    if not out.isEmpty():
        write_csv(out.orderBy("collision_id", "_seq"), f"{folder}/collision_data_duplicates")
    return out


def person_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered person row whose ``unique_id`` repeats (null ids are
    one key), with the group's row count and its number of distinct
    contents apart from the arrival columns.

    The ETL keeps every person row, so a person delivered twice is counted
    twice downstream.  ``variants`` of 1 marks pure repeats that can be
    dropped; more than 1 marks conflicting deliveries.  The distinct count is
    shuffled on (id, content) before the per-id count, so a repeated id is
    spread over many tasks.  The report is written as CSV, even when empty.
    """
    persons = landed.persons(spark, root)
    groups = (persons.groupBy(F.col("unique_id").alias("__k"))
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.count_distinct(F.struct(*schemas.PERSON_COLUMNS)).alias("variants"))
              .where("copies > 1"))
    out = persons.join(groups, persons["unique_id"].eqNullSafe(groups["__k"]), "inner").select(
        "unique_id", "collision_id", "person_id", "vehicle_id", "person_type", "_page", "_seq",
        "copies", "variants")
    folder = run_dir(spark, "person_duplicate_report")
    out.write.mode("errorifexists").parquet(f"{folder}/stage")
    out = spark.read.parquet(f"{folder}/stage")
    write_csv(out, f"{folder}/duplicate_unique_ids_person")
    return out


def head_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five delivered crash rows in arrival order."""
    return first_rows(landed.crashes(spark, root), 5, "_seq")


def page_duplicate_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Crash rows repeated within their page or seen on an earlier page; the
    rows, with all their columns, are appended to the duplicate log."""
    crashes = landed.crashes(spark, root)
    flagged = page_duplicate_audit(crashes)
    folder = run_dir(spark, "page_duplicate_audit")
    flagged.write.mode("errorifexists").parquet(f"{folder}/stage")
    staged = spark.read.parquet(f"{folder}/stage")
    append_audit(staged, log_dir(spark, "crash_duplicates"), new_run_id())
    return staged.select("collision_id", "_page", "_seq", "within_page", "seen_earlier")


def page_duplicate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered page: rows fetched, repeated within the page, seen on an
    earlier page, and either."""
    flagged = page_duplicate_flags(landed.crashes(spark, root).select("collision_id", "_page"))
    return flagged.groupBy("_page").agg(
        F.count(F.lit(1)).alias("rows_fetched"),
        F.count_if("within_page").alias("within_page"),
        F.count_if("seen_earlier").alias("seen_earlier"),
        F.count_if(F.col("within_page") | F.col("seen_earlier")).alias("either"))


def semi_join_seen_keys(spark: SparkSession, root: str) -> DataFrame:
    """Feed records whose crash id is already loaded in the crash table."""
    records = scan_pages(landed.feed_pages(spark, root)).select("collision_id", "_page", "_seq")
    return already_seen(records, landed.crashes(spark, root).select("collision_id"))


def orphan_profile(children: DataFrame, crash_ids: DataFrame, table: str) -> DataFrame:
    """Landed rows, rows with a null parent, and rows (and distinct ids)
    whose parent crash was never delivered."""
    kids = children.select("collision_id")
    known = kids.join(crash_ids, kids["collision_id"] == crash_ids["__cid"], "left")
    orphan = F.col("collision_id").isNotNull() & F.col("__cid").isNull()
    return known.agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(F.col("collision_id").isNull()).alias("null_parent"),
        F.count_if(orphan).alias("orphan_rows"),
        F.count_distinct(F.when(orphan, F.col("collision_id"))).alias("orphan_ids"),
    ).select(F.lit(table).alias("table_name"), "landed_rows", "null_parent", "orphan_rows", "orphan_ids")


def orphan_children(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles and persons whose crash was never delivered."""
    ids = (landed.crashes(spark, root).select(F.col("collision_id").alias("__cid"))
           .where("__cid IS NOT NULL").distinct())
    return (orphan_profile(landed.vehicles(spark, root), ids, "vehicles")
            .unionByName(orphan_profile(landed.persons(spark, root), ids, "persons")))


def crash_column_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per crash field: missing, unparseable and zero values over all landed rows."""
    c = landed.crashes(spark, root)
    checks = {
        "crash_date": (parse_date("crash_date"), None),
        "crash_time": (parse_time("crash_time"), None),
        "latitude": (parse_number("latitude"), True),
        "longitude": (parse_number("longitude"), True),
        "number_of_persons_injured": (parse_digits("number_of_persons_injured"), None),
        "number_of_persons_killed": (parse_digits("number_of_persons_killed"), None),
    }
    aggs = []
    for i, (name, (parsed, zero)) in enumerate(checks.items()):
        raw = F.col(name)
        aggs += [F.count_if(raw.isNull()).alias(f"__n{i}"),
                 F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"__b{i}"),
                 (F.count_if(parsed == 0) if zero else F.lit(None).cast("bigint")).alias(f"__z{i}")]
    agg = c.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"__n{i}").alias("null_rows"),
                 F.col(f"__b{i}").alias("bad_rows"), F.col(f"__z{i}").alias("zero_rows"))
        for i, name in enumerate(checks)]))
    return agg.select(stacked.alias("s")).select("s.*")


def crash_child_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per kept crash: vehicle types listed on it against the vehicle and
    person records delivered for it."""
    from roadlog.plans.etl import transform_vehicles
    kept = keep_last(landed.crashes(spark, root).select(
        "collision_id", *schemas.VEHICLE_TYPE_COLUMNS, "_seq"), "collision_id", "_seq",
        drop_null_keys=True)
    listed = sum((F.when(F.col(c).isNotNull() & (strip_ws(c) != ""), 1).otherwise(0)
                  for c in schemas.VEHICLE_TYPE_COLUMNS), F.lit(0))
    crashes = kept.select("collision_id", listed.cast("int").alias("listed_types"))
    vehicles = (transform_vehicles(landed.vehicles(spark, root)).where(F.col("collision_id").isNotNull())
                .groupBy("collision_id").agg(F.count(F.lit(1)).alias("vehicles")))
    persons = (landed.persons(spark, root).where(F.col("unique_id").isNotNull())
               .groupBy("collision_id").agg(F.count_distinct("unique_id").alias("persons")))
    out = crashes.join(vehicles, "collision_id", "left").join(persons, "collision_id", "left")
    out = out.select("collision_id", "listed_types",
                     F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"),
                     F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"))
    return out.withColumn("mismatch", F.col("listed_types") != F.col("vehicles"))


def correction_diff(spark: SparkSession, root: str) -> DataFrame:
    """For crashes delivered more than once, the fields that changed between
    the first and the last delivery."""
    rows = landed.crashes(spark, root).where(F.col("collision_id").isNotNull())
    others = [c for c in schemas.CRASH_COLUMNS if c != "collision_id"]
    ends = rows.groupBy("collision_id").agg(
        F.min_by(F.struct(*others, "_seq"), "_seq").alias("first"),
        F.max_by(F.struct(*others, "_seq"), "_seq").alias("last"))
    changed = ends.where(F.col("first._seq") != F.col("last._seq"))
    cells = F.explode(F.filter(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"first.{c}").alias("first_value"),
                 F.col(f"last.{c}").alias("last_value")) for c in others]),
        lambda s: ~s["first_value"].eqNullSafe(s["last_value"])))
    return changed.select("collision_id", cells.alias("d"), F.col("first._seq").alias("first_seq"),
                          F.col("last._seq").alias("last_seq")).select(
        "collision_id", "d.column_name", "d.first_value", "d.last_value", "first_seq", "last_seq")


# ---------------------------------------------------------------- reference SQL (DuckDB)

KEY_UNIQUENESS_SQL = """
SELECT 'crashes' AS table_name, 'collision_id' AS key_column, count(collision_id) AS non_null,
       count(DISTINCT collision_id) AS distinct_values,
       count(collision_id) - count(DISTINCT collision_id) AS repeated FROM crashes
UNION ALL
SELECT 'vehicles', 'unique_id', count(unique_id), count(DISTINCT unique_id),
       count(unique_id) - count(DISTINCT unique_id) FROM vehicles
UNION ALL
SELECT 'persons', 'unique_id', count(unique_id), count(DISTINCT unique_id),
       count(unique_id) - count(DISTINCT unique_id) FROM persons
"""

_ALL_CRASH = [*schemas.CRASH_COLUMNS, "_page", "_seq"]
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"'{'bigint' if c.startswith('_') else 'string'}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS row_count FROM crashes"
    for i, c in enumerate(_ALL_CRASH))

NULL_PRESENCE_SQL = """
SELECT 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL) > 0 AS has_nulls,
       count(*) FILTER (WHERE latitude IS NULL) AS null_rows FROM crashes
UNION ALL
SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL) > 0,
       count(*) FILTER (WHERE longitude IS NULL) FROM crashes
"""

DUPLICATE_ROWS_SQL = """
SELECT collision_id, _page, _seq, count(*) OVER (PARTITION BY collision_id) AS copies FROM crashes
QUALIFY count(*) OVER (PARTITION BY collision_id) > 1
"""

PERSON_DUPLICATE_REPORT_SQL = f"""
WITH g AS (SELECT unique_id AS k, count(*) AS copies,
                  count(DISTINCT row({', '.join(schemas.PERSON_COLUMNS)})) AS variants
           FROM persons GROUP BY unique_id HAVING count(*) > 1)
SELECT p.unique_id, p.collision_id, p.person_id, p.vehicle_id, p.person_type, p._page, p._seq,
       g.copies, g.variants
FROM persons p JOIN g ON p.unique_id IS NOT DISTINCT FROM g.k
"""

HEAD_ROWS_SQL = "SELECT * FROM crashes ORDER BY _seq LIMIT 5"

_FLAGS = """
SELECT collision_id, _page, _seq,
       count(*) OVER (PARTITION BY collision_id, _page) > 1 AS within_page,
       coalesce(collision_id IS NOT NULL
                AND min(_page) OVER (PARTITION BY collision_id) < _page, false) AS seen_earlier
FROM crashes
"""

PAGE_DUPLICATE_AUDIT_SQL = f"SELECT * FROM ({_FLAGS}) WHERE within_page OR seen_earlier"

PAGE_DUPLICATE_COUNTS_SQL = f"""
SELECT _page, count(*) AS rows_fetched, count(*) FILTER (WHERE within_page) AS within_page,
       count(*) FILTER (WHERE seen_earlier) AS seen_earlier,
       count(*) FILTER (WHERE within_page OR seen_earlier) AS either
FROM ({_FLAGS}) GROUP BY 1
"""

ORPHAN_CHILDREN_SQL = """
WITH ids AS (SELECT DISTINCT collision_id FROM crashes WHERE collision_id IS NOT NULL)
SELECT 'vehicles' AS table_name, count(*) AS landed_rows,
       count(*) FILTER (WHERE v.collision_id IS NULL) AS null_parent,
       count(*) FILTER (WHERE v.collision_id IS NOT NULL AND ids.collision_id IS NULL) AS orphan_rows,
       count(DISTINCT v.collision_id) FILTER (WHERE ids.collision_id IS NULL) AS orphan_ids
FROM vehicles v LEFT JOIN ids ON v.collision_id = ids.collision_id
UNION ALL
SELECT 'persons', count(*), count(*) FILTER (WHERE p.collision_id IS NULL),
       count(*) FILTER (WHERE p.collision_id IS NOT NULL AND ids.collision_id IS NULL),
       count(DISTINCT p.collision_id) FILTER (WHERE ids.collision_id IS NULL)
FROM persons p LEFT JOIN ids ON p.collision_id = ids.collision_id
"""


def _quality_row(name: str, parsed: str, zero: bool) -> str:
    z = f"count(*) FILTER (WHERE {parsed} = 0)" if zero else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS null_rows, "
            f"count(*) FILTER (WHERE {name} IS NOT NULL AND {parsed} IS NULL) AS bad_rows, "
            f"{z} AS zero_rows FROM crashes")


CRASH_COLUMN_QUALITY_SQL = "\nUNION ALL\n".join([
    _quality_row("crash_date", _q.ts("crash_date"), False),
    _quality_row("crash_time", _q.seconds("crash_time"), False),
    _quality_row("latitude", _q.number("latitude"), True),
    _quality_row("longitude", _q.number("longitude"), True),
    _quality_row("number_of_persons_injured", _q.digits("number_of_persons_injured"), False),
    _quality_row("number_of_persons_killed", _q.digits("number_of_persons_killed"), False),
])

_LISTED = " + ".join(f"(CASE WHEN {c} IS NOT NULL AND {_q.strip(c)} <> '' THEN 1 ELSE 0 END)"
                     for c in schemas.VEHICLE_TYPE_COLUMNS)


def _crash_child_counts_sql() -> str:
    from roadlog.plans.etl import TRANSFORM_VEHICLES_SQL
    return f"""
WITH k AS (SELECT collision_id, ({_LISTED})::INT AS listed_types FROM ({_q.LAST_CRASHES})
           WHERE collision_id IS NOT NULL),
v AS (SELECT collision_id, count(*) AS n FROM ({TRANSFORM_VEHICLES_SQL}) GROUP BY 1),
p AS (SELECT collision_id, count(DISTINCT unique_id) AS n FROM persons WHERE unique_id IS NOT NULL GROUP BY 1)
SELECT k.collision_id, listed_types, coalesce(v.n, 0) AS vehicles, coalesce(p.n, 0) AS persons,
       listed_types <> coalesce(v.n, 0) AS mismatch
FROM k LEFT JOIN v ON k.collision_id = v.collision_id LEFT JOIN p ON k.collision_id = p.collision_id
"""


CRASH_CHILD_COUNTS_SQL = _crash_child_counts_sql()

_OTHERS = [c for c in schemas.CRASH_COLUMNS if c != "collision_id"]
CORRECTION_DIFF_SQL = f"""
WITH r AS (SELECT * FROM crashes WHERE collision_id IS NOT NULL),
f AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY _seq) = 1),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY _seq DESC) = 1),
cells AS (
""" + "\nUNION ALL\n".join(
    f"SELECT f.collision_id, '{c}' AS column_name, f.{c} AS first_value, l.{c} AS last_value, "
    f"f._seq AS first_seq, l._seq AS last_seq FROM f JOIN l ON f.collision_id = l.collision_id "
    f"WHERE f._seq <> l._seq AND f.{c} IS DISTINCT FROM l.{c}" for c in _OTHERS) + """)
SELECT * FROM cells
"""
