"""Analytical reports over current crashes, vehicles and persons.

Each report is one declarative plan: column-pruned scans, a keep-latest
de-duplication and aggregations with map-side combining.  Distinct counts
are planned by Spark as two aggregations whose first shuffle is on
(group, value), so a crash holding a tenth of all persons does not land in
a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlog import schemas
from roadlog.functions import (cleaned_factors, day_part, norm_lower, norm_stripped, norm_upper,
                               parse_age, parse_count, parse_date, parse_digits, parse_time,
                               year_month)
from roadlog.functions.dates import hour_of
from roadlog.operators.coords import coords_missing
from roadlog.functions.numbers import parse_number
from roadlog.plans.current import (crash_facts, current_crashes, current_persons, is_ejected,
                                   is_injured)
from roadlog.plans import sql_parts as _q
from roadlog.plans.etl import TRANSFORM_VEHICLES_SQL, transform_vehicles
from roadlog.sources import landed


def _count():
    return F.count(F.lit(1))


def _sum(c):
    return F.sum(c).cast("bigint")


def injuries_by_borough_month(spark: SparkSession, root: str) -> DataFrame:
    """Crashes and injury and death totals per borough and month."""
    facts = crash_facts(landed.crashes(spark, root), "number_of_pedestrians_injured",
                        "number_of_cyclist_injured", "number_of_motorist_injured")
    return (facts.where(F.col("crash_ts").isNotNull())
            .groupBy(F.col("borough_n").alias("borough"), year_month("crash_ts").alias("crash_date_YM"))
            .agg(_count().alias("crashes"),
                 _sum("injured").alias("persons_injured"),
                 _sum("killed").alias("persons_killed"),
                 _sum(parse_count("number_of_pedestrians_injured")).alias("pedestrians_injured"),
                 _sum(parse_count("number_of_cyclist_injured")).alias("cyclist_injured"),
                 _sum(parse_count("number_of_motorist_injured")).alias("motorist_injured")))


def crashes_by_day_part(spark: SparkSession, root: str) -> DataFrame:
    """Crashes and injuries by part of the day and borough."""
    facts = crash_facts(landed.crashes(spark, root), "crash_time")
    return (facts.groupBy(day_part(parse_time("crash_time")).alias("hour_classification"),
                          F.col("borough_n").alias("borough"))
            .agg(_count().alias("crashes"), _sum("injured").alias("persons_injured")))


def top_contributing_factors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most cited contributing factors in each year."""
    facts = crash_facts(landed.crashes(spark, root), *schemas.FACTOR_COLUMNS)
    cited = (facts.where(F.col("crash_ts").isNotNull())
             .select(F.year("crash_ts").alias("year"),
                     F.explode(cleaned_factors(*schemas.FACTOR_COLUMNS)).alias("factor")))
    counts = cited.groupBy("year", "factor").agg(_count().alias("crashes"))
    w = Window.partitionBy("year").orderBy(F.col("crashes").desc(), F.col("factor").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", "rank", "factor", "crashes"))


def _vehicle_types(spark: SparkSession, root: str) -> DataFrame:
    v = transform_vehicles(landed.vehicles(spark, root))
    return v.select("collision_id", norm_lower("vehicle_type").alias("vehicle_type"),
                    "driver_license_status")


def vehicle_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many vehicles and crashes involve each vehicle type."""
    v = _vehicle_types(spark, root)
    return v.groupBy("vehicle_type").agg(_count().alias("vehicles"),
                                         F.count_distinct("collision_id").alias("crashes"))


def person_outcomes_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Injury and ejection counts for each type of person."""
    p = current_persons(landed.persons(spark, root), "person_type", "bodily_injury", "ejection")
    return p.groupBy("person_type").agg(_count().alias("persons"),
                                        F.count_if(is_injured()).alias("injured"),
                                        F.count_if(is_ejected()).alias("ejected"))


def age_band(age) -> "F.Column":
    return (F.when(age.isNull(), "invalid").when(age <= 17, "0-17").when(age <= 24, "18-24")
            .when(age <= 44, "25-44").when(age <= 64, "45-64").otherwise("65+"))


def person_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Persons by age band and person type; invalid ages counted separately."""
    p = current_persons(landed.persons(spark, root), "person_type", "person_age")
    return (p.groupBy("person_type", age_band(parse_age("person_age")).alias("age_band"))
            .agg(_count().alias("persons")))


def dangerous_intersections(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """The ``k`` intersections with the most people hurt or killed."""
    facts = crash_facts(landed.crashes(spark, root), "on_street_name", "off_street_name")
    grouped = (facts.select("borough_n", "injured", "killed",
                            norm_upper("on_street_name").alias("on_street"),
                            norm_upper("off_street_name").alias("off_street"))
               .where(F.col("on_street").isNotNull() & F.col("off_street").isNotNull())
               .groupBy(F.col("borough_n").alias("borough"), "on_street", "off_street")
               .agg(_count().alias("crashes"), _sum("injured").alias("injured"),
                    _sum("killed").alias("killed")))
    order = [(F.col("injured") + F.col("killed")).desc(), F.col("crashes").desc(),
             F.col("borough").asc_nulls_last(), F.col("on_street").asc(), F.col("off_street").asc()]
    top = grouped.orderBy(*order).limit(k)
    # The window runs over the k rows that survive the top-k, not the table.
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "borough", "on_street", "off_street", "crashes", "injured", "killed"))


def severity_by_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle type: crashes, crashes that injured someone, and the share."""
    crashes = crash_facts(landed.crashes(spark, root)).select("collision_id", "injured")
    joined = _vehicle_types(spark, root).join(crashes, "collision_id", "inner")
    out = joined.groupBy("vehicle_type").agg(
        F.count_distinct("collision_id").alias("crashes"),
        F.count_distinct(F.when(F.col("injured") > 0, F.col("collision_id"))).alias("injury_crashes"))
    return out.withColumn("injury_share", F.col("injury_crashes") / F.col("crashes"))


def persons_per_crash_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many crashes have 0, 1, 2, ... distinct persons recorded."""
    crashes = current_crashes(landed.crashes(spark, root))
    per_crash = (landed.persons(spark, root).where(F.col("unique_id").isNotNull())
                 .groupBy("collision_id")
                 .agg(F.count_distinct("unique_id").alias("persons_in_crash")))
    joined = crashes.join(per_crash, "collision_id", "left")
    return (joined.groupBy(F.coalesce("persons_in_crash", F.lit(0)).cast("bigint")
                           .alias("persons_in_crash"))
            .agg(_count().alias("crashes")))


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    facts = crash_facts(landed.crashes(spark, root))
    return (facts.where(F.col("crash_ts").isNotNull())
            .groupBy(year_month("crash_ts").alias("crash_date_YM"))
            .agg(_count().alias("n_crashes")))


def year_over_year_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly crash counts against the same month a year earlier."""
    cur = _monthly(spark, root)
    prev = cur.select(
        F.format_string("%04d-%s", F.substring("crash_date_YM", 1, 4).cast("int") + 1,
                        F.substring("crash_date_YM", 6, 2)).alias("crash_date_YM"),
        F.col("n_crashes").alias("n_prev_year"))
    out = cur.join(prev, "crash_date_YM", "left")
    return out.withColumn("yoy_change",
                          (F.col("n_crashes") - F.col("n_prev_year")) / F.col("n_prev_year"))


def rolling_injuries_28d(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Daily crashes and injuries with a trailing ``days``-day injury total.

    Each day's total is spread to the ``days`` days it counts towards and
    summed per target day, an aggregation that partitions by day instead of
    one window over the whole calendar.
    """
    facts = crash_facts(landed.crashes(spark, root))
    daily = (facts.where(F.col("crash_ts").isNotNull())
             .groupBy(F.to_date("crash_ts").alias("crash_day"))
             .agg(_count().alias("crashes"), _sum("injured").alias("persons_injured")))
    spread = (daily.select(F.explode(F.sequence(F.col("crash_day"),
                                                F.date_add("crash_day", days - 1))).alias("crash_day"),
                           "persons_injured")
              .groupBy("crash_day").agg(_sum("persons_injured").alias("injured_28d")))
    return daily.join(spread, "crash_day", "inner")


def weekday_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Crashes by day of week (1 = Monday) and hour of day."""
    facts = crash_facts(landed.crashes(spark, root), "crash_time")
    t = parse_time("crash_time")
    return (facts.where(F.col("crash_ts").isNotNull() & t.isNotNull())
            .groupBy((F.pmod(F.dayofweek("crash_ts") + 5, 7) + 1).alias("weekday"),
                     hour_of(t).alias("hour"))
            .agg(_count().alias("crashes")))


def fatal_crash_persons(spark: SparkSession, root: str) -> DataFrame:
    """Every current person in a crash that killed someone, with crash context."""
    crashes = crash_facts(landed.crashes(spark, root)).where(F.col("killed") > 0)
    persons = current_persons(landed.persons(spark, root), "collision_id", "person_type",
                              "person_age", "bodily_injury", "complaint")
    return persons.join(crashes, "collision_id", "inner").select(
        "collision_id", F.col("crash_ts").alias("crash_date"), F.col("borough_n").alias("borough"),
        "unique_id", "person_type", "person_age", "bodily_injury", "complaint")


def pedestrian_actions(spark: SparkSession, root: str) -> DataFrame:
    """What pedestrians were doing and where, with injury counts."""
    p = current_persons(landed.persons(spark, root), "person_type", "ped_action", "ped_location",
                        "bodily_injury")
    return (p.where(F.col("person_type") == "Pedestrian")
            .groupBy("ped_action", "ped_location")
            .agg(_count().alias("persons"), F.count_if(is_injured()).alias("injured")))


def borough_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Crash and injury totals by borough and year, with borough subtotals
    and a grand total (a ``ROLLUP``)."""
    facts = crash_facts(landed.crashes(spark, root)).where(F.col("crash_ts").isNotNull())
    rolled = (facts.select(F.col("borough_n").alias("borough"), F.year("crash_ts").alias("year"),
                           "injured")
              .rollup("borough", "year")
              .agg(_count().alias("crashes"), _sum("injured").alias("persons_injured"),
                   F.grouping_id().alias("__gid")))
    level = (F.when(F.col("__gid") == 0, "borough_year").when(F.col("__gid") == 1, "borough")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "borough", "year", "crashes", "persons_injured")


def driver_license_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles in current crashes by borough and driver licence status."""
    crashes = crash_facts(landed.crashes(spark, root)).select("collision_id", "borough_n")
    joined = _vehicle_types(spark, root).join(crashes, "collision_id", "inner")
    return (joined.groupBy(F.col("borough_n").alias("borough"), "driver_license_status")
            .agg(_count().alias("vehicles")))


def safety_equipment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Injury and ejection rates of vehicle occupants by safety equipment."""
    p = current_persons(landed.persons(spark, root), "person_type", "safety_equipment",
                        "bodily_injury", "ejection")
    out = (p.where(F.col("person_type") == "Occupant").groupBy("safety_equipment")
           .agg(_count().alias("persons"), F.count_if(is_injured()).alias("injured"),
                F.count_if(is_ejected()).alias("ejected")))
    return out.withColumn("injured_share", F.col("injured") / F.col("persons"))


def zip_missing_coordinate_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of current crashes per ZIP code without usable coordinates."""
    c = current_crashes(landed.crashes(spark, root), "zip_code", "latitude", "longitude")
    flag = coords_missing(parse_number("latitude"), parse_number("longitude"))
    out = (c.groupBy(norm_stripped("zip_code").alias("zip_code"))
           .agg(_count().alias("crashes"), F.count_if(flag).alias("flagged")))
    return out.withColumn("flagged_share", F.col("flagged") / F.col("crashes"))


def factor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How often two contributing factors are cited together in one crash.

    A crash has at most five factors, so at most ten pairs per crash.
    """
    c = current_crashes(landed.crashes(spark, root), *schemas.FACTOR_COLUMNS)
    f = c.select(F.array_sort(cleaned_factors(*schemas.FACTOR_COLUMNS)).alias("f"))
    pairs = f.select(F.explode(F.flatten(F.transform(
        "f", lambda x, i: F.transform(F.slice("f", i + 2, 5),
                                      lambda y: F.struct(x.alias("factor_a"), y.alias("factor_b"))))))
        .alias("p"))
    return (pairs.groupBy(F.col("p.factor_a").alias("factor_a"), F.col("p.factor_b").alias("factor_b"))
            .agg(_count().alias("crashes")))


def occupancy_check(spark: SparkSession, root: str) -> DataFrame:
    """Reported occupants of each vehicle against the person records linked to it."""
    v = (transform_vehicles(landed.vehicles(spark, root)).where(F.col("unique_id").isNotNull())
         .select("merge_key_vehicle", "collision_id", "unique_id", "vehicle_occupants"))
    linked = (landed.persons(spark, root)
              .where(F.col("unique_id").isNotNull() & F.col("collision_id").isNotNull()
                     & F.col("vehicle_id").isNotNull())
              .groupBy(F.col("collision_id").alias("__cid"), F.col("vehicle_id").alias("__vid"))
              .agg(F.count_distinct("unique_id").alias("__n")))
    joined = v.join(linked, (v["collision_id"] == linked["__cid"]) & (v["unique_id"] == linked["__vid"]),
                    "left")
    reported = parse_digits("vehicle_occupants").try_cast("int")
    out = joined.select("merge_key_vehicle", "collision_id", "unique_id",
                        reported.alias("occupants_reported"),
                        F.coalesce("__n", F.lit(0)).cast("bigint").alias("persons_linked"))
    return out.withColumn("mismatch", F.when(F.col("occupants_reported").isNotNull(),
                                             F.col("occupants_reported") != F.col("persons_linked")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CUR = f"""cur AS (SELECT *, {_q.ts('crash_date')} AS ts, {_q.upper_('borough')} AS b,
       {_q.count_('number_of_persons_injured')} AS inj, {_q.count_('number_of_persons_killed')} AS kil
       FROM ({_q.CURRENT_CRASHES}))"""
_PCUR = f"pcur AS ({_q.CURRENT_PERSONS})"
_INJ = "(bodily_injury IS NOT NULL AND bodily_injury NOT IN ('Does Not Apply', 'Unknown'))"
_EJ = "(ejection IN ('Ejected', 'Partially Ejected'))"
_TV = f"tv AS (SELECT *, {_q.lower_('vehicle_type')} AS vt FROM ({TRANSFORM_VEHICLES_SQL}))"
_FACTOR_SET = _q.first_seen(_q.etl_factor_list(schemas.FACTOR_COLUMNS))

INJURIES_BY_BOROUGH_MONTH_SQL = f"""
WITH {_CUR}
SELECT b AS borough, {_q.ym('ts')} AS crash_date_YM, count(*) AS crashes,
       sum(inj)::BIGINT AS persons_injured, sum(kil)::BIGINT AS persons_killed,
       sum({_q.count_('number_of_pedestrians_injured')})::BIGINT AS pedestrians_injured,
       sum({_q.count_('number_of_cyclist_injured')})::BIGINT AS cyclist_injured,
       sum({_q.count_('number_of_motorist_injured')})::BIGINT AS motorist_injured
FROM cur WHERE ts IS NOT NULL GROUP BY 1, 2
"""

CRASHES_BY_DAY_PART_SQL = f"""
WITH {_CUR}
SELECT {_q.day_part(_q.seconds('crash_time') + ' // 3600')} AS hour_classification, b AS borough,
       count(*) AS crashes, sum(inj)::BIGINT AS persons_injured
FROM cur GROUP BY 1, 2
"""

TOP_CONTRIBUTING_FACTORS_SQL = f"""
WITH {_CUR},
cited AS (SELECT year(ts) AS year, unnest({_FACTOR_SET}) AS factor FROM cur WHERE ts IS NOT NULL),
counts AS (SELECT year, factor, count(*) AS crashes FROM cited GROUP BY 1, 2)
SELECT year::INT AS year, rank::INT AS rank, factor, crashes FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY crashes DESC, factor) AS rank FROM counts)
WHERE rank <= 10
"""

VEHICLE_TYPE_MIX_SQL = f"""
WITH {_TV}
SELECT vt AS vehicle_type, count(*) AS vehicles, count(DISTINCT collision_id) AS crashes
FROM tv GROUP BY 1
"""

PERSON_OUTCOMES_BY_TYPE_SQL = f"""
WITH {_PCUR}
SELECT person_type, count(*) AS persons, count(*) FILTER (WHERE {_INJ}) AS injured,
       count(*) FILTER (WHERE {_EJ}) AS ejected
FROM pcur GROUP BY 1
"""

_AGE = _q.digits("person_age")
PERSON_AGE_BANDS_SQL = f"""
WITH {_PCUR}, a AS (SELECT person_type, CASE WHEN {_AGE} BETWEEN 0 AND 120 THEN {_AGE} END AS age FROM pcur)
SELECT person_type, CASE WHEN age IS NULL THEN 'invalid' WHEN age <= 17 THEN '0-17'
       WHEN age <= 24 THEN '18-24' WHEN age <= 44 THEN '25-44' WHEN age <= 64 THEN '45-64'
       ELSE '65+' END AS age_band, count(*) AS persons
FROM a GROUP BY 1, 2
"""

DANGEROUS_INTERSECTIONS_SQL = f"""
WITH {_CUR},
g AS (SELECT b AS borough, {_q.upper_('on_street_name')} AS on_street,
             {_q.upper_('off_street_name')} AS off_street, count(*) AS crashes,
             sum(inj)::BIGINT AS injured, sum(kil)::BIGINT AS killed
      FROM cur WHERE {_q.upper_('on_street_name')} IS NOT NULL
                 AND {_q.upper_('off_street_name')} IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT rank::INT AS rank, borough, on_street, off_street, crashes, injured, killed FROM (
  SELECT *, row_number() OVER (ORDER BY injured + killed DESC, crashes DESC, borough NULLS LAST,
                               on_street, off_street) AS rank FROM g)
WHERE rank <= 25
"""

SEVERITY_BY_VEHICLE_TYPE_SQL = f"""
WITH {_CUR}, {_TV}
SELECT vt AS vehicle_type, count(DISTINCT cur.collision_id) AS crashes,
       count(DISTINCT cur.collision_id) FILTER (WHERE inj > 0) AS injury_crashes,
       count(DISTINCT cur.collision_id) FILTER (WHERE inj > 0) / count(DISTINCT cur.collision_id) AS injury_share
FROM tv JOIN cur ON tv.collision_id = cur.collision_id GROUP BY 1
"""

PERSONS_PER_CRASH_HISTOGRAM_SQL = f"""
WITH {_CUR},
pc AS (SELECT collision_id, count(DISTINCT unique_id) AS n FROM persons
       WHERE unique_id IS NOT NULL GROUP BY 1)
SELECT coalesce(n, 0) AS persons_in_crash, count(*) AS crashes
FROM cur LEFT JOIN pc ON cur.collision_id = pc.collision_id GROUP BY 1
"""

YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH {_CUR},
m AS (SELECT {_q.ym('ts')} AS ym, count(*) AS n FROM cur WHERE ts IS NOT NULL GROUP BY 1)
SELECT a.ym AS crash_date_YM, a.n AS n_crashes, p.n AS n_prev_year,
       (a.n - p.n) / p.n AS yoy_change
FROM m a LEFT JOIN m p
  ON p.ym = printf('%04d-%s', CAST(substr(a.ym, 1, 4) AS INT) - 1, substr(a.ym, 6, 2))
"""

ROLLING_INJURIES_28D_SQL = f"""
WITH {_CUR},
d AS (SELECT CAST(ts AS DATE) AS crash_day, count(*) AS crashes, sum(inj)::BIGINT AS persons_injured
      FROM cur WHERE ts IS NOT NULL GROUP BY 1)
SELECT a.crash_day, a.crashes, a.persons_injured,
       (SELECT sum(b.persons_injured) FROM d b
        WHERE b.crash_day BETWEEN a.crash_day - INTERVAL 27 DAY AND a.crash_day)::BIGINT AS injured_28d
FROM d a
"""

WEEKDAY_HOUR_COUNTS_SQL = f"""
WITH {_CUR}, t AS (SELECT ts, {_q.seconds('crash_time')} AS secs FROM cur)
SELECT isodow(ts)::INT AS weekday, (secs // 3600)::INT AS hour, count(*) AS crashes
FROM t WHERE ts IS NOT NULL AND secs IS NOT NULL GROUP BY 1, 2
"""

FATAL_CRASH_PERSONS_SQL = f"""
WITH {_CUR}, {_PCUR}
SELECT cur.collision_id, cur.ts AS crash_date, cur.b AS borough, pcur.unique_id, pcur.person_type,
       pcur.person_age, pcur.bodily_injury, pcur.complaint
FROM pcur JOIN cur ON pcur.collision_id = cur.collision_id WHERE cur.kil > 0
"""

PEDESTRIAN_ACTIONS_SQL = f"""
WITH {_PCUR}
SELECT ped_action, ped_location, count(*) AS persons, count(*) FILTER (WHERE {_INJ}) AS injured
FROM pcur WHERE person_type = 'Pedestrian' GROUP BY 1, 2
"""

BOROUGH_MONTH_ROLLUP_SQL = f"""
WITH {_CUR}, y AS (SELECT b, year(ts)::INT AS yr, inj FROM cur WHERE ts IS NOT NULL)
SELECT 'borough_year' AS level, b AS borough, yr AS year, count(*) AS crashes,
       sum(inj)::BIGINT AS persons_injured FROM y GROUP BY b, yr
UNION ALL
SELECT 'borough', b, NULL, count(*), sum(inj)::BIGINT FROM y GROUP BY b
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(inj)::BIGINT FROM y
"""

DRIVER_LICENSE_BY_BOROUGH_SQL = f"""
WITH {_CUR}, {_TV}
SELECT cur.b AS borough, tv.driver_license_status, count(*) AS vehicles
FROM tv JOIN cur ON tv.collision_id = cur.collision_id GROUP BY 1, 2
"""

SAFETY_EQUIPMENT_OUTCOMES_SQL = f"""
WITH {_PCUR}
SELECT safety_equipment, count(*) AS persons, count(*) FILTER (WHERE {_INJ}) AS injured,
       count(*) FILTER (WHERE {_EJ}) AS ejected,
       count(*) FILTER (WHERE {_INJ}) / count(*) AS injured_share
FROM pcur WHERE person_type = 'Occupant' GROUP BY 1
"""

ZIP_MISSING_COORDINATE_RATES_SQL = f"""
WITH {_CUR}
SELECT NULLIF({_q.strip('zip_code')}, '') AS zip_code, count(*) AS crashes,
       count(*) FILTER (WHERE {_q.flag()}) AS flagged,
       count(*) FILTER (WHERE {_q.flag()}) / count(*) AS flagged_share
FROM cur GROUP BY 1
"""

FACTOR_PAIRS_SQL = f"""
WITH {_CUR},
f AS (SELECT collision_id, unnest({_FACTOR_SET}) AS factor FROM cur)
SELECT a.factor AS factor_a, b.factor AS factor_b, count(*) AS crashes
FROM f a JOIN f b ON a.collision_id = b.collision_id AND a.factor < b.factor
GROUP BY 1, 2
"""

OCCUPANCY_CHECK_SQL = f"""
WITH {_TV},
pl AS (SELECT collision_id, vehicle_id, count(DISTINCT unique_id) AS n FROM persons
       WHERE unique_id IS NOT NULL GROUP BY 1, 2),
v AS (SELECT merge_key_vehicle, tv.collision_id, unique_id,
             TRY_CAST({_q.digits('vehicle_occupants')} AS INT) AS occ, coalesce(pl.n, 0) AS linked
      FROM tv LEFT JOIN pl ON tv.collision_id = pl.collision_id AND tv.unique_id = pl.vehicle_id
      WHERE tv.unique_id IS NOT NULL)
SELECT merge_key_vehicle, collision_id, unique_id, occ AS occupants_reported, linked AS persons_linked,
       CASE WHEN occ IS NULL THEN NULL ELSE occ <> linked END AS mismatch
FROM v
"""
