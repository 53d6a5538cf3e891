"""Which contributing factors go with injury, comparing like crashes with like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog import schemas
from roadlog.functions import cleaned_factors, norm_upper, parse_date
from roadlog.functions.dates import day_part, parse_time
from roadlog.functions.numbers import parse_digits
from roadlog.plans import sql_parts as _q
from roadlog.plans.current import current_crashes
from roadlog.sources import landed


def factor_injury_odds(spark: SparkSession, root: str) -> DataFrame:
    """Odds of injury with a factor against those without it (Mantel-Haenszel).

    Crashes are compared within the same borough, year and part of the day, so that a
    factor does not look dangerous only because it is common where or when people get
    hurt more often.  Crashes with an unknown injury count are left out.  One row per
    factor; ``odds_ratio`` is null where nothing speaks against the factor.
    """
    crashes = current_crashes(landed.crashes(spark, root), "crash_date", "crash_time", "borough",
                              "number_of_persons_injured", *schemas.FACTOR_COLUMNS)
    # A null inside the struct is a value like any other, both when grouping and when joining.
    group = F.struct(norm_upper("borough").alias("borough"), F.year(parse_date("crash_date")).alias("year"),
                     day_part(parse_time("crash_time")).alias("part"))
    rows = crashes.select(group.alias("group"), (parse_digits("number_of_persons_injured") > 0).cast("long").alias("injured"),
                          cleaned_factors(*schemas.FACTOR_COLUMNS).alias("factors")).where("injured is not null")
    totals = rows.groupBy("group").agg(F.count("*").alias("n"), F.sum("injured").alias("n_injured"))
    cited = (rows.select("group", "injured", F.explode("factors").alias("factor")).groupBy("group", "factor")
             .agg(F.count("*").alias("crashes"), F.sum("injured").alias("a")))
    table = cited.join(totals, "group").withColumn("b", F.expr("crashes - a"))
    return (table.groupBy("factor").agg(
        F.sum("crashes").alias("crashes"), F.sum("a").alias("injured_crashes"),
        F.sum(F.expr("a * (n - n_injured - b) / n")).alias("with"), F.sum(F.expr("b * (n_injured - a) / n")).alias("without"))
        .select("factor", "crashes", "injured_crashes", F.expr("`with` / nullif(`without`, 0)").alias("odds_ratio")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FACTOR_INJURY_ODDS_SQL = f"""
WITH c AS (SELECT {_q.upper_('borough')} AS b, year({_q.ts('crash_date')}) AS y,
                  {_q.day_part(f"({_q.seconds('crash_time')} // 3600)")} AS p,
                  {_q.digits('number_of_persons_injured')} > 0 AS hurt,
                  {_q.first_seen(_q.etl_factor_list(schemas.FACTOR_COLUMNS))} AS factors
           FROM ({_q.CURRENT_CRASHES})),
k AS (SELECT * FROM c WHERE hurt IS NOT NULL),
f AS (SELECT DISTINCT unnest(factors) AS factor FROM k),
t AS (SELECT factor, count(*) AS n,
             count(*) FILTER (hurt AND list_contains(factors, factor)) AS a,
             count(*) FILTER (NOT hurt AND list_contains(factors, factor)) AS b,
             count(*) FILTER (hurt AND NOT list_contains(factors, factor)) AS c,
             count(*) FILTER (NOT hurt AND NOT list_contains(factors, factor)) AS d
      FROM k, f GROUP BY factor, k.b, y, p)
SELECT factor, sum(a + b)::BIGINT AS crashes, sum(a)::BIGINT AS injured_crashes,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM t GROUP BY factor
"""
