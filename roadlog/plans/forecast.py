"""Forecasting how many crashes each ZIP code will have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.functions import parse_date
from roadlog.functions.text import strip_ws
from roadlog.plans.current import current_crashes
from roadlog.session import run_dir
from roadlog.sources import landed

#: How much a year counts against the one after it.
YEAR_WEIGHT = 0.7


def forecast_year(monthly: DataFrame, year: int, since: int, weight: float = YEAR_WEIGHT) -> DataFrame:
    """Expected crashes per ``zip_code`` and ``month`` of ``year``, learned from the years ``since`` then.

    ``monthly`` has the counted crashes ``n`` per ``zip_code``, ``year`` and month ``m``.  A ZIP
    code's level is its average month, recent years counting more; months without
    crashes count as none.  How much busier a month is than others is taken from all
    ZIP codes together, since one alone has too few crashes to tell.
    """
    known = monthly.where(F.col("year").between(since, year - 1))
    months = 12 * sum(weight ** age for age in range(year - since))
    levels = known.groupBy("zip_code").agg(
        (F.sum(F.col("n") * F.pow(F.lit(weight), F.lit(year - 1) - F.col("year"))) / months).alias("level"))
    city = known.groupBy().pivot("m", list(range(1, 13))).agg(F.sum("n"))
    counts = F.array(*[F.coalesce(F.col(str(m)), F.lit(0)) for m in range(1, 13)])
    busy = city.select(F.posexplode(counts).alias("at", "n"), F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b).alias("all"))
    season = busy.select((F.col("at") + 1).alias("m"), (12 * F.col("n") / F.col("all")).alias("season"))
    return (levels.select("zip_code", "level", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
            .join(F.broadcast(season), "m")
            .select("zip_code", F.format_string(f"{year}-%02d", "m").alias("month"), (F.col("level") * F.col("season")).alias("predicted")))


def crash_forecast(spark: SparkSession, root: str, since: int = 2016, last: int = 2025) -> DataFrame:
    """Expected crashes per ZIP code and month of the year after ``last``, and of ``last`` itself.

    The forecast of ``last`` knows only earlier crashes, so comparing it with what
    happened tells how good the other is.  ZIP codes without an earlier crash since
    ``since`` have no rows.
    """
    rows = current_crashes(landed.crashes(spark, root), "zip_code", "crash_date").select(
        strip_ws("zip_code").alias("zip_code"), parse_date("crash_date").alias("at"))
    path = run_dir(spark, "crash_forecast")
    (rows.where("zip_code != '' and at is not null")
     .groupBy("zip_code", F.year("at").alias("year"), F.month("at").alias("m")).agg(F.count("*").alias("n")).write.parquet(path))
    monthly = spark.read.parquet(path)
    tested = forecast_year(monthly, last, since)
    ahead = forecast_year(monthly, last + 1, since)
    return tested.union(ahead.join(tested.select("zip_code").distinct(), "zip_code", "left_semi").select(*tested.columns))
