"""How likely a crash is to have injured someone, learned from its circumstances.

Where, when and who was involved describe a crash; counts of people hurt and what
persons report about their injuries do not, since they would give the answer away.  A
logistic regression learns from crashes with a known injury count and fills in the
others.  A fifth of the known crashes, by id, is held out to judge it on.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.functions import norm_upper, parse_date
from roadlog.functions.dates import time_seconds
from roadlog.functions.numbers import parse_digits
from roadlog.operators.dedup import keep_last
from roadlog.plans.current import current_crashes, current_persons
from roadlog.session import run_dir
from roadlog.sources import landed

#: Persons are counted per type; types not listed count as others.
PERSON_TYPES = {"pedestrians": "Pedestrian", "cyclists": "Bicyclist", "occupants": "Occupant"}
#: Hashed features; categories are few, so collisions are rare.
FEATURES = 2 ** 11
PENALTY = 1e-3


def _how_many(n: Column) -> Column:
    """A count as a category: none, one, two, and so on up to five or more."""
    return F.least(F.coalesce(n, F.lit(0)), F.lit(5)).cast("string")


def circumstances(crashes: DataFrame, vehicles: DataFrame, persons: DataFrame) -> DataFrame:
    """One row of text categories per current crash, with its ``injured`` label.

    ``injured`` is null where the count of injured persons is not a number.  The people
    and vehicles of a crash are counted before they meet it.
    """
    people = current_persons(persons, "collision_id", "person_type").groupBy("collision_id").agg(
        *[F.count_if(F.col("person_type") == t).alias(name) for name, t in PERSON_TYPES.items()],
        F.count("*").alias("people"))
    machines = (keep_last(vehicles.select("unique_id", "collision_id", "_seq"), "unique_id", drop_null_keys=True)
                .groupBy("collision_id").agg(F.count("*").alias("vehicles")))
    rows = current_crashes(crashes, "crash_date", "crash_time", "borough", "number_of_persons_injured",
                           "contributing_factor_vehicle_1", "vehicle_type_code1")
    counted = rows.join(people, "collision_id", "left").join(machines, "collision_id", "left")
    unknown = lambda c: F.coalesce(c, F.lit("unknown"))
    exposed = F.concat_ws("/", _how_many(F.col("pedestrians")), _how_many(F.col("cyclists")))
    return counted.select(
        "collision_id", (parse_digits("number_of_persons_injured") > 0).cast("double").alias("injured"),
        exposed.alias("exposed"),
        *[_how_many(F.col(c)).alias(c) for c in (*PERSON_TYPES, "people", "vehicles")],
        unknown(norm_upper("borough")).alias("borough"),
        unknown(F.floor(time_seconds("crash_time") / 3600).cast("string")).alias("hour"),
        unknown(F.dayofweek(parse_date("crash_date")).cast("string")).alias("weekday"),
        unknown(norm_upper("contributing_factor_vehicle_1")).alias("factor"),
        unknown(norm_upper("vehicle_type_code1")).alias("vehicle_type"))


def predict_injury(known: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` with ``p_injured``, learned from the ``injured`` crashes in ``known``.

    If all known crashes had the same outcome there is nothing to tell crashes apart by,
    and its share is the answer; without any, it is one half.
    """
    n, share = known.agg(F.count("*"), F.avg("injured")).first()
    if not n or share in (0.0, 1.0):
        return asked.withColumn("p_injured", F.lit(share if n else 0.5))
    categories = [c for c in known.columns if c not in ("collision_id", "role", "injured")]
    hasher = FeatureHasher(inputCols=categories, outputCol="features", numFeatures=FEATURES)
    model = LogisticRegression(labelCol="injured", regParam=PENALTY).fit(hasher.transform(known))
    scored = model.transform(hasher.transform(asked))
    return scored.withColumn("p_injured", vector_to_array("probability")[1]).select(*asked.columns, "p_injured")


def injury_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of injury for held-out crashes and for those whose count is missing.

    The circumstances are staged, since learning reads them many times.
    """
    rows = circumstances(landed.crashes(spark, root), landed.vehicles(spark, root), landed.persons(spark, root))
    held_out = F.coalesce(F.col("collision_id").try_cast("decimal(38,0)") % 5 == 0, F.lit(False))
    role = F.when(F.col("injured").isNull(), "missing").when(held_out, "holdout").otherwise("training")
    path = f"{run_dir(spark, 'injury_risk_model')}/circumstances"
    rows.withColumn("role", role).write.parquet(path)
    staged = spark.read.parquet(path)
    asked = staged.where("role <> 'training'").drop("injured")
    return predict_injury(staged.where("role = 'training'"), asked).select("collision_id", "role", "p_injured")
