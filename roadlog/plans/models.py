"""Learned fill-ins: coordinates from address parts, borough from coordinates.

Both models are learned with aggregations over the training crashes and
applied with joins, so training and scoring are ordinary distributed jobs.
Holdout crashes (id divisible by 5) measure the models on known answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.functions import norm_upper, parse_number
from roadlog.operators.coords import coords_missing, in_city_box
from roadlog.operators.impute import level_key
from roadlog.operators.stats import exact_medians
from roadlog.plans.current import current_crashes
from roadlog.sources import landed

# Candidate address levels.  Which level is trusted first is learned from
# the training crashes (see fit_coordinates), not fixed here.
ADDRESS_LEVELS = (
    ("borough", "on_street_name", "off_street_name"),
    ("zip_code", "on_street_name", "off_street_name"),
    ("on_street_name", "off_street_name"),
    ("zip_code", "on_street_name"),
    ("borough", "on_street_name"),
    ("zip_code",),
    ("on_street_name",),
    ("off_street_name",),
    ("borough",),
)
FEATURES = ("borough", "zip_code", "on_street_name", "off_street_name")
KM_PER_DEG_LAT = 111.2
KM_PER_DEG_LON = 84.2  # at the city's latitude


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    c = current_crashes(landed.crashes(spark, root), "latitude", "longitude", *FEATURES)
    lat, lon = parse_number("latitude"), parse_number("longitude")
    return c.withColumns({"lat": lat, "lon": lon, "flagged": coords_missing(lat, lon),
                          "id_num": F.col("collision_id").try_cast("bigint")})


def _candidate_keys(df: DataFrame, levels) -> DataFrame:
    """One row per (crash, level) whose address key is complete, plus the
    catch-all key ``*`` (level ``len(levels)``) for crashes with any feature."""
    keys = [F.struct(F.lit(i).alias("level"),
                     F.concat_ws("|", F.lit(i), level_key(parts)).alias("key"),
                     level_key(parts).isNotNull().alias("ok"))
            for i, parts in enumerate(levels)]
    any_feature = F.lit(False)
    for f in FEATURES:
        any_feature = any_feature | level_key([f]).isNotNull()
    keys.append(F.struct(F.lit(len(levels)).alias("level"), F.lit("*").alias("key"),
                         any_feature.alias("ok")))
    return (df.select("collision_id", F.explode(F.array(*keys)).alias("k"))
            .where(F.col("k.ok"))
            .select("collision_id", F.col("k.level").alias("level"), F.col("k.key").alias("key")))


def fit_coordinates(train: DataFrame, levels=ADDRESS_LEVELS) -> DataFrame:
    """Per address key of every level: median latitude and longitude, and the
    level's learned error.

    A level's error is the pooled within-key spread (in km) of the training
    crashes sharing a key; a level whose keys do not locate crashes (say,
    street names reused all over the city) scores badly and is used only
    after better ones.  A level in which no key repeats has no measured error
    and comes last.
    """
    keyed = _candidate_keys(train, levels).join(train.select("collision_id", "lat", "lon"),
                                                "collision_id")
    per_key = keyed.groupBy("level", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.var_samp("lat"), F.lit(0.0)).alias("var_lat"),
        F.coalesce(F.var_samp("lon"), F.lit(0.0)).alias("var_lon"))
    sq_km = (F.col("var_lat") * KM_PER_DEG_LAT ** 2 + F.col("var_lon") * KM_PER_DEG_LON ** 2)
    level_error = per_key.groupBy("level").agg(
        F.coalesce(F.sqrt(F.try_divide(F.sum((F.col("n") - 1) * sq_km), F.sum(F.col("n") - 1))),
                   F.lit(float("inf"))).alias("level_error_km"))
    lat = exact_medians(keyed.select("key", "lat"), "key", "lat", "pred_lat")
    lon = exact_medians(keyed.select("key", "lon"), "key", "lon", "pred_lon")
    return (per_key.select("level", "key").join(level_error, "level")
            .join(lat, "key").join(lon, "key"))


def predict_coordinates(model: DataFrame, rows: DataFrame, levels=ADDRESS_LEVELS) -> DataFrame:
    """Predicted coordinates from the known address key of the level with
    the smallest learned error; null only when all four features are empty
    (the catch-all key always exists once any feature is present)."""
    scored = _candidate_keys(rows, levels).join(model.drop("level"), "key", "inner")
    best = scored.groupBy("collision_id").agg(
        F.min_by(F.struct("pred_lat", "pred_lon"), F.struct("level_error_km", "level")).alias("p"))
    return rows.join(best, "collision_id", "left").select(
        "*", F.col("p.pred_lat").alias("pred_lat"), F.col("p.pred_lon").alias("pred_lon")).drop("p")


def coordinate_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn coordinates from address parts; predict for holdout and flagged crashes."""
    c = _prepared(spark, root)
    good = c.where(~F.col("flagged") & in_city_box("lat", "lon"))
    train = good.where(F.pmod(F.col("id_num"), 5) != 0)
    holdout = good.where(F.pmod(F.col("id_num"), 5) == 0).withColumn("role", F.lit("holdout"))
    flagged = c.where(F.col("flagged")).withColumn("role", F.lit("flagged"))
    model = fit_coordinates(train)
    scored = predict_coordinates(model, holdout.unionByName(flagged))
    return scored.select("collision_id", "role", "pred_lat", "pred_lon")


# Grid resolutions in degrees, finest first, for the borough vote.
GRID_STEPS = (0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.25)


def _cells(df: DataFrame, steps=GRID_STEPS) -> DataFrame:
    """Grid cell of every resolution, plus the catch-all cell ``*`` last."""
    cells = [F.struct(F.lit(i).alias("rank"), F.format_string(
        "%d|%d|%d", F.lit(i), F.floor(F.col("lat") / s).cast("long"),
        F.floor(F.col("lon") / s).cast("long")).alias("cell")) for i, s in enumerate(steps)]
    cells.append(F.struct(F.lit(len(steps)).alias("rank"), F.lit("*").alias("cell")))
    return df.select("collision_id", F.explode(F.array(*cells)).alias("c")).select(
        "collision_id", F.col("c.rank").alias("rank"), F.col("c.cell").alias("cell"))


def fit_borough_grid(train: DataFrame, steps=GRID_STEPS) -> DataFrame:
    """Majority borough per grid cell at every resolution (ties to the
    alphabetically last name)."""
    votes = (_cells(train, steps).join(train.select("collision_id", "borough_n"), "collision_id")
             .groupBy("cell", "borough_n").agg(F.count(F.lit(1)).alias("n")))
    return votes.groupBy("cell").agg(F.max(F.struct("n", "borough_n")).alias("m")).select(
        "cell", F.col("m.borough_n").alias("borough_pred"))


def borough_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Borough from coordinates: majority vote of training crashes in the
    finest grid cell that has any (the whole city as the last resort)."""
    c = _prepared(spark, root).withColumn("borough_n", norm_upper("borough"))
    boxed = c.where(in_city_box("lat", "lon"))
    known = boxed.where(F.col("borough_n").isNotNull())
    train = known.where(F.pmod(F.col("id_num"), 5) != 0)
    holdout = known.where(F.pmod(F.col("id_num"), 5) == 0).withColumn("role", F.lit("holdout"))
    missing = boxed.where(F.col("borough_n").isNull()).withColumn("role", F.lit("missing"))
    model = fit_borough_grid(train)
    rows = holdout.unionByName(missing)
    best = (_cells(rows).join(model, "cell", "inner").groupBy("collision_id")
            .agg(F.min_by("borough_pred", "rank").alias("borough_pred")))
    return rows.join(best, "collision_id", "left").select("collision_id", "role", "borough_pred")
