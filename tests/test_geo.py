"""Coordinate imputation, resolver enrichment and reply settling."""

from datetime import datetime
from statistics import median

from pyspark.sql import functions as F

from roadlog.operators.coords import with_coord_flags
from roadlog.operators.enrich import enrich, resolve_with_retries
from roadlog.operators.impute import impute_coords
from roadlog.operators.stats import median_of_others, middle_values
from roadlog.plans.geo import settle_replies
from roadlog.session import run_dir

ADDR = "collision_id string, borough string, zip_code string, on_street_name string, " \
       "off_street_name string, cross_street_name string, latitude string, longitude string"


def test_imputation_levels(spark):
    rows = [
        ("1", "B", "11201", "MAIN", "FRONT", None, "40.70", "-73.99"),
        ("2", "b ", "11201", "main", "FRONT", None, "40.72", "-73.97"),
        ("3", "B", "11201", "MAIN", "YORK", None, "40.80", "-73.90"),
        ("4", "B", "11201", " MAIN", "front", None, None, None),
        ("5", "B", None, "MAIN", None, None, "0", "-73.1"),
        ("6", None, "11201", None, None, None, "x", None),
        ("7", "Q", None, "NOWHERE", None, None, None, None),
        ("8", "B", "", "", "", None, "NaN", "1"),
    ]
    df = with_coord_flags(spark.createDataFrame(rows, ADDR))
    got = {r["collision_id"]: (r["Lat_x"], r["Lon_y"], r["coord_source"])
           for r in impute_coords(df).collect()}
    assert got["1"] == (40.70, -73.99, "original")
    assert got["4"][2] == "intersection"
    assert abs(got["4"][0] - 40.71) < 1e-9 and abs(got["4"][1] + 73.98) < 1e-9
    assert got["5"][2] == "street" and abs(got["5"][0] - 40.72) < 1e-9
    assert got["6"][2] == "zip_code" and abs(got["6"][1] + 73.97) < 1e-9
    assert got["7"] == (None, None, "none")
    assert got["8"] == (None, None, "none")


def test_retry_rule_with_stub_resolver():
    waits = []

    def make(replies):
        it = iter(replies)
        return lambda request: next(it)

    assert resolve_with_retries(make([(429, None), (429, None), (200, "(1, 2)")]), "r",
                                sleep=waits.append) == (200, "(1, 2)", 3)
    assert waits == [60.0, 60.0]
    assert resolve_with_retries(make([(429, None)] * 3), "r", sleep=waits.append)[:2] == (429, None)
    assert resolve_with_retries(make([(500, "boom"), (200, "(1, 2)")]), "r",
                                sleep=waits.append) == (500, "boom", 1)


def test_enrich_sends_only_flagged_rows_once(spark):
    rows = [("1", "B", "1", "A", "C", None, "40.7", "-74.0"),
            ("2", "B", "1", "A", "C", None, None, None),
            ("3", "B", "1", "A", "C", None, None, None),
            ("4", "Q", "2", "D", None, None, "0", "-73.9")]
    df = with_coord_flags(spark.createDataFrame(rows, ADDR))

    # A made-up resolver for the test: a fixed answer per borough.
    def resolver(request):
        if "borough: Q" in request:
            return 500, "server error"
        return 200, "(40.5, -74.1)"

    stage = f"{run_dir(spark, 'test_enrich')}/resolved"
    out = enrich(df, "flag_orig_latlong_missing", resolver, stage, sleep=lambda s: None)
    got = {r["collision_id"]: (r["Lat_x_AI"], r["Lon_y_AI"]) for r in out.collect()}
    assert got == {"1": (None, None), "2": (40.5, -74.1), "3": (40.5, -74.1), "4": (None, None)}
    # Rows 2 and 3 share one address, so two distinct requests were sent.
    assert spark.read.parquet(stage).count() == 2


def test_settle_replies_order_and_statuses(spark):
    t = datetime(2026, 1, 1)
    rows = [
        (1, "a", t.replace(minute=1), 429, "rate"), (2, "a", t.replace(minute=2), 429, "rate"),
        (3, "a", t.replace(minute=3), 200, "(40.1, -74.2)"),
        (4, "b", t.replace(minute=1), 429, "rate"), (5, "b", t.replace(minute=2), 429, "rate"),
        (6, "b", t.replace(minute=3), 429, "rate"), (7, "b", t.replace(minute=4), 200, "(1, 1)"),
        (8, "c", t.replace(minute=1), 500, "boom"), (9, "c", t.replace(minute=2), 200, "(1, 1)"),
        (11, "d", t.replace(minute=1), 200, "[40, -73]"),
        (13, "e", t.replace(minute=5), 200, "(2, 2)"), (12, "e", t.replace(minute=5), 200, "(3, 3)"),
    ]
    df = spark.createDataFrame(rows, "reply_id long, collision_id string, requested_at timestamp_ntz, "
                                     "http_status int, reply string")
    got = {r["collision_id"]: (r["Lat_x_AI"], r["Lon_y_AI"]) for r in settle_replies(df).collect()}
    assert got == {"a": (40.1, -74.2), "c": (None, None), "d": (None, None), "e": (3.0, 3.0)}
    assert "b" not in got


def test_median_of_the_other_values(spark):
    groups = {"a": [1.0], "b": [5.0, 1.0], "c": [3.0, 1.0, 2.0], "d": [4.0, 4.0, 1.0, 9.0, 4.0, 7.0], "e": [2.0] * 5}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    found = df.join(middle_values(df, "k", "v"), "k").select("k", "v", median_of_others(F.col("v"), F.col("middle")))
    want = [(k, v, median(values[:i] + values[i + 1:]))
            for k, values in groups.items() for i, v in enumerate(values) if len(values) > 1]
    assert sorted(map(tuple, found.collect())) == sorted(want)
