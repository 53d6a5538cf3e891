"""Column functions on small hand-built rows, odd values included."""

from datetime import datetime

from pyspark.sql import functions as F

from roadlog.functions import (combine_to_string, composite_key, day_part, month_name, pack_clean,
                               parse_coord_pair, parse_count, parse_date, parse_number, parse_time,
                               sentinel_key, strip_ws, time_12h, year_month)


def _one(spark, expr_fn, values, col_type="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {col_type}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_combine_to_string_etl_rules(spark):
    rows = [
        ("Speed", "Unspecified", "Speed", None, "Glare"),
        (" Speed ", "Speed", "speed", "", None),
        ("UNSPECIFIED", "NaN", "nan", " ", None),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    got = [r[0] for r in df.select(combine_to_string("a", "b", "c", "d", "e")).collect()]
    assert got == ["Speed, Glare", "Speed, speed", "", ""]


def test_pack_clean_notebook_rules(spark):
    rows = [
        ("Speed", "Unspecified", "Speed", None, "Glare"),
        (" Speed ", "Speed", "speed", "", None),
        ("UNSPECIFIED", "NaN", "nan", " ", None),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    got = [r[0] for r in df.select(pack_clean("a", "b", "c", "d", "e")).collect()]
    assert got == [["Speed", "Glare"], [" Speed ", "Speed", "speed"], ["UNSPECIFIED", "NaN", " "], []]


def test_parse_date_and_month_parts(spark):
    vals = ["2021-09-11T00:00:00.000", "2021-02-30T00:00:00.000", "n/a", "", None, "09/11/2021",
            "2021-09-11", " 2021-09-11"]
    got = _one(spark, parse_date, vals)
    assert got[0] == datetime(2021, 9, 11)
    assert got[1:6] == [None] * 5
    assert got[6] == datetime(2021, 9, 11)
    assert got[7] is None
    df = spark.createDataFrame([("2021-09-11T00:00:00.000",)], "v string")
    row = df.select(year_month(parse_date("v")), month_name(parse_date("v"))).first()
    assert tuple(row) == ("2021-09", "September")


def test_time_parsing_and_labels(spark):
    vals = ["0:00", "6:59", "7:00", "10:59", "11:00", "13:59", "14:00", "18:59", "19:00", "22:59",
            "23:00", "24:00", "x", None, "--:--", "7:05 PM", "12:30 am", "09:15:00", "7:5"]
    df = spark.createDataFrame([(v,) for v in vals], "v string").withColumn("t", parse_time("v"))
    rows = df.select("t", time_12h("t"), day_part("t"), day_part("t", as_written=True)).collect()
    t = [r[0] for r in rows]
    assert t[:11] == ["00:00:00", "06:59:00", "07:00:00", "10:59:00", "11:00:00", "13:59:00",
                      "14:00:00", "18:59:00", "19:00:00", "22:59:00", "23:00:00"]
    assert t[11:15] == [None] * 4
    assert t[15:18] == ["19:05:00", "00:30:00", "09:15:00"]
    assert t[18] is None
    twelve = [r[1] for r in rows]
    assert twelve[:11] == ["12:00 AM", "06:59 AM", "07:00 AM", "10:59 AM", "11:00 AM", "01:59 PM",
                           "02:00 PM", "06:59 PM", "07:00 PM", "10:59 PM", "11:00 PM"]
    parts = [r[2] for r in rows][:11]
    assert parts == ["Night", "Night", "Morning", "Morning", "Midday", "Midday", "Afternoon",
                     "Afternoon", "Evening", "Evening", "Night"]
    written = [r[3] for r in rows][:11]
    assert written == ["Night", "Night"] + ["Morning"] * 8 + ["Night"]
    assert [r[2] for r in rows][11] is None and [r[3] for r in rows][11] is None


def test_number_rule(spark):
    vals = ["40.7", " -74.0 ", "0.0", "0", "NaN", "40.7x", "", None, "1e999", "inf", "-201.2370000",
            "1d", "+3", "2E-3"]
    got = _one(spark, parse_number, vals)
    assert got == [40.7, -74.0, 0.0, 0.0, None, None, None, None, None, None, -201.237, None, 3.0,
                   0.002]


def test_count_rule(spark):
    got = _one(spark, parse_count, ["3", " 12 ", "-1", "x", None, "", "1.0"])
    assert got == [3, 12, 0, 0, 0, 0, 0]


def test_keys(spark):
    rows = [("1", "10"), ("1", None), (None, "7"), ("2", " "), ("2", ""), ("3", " 5")]
    df = spark.createDataFrame(rows, "p string, c string")
    got = df.select(composite_key("p", "c"), sentinel_key("p", "c")).collect()
    assert [r[0] for r in got] == ["1_10", "1_nan", "nan_7", "2_ ", "2_", "3_ 5"]
    assert [r[1] for r in got] == ["1_10", "1_NULL", "nan_7", "2_NULL", "2_NULL", "3_ 5"]


def test_strip_matches_python(spark):
    vals = ["  a b  ", "\t\nx\r\n", " y　", "z", "", None]
    got = _one(spark, strip_ws, vals)
    assert got == [v.strip() if v is not None else None for v in vals]


def test_parse_coord_pair(spark):
    vals = ["(40.1, -74.5)", "(40.1, None)", "(None, None)", "[40.1, -74.5]", "(1, 2, 3)",
            "no idea", " (40.7012,-73.9876)\n", "(40, -73)", "", None, "(None,-73.5)"]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select(parse_coord_pair("v").alias("p"))
    got = [(r.p.lat, r.p.lon) for r in df.collect()]
    assert got == [(40.1, -74.5), (40.1, None), (None, None), (None, None), (None, None),
                   (None, None), (40.7012, -73.9876), (40.0, -73.0), (None, None), (None, None),
                   (None, -73.5)]
