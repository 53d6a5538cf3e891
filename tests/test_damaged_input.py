"""Input that once got lost or was misread; all rows are made up for the tests."""

import pytest
from pyspark.sql import types as T

from roadlog.functions.dates import parse_date, parse_time
from roadlog.plans import models
from roadlog.schemas import CRASH_COLUMNS
from roadlog.session import run_dir
from roadlog.sources.catalog import create_table, insert_literals

PAGES = "page_id long, page_offset long, http_status int, body string"


def test_text_after_a_date_or_time_is_not_ignored(spark):
    row = spark.createDataFrame([("2021-09-11\n", "7:05\n", "7:05 PM\n")], "d string, t string, p string")
    assert tuple(row.select(parse_date("d"), parse_time("t"), parse_time("p")).first()) == (None, None, None)


def test_one_training_crash_gives_a_prediction(spark):
    columns = "collision_id string, lat double, lon double, " + ", ".join(f"{f} string" for f in models.FEATURES)
    empty = [None] * (len(models.FEATURES) - 1)
    train = spark.createDataFrame([("1", 40.7, -73.9, "X", *empty)], columns)
    rows = spark.createDataFrame([("2", None, None, "Y", *empty)], columns)
    got = models.predict_coordinates(models.fit_coordinates(train), rows).first()
    assert (got.pred_lat, got.pred_lon) == (40.7, -73.9)


def test_literals_keep_quotes_and_backslashes(spark):
    name = "literal_rows"
    rows = [("It's \\ 'fine'", 1999, 7.5), (None, None, None)]
    create_table(spark, name, T.StructType.fromDDL("title string, year long, score double"), f"{run_dir(spark, 'test_literals')}/data")
    insert_literals(spark, name, rows)
    assert sorted(map(tuple, spark.table(name).collect()), key=str) == sorted(rows, key=str)
