"""Sources and sinks: paged JSON service, CSV round trip, stored tables."""

import json
import os

import pytest

from roadlog import schemas
from roadlog.plans.stored import load_movies
from roadlog.session import run_dir
from roadlog.sources.catalog import table_exists
from roadlog.sources.csv_io import read_csv, write_csv


def _serve(folder, pages, trailing_empty=3, size=2):
    os.makedirs(folder, exist_ok=True)
    for i, page in enumerate(pages):
        with open(f"{folder}/p-{i * size}.json", "w") as fh:
            json.dump(page, fh)
    for j in range(len(pages), len(pages) + trailing_empty + 8):
        with open(f"{folder}/p-{j * size}.json", "w") as fh:
            fh.write("[]")


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_csv_round_trip_keeps_padding_and_quotes(spark):
    # Made-up street names for the test, one padded and one with quotes.
    rows = [("1", "MAIN STREET      ", 'say "hi", ok', ["a", "b"]), ("2", None, "x\ny", [])]
    df = spark.createDataFrame(rows, "id string, street string, note string, tags array<string>")
    path = f"{run_dir(spark, 'test_csv')}/out"
    write_csv(df, path)
    back = read_csv(spark, path, schema="id string, street string, note string, tags string")
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("1", "MAIN STREET      ", 'say "hi", ok', '["a","b"]'), ("2", None, "x\ny", "[]")]


def test_stored_table_load_and_checks(spark):
    # Made-up film titles for the test; one holds an apostrophe.
    movies = spark.createDataFrame(
        [("Nobody's Harbor", 1975, 8.2), ("The Tide", 1971, 7.5), ("The Lamp", 1982, 7.9),
         ("The Lamp", 1982, 7.9), ("The Gate", 1983, None), ("The Road", 1979, 8.0)],
        schemas.MOVIE_SCHEMA)
    path = f"{run_dir(spark, 'test_movies')}/movie.parquet"
    movies.coalesce(1).write.parquet(path)
    stored = load_movies(spark, spark.read.schema(schemas.MOVIE_SCHEMA).parquet(path), "movie_test")
    assert table_exists(spark, "movie_test") and not table_exists(spark, "movie_test_absent")
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, movies.collect()), key=repr)
    again = load_movies(spark, spark.read.schema(schemas.MOVIE_SCHEMA).parquet(path), "movie_test")
    assert again.count() == 6


_OUTSIDE_SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from roadlog import schemas
from roadlog.session import build_session
from roadlog.sources.paged_http import read_paged
spark = build_session("local[2]", "paged-outside", 2, extra={{"spark.checkpoint.dir": {ckpt!r}}})
df = read_paged(spark, "file://{folder}/p", schemas.CRASH_SCHEMA, page_size=2,
                template="{{url}}-{{offset}}.json")
print("ROWS", df.count())
"""


def test_csv_is_compressed(spark):
    path = f"{run_dir(spark, 'test_compressed_csv')}/out"
    write_csv(spark.range(5000).selectExpr("'Unspecified' AS factor"), path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert sum(os.path.getsize(f"{path}/{f}") for f in files) < 5000
    assert read_csv(spark, path, schema="factor string").where("factor = 'Unspecified'").count() == 5000
