"""The stored film table: load, check, sort and fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.operators.ordering import top_k, with_position
from roadlog.schemas import MOVIE_SCHEMA
from roadlog.session import run_dir
from roadlog.sources import landed
from roadlog.sources.catalog import (append_rows, create_table, insert_literals, scan_table,
                                     table_exists)

TABLE = "movie_store"


def in_file_order(df: DataFrame) -> DataFrame:
    """Rows with their place in the files they were read from."""
    return df.select("*", F.col("_metadata.file_path").alias("__file"),
                     F.col("_metadata.row_index").alias("__row"))


def load_movies(spark: SparkSession, movies: DataFrame, name: str = TABLE,
                literal_rows: int = 2) -> DataFrame:
    """Create ``name``, insert the first ``literal_rows`` rows (file order) as
    literals in one statement, then append all others through a bound table; return the stored rows.

    Raises when the table is missing afterwards, or when the existence check
    reports a table that was never created.
    """
    create_table(spark, name, MOVIE_SCHEMA, f"{run_dir(spark, 'movie_store')}/data")
    if not table_exists(spark, name):
        raise RuntimeError(f"table {name} was not created")
    if table_exists(spark, f"{name}_absent_check"):
        raise RuntimeError("existence check reports an absent table")
    ordered = in_file_order(movies)
    head = ordered.orderBy("__file", "__row").limit(literal_rows)
    first = [tuple(r) for r in head.select("title", "year", "score").collect()]
    insert_literals(spark, name, first)
    rest = ordered.join(head.select("__file", "__row"), ["__file", "__row"], "left_anti")
    append_rows(rest.select("title", "year", "score"), name)
    return scan_table(spark, name)


def table_load(spark: SparkSession, root: str) -> DataFrame:
    """Stored film table loaded from the landed movie rows."""
    return load_movies(spark, landed.movies(spark, root))


def top_k_offset(spark: SparkSession, root: str) -> DataFrame:
    """Newest films first: positions 1 and 2 of a descending sort by year,
    fetched as two consecutive single-row fetches."""
    movies = landed.movies(spark, root)
    order = [F.col("year").desc(), F.col("title").asc(), F.col("score").desc_nulls_last()]
    first = top_k(movies, order, 1, 0).select(F.lit(1).alias("position"), "title", "year")
    second = top_k(movies, order, 1, 1).select(F.lit(2).alias("position"), "title", "year")
    return first.unionByName(second)


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Films in year order with a visible position; nulls sort first in
    ascending order, as in SQLite."""
    movies = landed.movies(spark, root)
    order = [F.col("year").asc_nulls_first(), F.col("title").asc(), F.col("score").asc_nulls_first()]
    return with_position(movies, order).select(F.col("position").cast("bigint"), "title", "year",
                                              "score")


def film_sentences(spark: SparkSession, root: str) -> DataFrame:
    """A sentence for each stored film, newest first; missing parts print as None."""
    load_movies(spark, landed.movies(spark, root))
    told = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("None"))
    return (scan_table(spark, TABLE, ["title", "year"])
            .withColumn("sentence", F.concat(told("title"), F.lit(" was released in "), told("year")))
            .orderBy(F.col("year").desc_nulls_last()))


TABLE_LOAD_SQL = "SELECT title, year, score FROM movie"

TOP_K_OFFSET_SQL = """
SELECT position::INT AS position, title, year FROM (
  SELECT *, row_number() OVER (ORDER BY year DESC NULLS LAST, title NULLS FIRST, score DESC NULLS LAST) AS position FROM movie)
WHERE position <= 2
"""

SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY year NULLS FIRST, title NULLS FIRST, score NULLS FIRST) AS position,
       title, year, score FROM movie
"""

FILM_SENTENCES_SQL = """
SELECT title, year, coalesce(title, 'None') || ' was released in ' || coalesce(CAST(year AS VARCHAR), 'None') AS sentence
FROM movie
"""
