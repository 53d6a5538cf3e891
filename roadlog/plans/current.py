"""Current-state views shared by the reports.

"Current" crashes are the latest delivery per non-null ``collision_id``;
current persons are the latest delivery per non-null ``unique_id``.  Each
view selects only the columns a report needs, so the Parquet scan reads
only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.functions import norm_upper, parse_count, parse_date
from roadlog.operators.dedup import keep_last


def current_crashes(crashes: DataFrame, *cols: str) -> DataFrame:
    """Latest delivery per non-null collision_id, restricted to ``cols``."""
    wanted = list(dict.fromkeys(["collision_id", *cols, "_seq"]))
    return keep_last(crashes.select(*wanted), "collision_id", "_seq", drop_null_keys=True).drop("_seq")


def current_persons(persons: DataFrame, *cols: str) -> DataFrame:
    """Latest delivery per non-null person unique_id, restricted to ``cols``."""
    wanted = list(dict.fromkeys(["unique_id", *cols, "_seq"]))
    return keep_last(persons.select(*wanted), "unique_id", "_seq", drop_null_keys=True).drop("_seq")


def crash_facts(crashes: DataFrame, *cols: str) -> DataFrame:
    """Current crashes with the commonly used derived columns:
    ``crash_ts`` (parsed date), ``borough_n`` (normalised borough) and
    ``injured``/``killed`` (parsed person counts)."""
    base = current_crashes(crashes, "crash_date", "borough", "number_of_persons_injured",
                           "number_of_persons_killed", *cols)
    return base.withColumns({
        "crash_ts": parse_date("crash_date"),
        "borough_n": norm_upper("borough"),
        "injured": parse_count("number_of_persons_injured"),
        "killed": parse_count("number_of_persons_killed"),
    })


def is_injured(bodily_injury="bodily_injury"):
    c = F.col(bodily_injury)
    return c.isNotNull() & ~c.isin("Does Not Apply", "Unknown")


def is_ejected(ejection="ejection"):
    return F.col(ejection).isin("Ejected", "Partially Ejected")
