"""DuckDB SQL fragments for the reference queries that check the Spark jobs.

The reference queries state each job's result in plain SQL over the landed
tables (registered as views under their own names).  They are written for
DuckDB so a second, independent engine confirms the Spark plans.
"""

from __future__ import annotations

from roadlog.functions.text import WHITESPACE

ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
CLOCK_24 = r"([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?"
CLOCK_12 = r"(0?[1-9]|1[0-2]):([0-5][0-9]) ([AaPp][Mm])"
DECIMAL = r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?"


def strip(x: str) -> str:
    return f"trim({x}, '{WHITESPACE}')"


def ts(x: str) -> str:
    """ISO date text -> TIMESTAMP, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{ISO_DATE}') THEN TRY_CAST({x} AS TIMESTAMP) END)"


def ym(t: str) -> str:
    return f"strftime({t}, '%Y-%m')"


def count_(x: str) -> str:
    """Digits-only text -> BIGINT, else 0."""
    return f"COALESCE({digits(x)}, 0)"


def digits(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({strip(x)}, '[0-9]+') THEN TRY_CAST({strip(x)} AS BIGINT) END)"


def upper_(x: str) -> str:
    return f"NULLIF(upper({strip(x)}), '')"


def lower_(x: str) -> str:
    return f"NULLIF(lower({strip(x)}), '')"


def number(x: str) -> str:
    """Finite decimal text -> DOUBLE, else NULL."""
    v = f"TRY_CAST({strip(x)} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({strip(x)}, '{DECIMAL}') AND isfinite({v}) "
            f"THEN {v} END)")


def flag(lat: str = "latitude", lon: str = "longitude") -> str:
    return f"(COALESCE({number(lat)}, 0) = 0 OR COALESCE({number(lon)}, 0) = 0)"


def seconds(t: str) -> str:
    """Valid time text -> seconds since midnight, else NULL."""
    return (f"(CASE WHEN regexp_full_match({t}, '{CLOCK_24}') THEN "
            f"CAST(regexp_extract({t}, '^([0-9]+)', 1) AS INT) * 3600 "
            f"+ CAST(regexp_extract({t}, ':([0-9]{{2}})', 1) AS INT) * 60 "
            f"+ COALESCE(TRY_CAST(regexp_extract({t}, ':[0-9]{{2}}:([0-9]{{2}})', 1) AS INT), 0) "
            f"WHEN regexp_full_match({t}, '{CLOCK_12}') THEN "
            f"(CAST(regexp_extract({t}, '^([0-9]+)', 1) AS INT) % 12 "
            f"+ CASE WHEN upper(right({t}, 2)) = 'PM' THEN 12 ELSE 0 END) * 3600 "
            f"+ CAST(regexp_extract({t}, ':([0-9]{{2}})', 1) AS INT) * 60 END)")


def hms(s: str) -> str:
    return f"printf('%02d:%02d:%02d', {s} // 3600, ({s} % 3600) // 60, {s} % 60)"


def day_part(hour: str) -> str:
    return (f"(CASE WHEN {hour} IS NULL THEN NULL WHEN {hour} >= 23 OR {hour} <= 6 THEN 'Night' "
            f"WHEN {hour} <= 10 THEN 'Morning' WHEN {hour} <= 13 THEN 'Midday' "
            f"WHEN {hour} <= 18 THEN 'Afternoon' ELSE 'Evening' END)")


def etl_factor_list(cols) -> str:
    """Stripped values without blanks and any-case unspecified/nan."""
    items = ", ".join(strip(c) for c in cols)
    return (f"list_filter([{items}], lambda x: x IS NOT NULL AND x <> '' "
            f"AND lower(x) NOT IN ('unspecified', 'nan'))")


def first_seen(lst: str) -> str:
    """Order-preserving distinct of a list expression."""
    return f"list_filter({lst}, lambda x, i: list_position({lst}, x) = i)"


CURRENT_CRASHES = ("SELECT * FROM crashes WHERE collision_id IS NOT NULL "
                   "QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY _seq DESC) = 1")
CURRENT_PERSONS = ("SELECT * FROM persons WHERE unique_id IS NOT NULL "
                   "QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY _seq DESC) = 1")
FIRST_CRASHES = ("SELECT * FROM crashes "
                 "QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY _seq) = 1")
LAST_CRASHES = ("SELECT * FROM crashes "
                "QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY _seq DESC) = 1")
