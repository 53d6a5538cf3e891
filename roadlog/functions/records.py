"""Request formatting and reply parsing for the coordinate resolver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlog.functions.text import _col, strip_ws

# The seven address fields sent to the resolver, in request order.
REQUEST_FIELDS = ("latitude", "longitude", "borough", "zip_code",
                  "on_street_name", "off_street_name", "cross_street_name")

_ITEM = r"(-?[0-9]+(?:\.[0-9]+)?|None)"
# A parenthesised pair of two items, spaces allowed around each item.
COORD_PAIR_PATTERN = rf"^\( *{_ITEM} *, *{_ITEM} *\)$"


def format_record(template: str, *cols) -> Column:
    """Fill a ``%s`` template from columns, printing null as ``None``."""
    return F.format_string(template, *[F.coalesce(_col(c).cast("string"), F.lit("None"))
                                       for c in cols])


def resolver_request(fields: tuple[str, ...] = REQUEST_FIELDS) -> Column:
    """The address request text: a line break, ``Input:`` and one
    ``name: value`` line per field, each ending with a line break."""
    template = "\nInput:\n" + "".join(f"{n}: %s\n" for n in fields)
    return format_record(template, *fields)


def parse_coord_pair(c) -> Column:
    """Parse ``(lat, lon)`` reply text into a struct of two doubles.

    Only a parenthesised pair of decimals or ``None`` is accepted; ``None``
    nulls its side, anything else (lists, triples, prose) nulls both.
    """
    s = strip_ws(_col(c))
    ok = s.rlike(COORD_PAIR_PATTERN)

    def side(i):
        item = F.regexp_extract(s, COORD_PAIR_PATTERN, i)
        return F.when(ok & (item != "None"), item.try_cast("double"))

    return F.struct(side(1).alias("lat"), side(2).alias("lon"))
