"""Declared schemas of the delivered collision datasets.

Every field the open-data service delivers is text, kept exactly as sent.
The landing step adds ``_page`` (the page a record arrived on) and ``_seq``
(its arrival position); both are longs and decide "first" and "last".
"""

from __future__ import annotations

from pyspark.sql import types as T

# Delivered crash fields, in the service's column order.  The first two
# vehicle-type names have no underscore before the digit.
CRASH_COLUMNS = (
    "crash_date", "crash_time", "borough", "zip_code", "latitude", "longitude",
    "location", "on_street_name", "off_street_name", "cross_street_name",
    "number_of_persons_injured", "number_of_persons_killed",
    "number_of_pedestrians_injured", "number_of_pedestrians_killed",
    "number_of_cyclist_injured", "number_of_cyclist_killed",
    "number_of_motorist_injured", "number_of_motorist_killed",
    "contributing_factor_vehicle_1", "contributing_factor_vehicle_2",
    "contributing_factor_vehicle_3", "contributing_factor_vehicle_4",
    "contributing_factor_vehicle_5", "collision_id",
    "vehicle_type_code1", "vehicle_type_code2", "vehicle_type_code_3",
    "vehicle_type_code_4", "vehicle_type_code_5",
)

# Delivered vehicle fields; there is no vehicle_damage_1.
VEHICLE_COLUMNS = (
    "unique_id", "collision_id", "crash_date", "crash_time", "vehicle_id",
    "state_registration", "vehicle_type", "vehicle_make", "vehicle_model",
    "vehicle_year", "travel_direction", "vehicle_occupants", "driver_sex",
    "driver_license_status", "driver_license_jurisdiction", "pre_crash",
    "point_of_impact", "vehicle_damage", "vehicle_damage_2", "vehicle_damage_3",
    "public_property_damage", "public_property_damage_type",
    "contributing_factor_1", "contributing_factor_2",
)

# Delivered person fields.  persons.vehicle_id refers to vehicles.unique_id.
PERSON_COLUMNS = (
    "unique_id", "collision_id", "crash_date", "crash_time", "person_id",
    "person_type", "vehicle_id", "person_age", "ejection", "emotional_status",
    "bodily_injury", "position_in_vehicle", "safety_equipment", "ped_location",
    "ped_action", "complaint", "ped_role", "contributing_factor_1",
    "contributing_factor_2", "person_sex",
)

FACTOR_COLUMNS = tuple(f"contributing_factor_vehicle_{i}" for i in range(1, 6))
VEHICLE_TYPE_COLUMNS = (
    "vehicle_type_code1", "vehicle_type_code2", "vehicle_type_code_3",
    "vehicle_type_code_4", "vehicle_type_code_5",
)
COUNT_COLUMNS = tuple(c for c in CRASH_COLUMNS if c.startswith("number_of_"))

ARRIVAL_COLUMNS = ("_page", "_seq")


def text_schema(columns, with_arrival: bool = True) -> T.StructType:
    """All-text schema over ``columns``, optionally followed by ``_page``/``_seq``."""
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    if with_arrival:
        fields += [T.StructField(c, T.LongType(), True) for c in ARRIVAL_COLUMNS]
    return T.StructType(fields)


CRASH_SCHEMA = text_schema(CRASH_COLUMNS)
VEHICLE_SCHEMA = text_schema(VEHICLE_COLUMNS)
PERSON_SCHEMA = text_schema(PERSON_COLUMNS)

FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), True),
    T.StructField("page_offset", T.LongType(), True),
    T.StructField("page_limit", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

GEO_REPLY_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType(), True),
    T.StructField("collision_id", T.StringType(), True),
    T.StructField("attempt", T.IntegerType(), True),
    T.StructField("requested_at", T.TimestampNTZType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("reply", T.StringType(), True),
])

MOVIE_SCHEMA = T.StructType([
    T.StructField("title", T.StringType(), True),
    T.StructField("year", T.LongType(), True),
    T.StructField("score", T.DoubleType(), True),
])

# Dataset registry: landed table name -> declared schema.
DATASETS = {
    "crashes": CRASH_SCHEMA,
    "vehicles": VEHICLE_SCHEMA,
    "persons": PERSON_SCHEMA,
    "crash_feed_pages": FEED_PAGE_SCHEMA,
    "vehicle_feed_pages": FEED_PAGE_SCHEMA,
    "geo_replies": GEO_REPLY_SCHEMA,
    "movie": MOVIE_SCHEMA,
}
