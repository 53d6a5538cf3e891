"""Versions, snapshots, vehicle merges, histories and stored tables on made-up rows."""

import pytest

from roadlog.plans.database import route_crashes, route_persons, route_vehicles
from roadlog.plans.history import  record_versions
from roadlog.plans.injury_risk import predict_injury
from roadlog.schemas import VEHICLE_COLUMNS


def test_versions_are_runs_of_equal_deliveries(spark):
    place = ['{"latitude": "1", "longitude": "2"}', '{"longitude":"2","latitude":"1"}']
    rows = [("a", "x", place[0], 0, 1), ("a", "x", place[1], 0, 2), ("a", "y", None, 0, 3), ("a", "x", place[0], 1, 0),
            ("a", "x", place[0], 1, 9), ("b", None, "not json", 1, 5), (None, "x", None, 0, 4)]
    deliveries = spark.createDataFrame(rows, "id string, street string, location string, source int, at int")
    got = record_versions(deliveries, "id", ("source", "at"), ("id", "street", "location")).collect()
    assert sorted((r.id, r.version, r.street, r.deliveries, tuple(r.first_order), r.is_current) for r in got) == [
        ("a", 1, "x", 2, (0, 1), False), ("a", 2, "y", 1, (0, 3), False), ("a", 3, "x", 2, (1, 0), True),
        ("b", 1, None, 1, (1, 5), True)]


def test_rows_without_a_stored_parent_are_set_aside(spark):
    crashes = route_crashes(spark.createDataFrame([("c",), (" ",), (None,)], "collision_id string"))
    stored = crashes.where("outcome = 'loaded'")
    vehicles = route_vehicles(spark.createDataFrame(
        [("c", "1"), ("c", None), ("x", "2"), (" ", "3")], "collision_id string, unique_id string"), stored)
    persons = route_persons(spark.createDataFrame(
        [("c", "p", "1"), ("c", "p", " "), ("c", "q", "2"), ("x", "r", "1"), (None, "s", None)],
        "collision_id string, unique_id string, vehicle_id string"), stored, vehicles.where("outcome = 'loaded'"))
    outcomes = lambda df: sorted(r.outcome for r in df.collect())
    assert outcomes(crashes) == ["loaded", "no key", "no key"]
    assert outcomes(vehicles) == ["loaded", "no crash", "no key", "no key"]
    assert outcomes(persons) == ["loaded", "loaded", "no crash", "no key", "no vehicle"]


def test_injury_is_learned_or_falls_back_to_the_share(spark):
    schema = "collision_id string, injured double, exposed string"
    rows = [(str(i), float(i % 10 < (9 if i % 2 else 2)), "odd" if i % 2 else "even") for i in range(200)]
    asked = spark.createDataFrame([("a", "odd"), ("b", "even")], "collision_id string, exposed string")
    p = {r.collision_id: r.p_injured for r in predict_injury(spark.createDataFrame(rows, schema), asked).collect()}
    # The shares in the rows are 0.8 and 0.2.
    assert abs(p["a"] - 0.8) < 0.02 and abs(p["b"] - 0.2) < 0.02
    for known, want in ([], 0.5), (rows[1:2], 1.0):
        got = predict_injury(spark.createDataFrame(known, schema), asked).collect()
        assert {r.p_injured for r in got} == {want}
