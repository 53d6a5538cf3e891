"""Zones, tiles and follow-up crashes on small rows worked out by hand."""

import math

import pytest

from roadlog.operators.components import connected_components
from roadlog.operators.nearby import join_earlier_nearby
from roadlog.plans.places import hot_zones, tile_pyramid


def test_components_of_a_long_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(10, 300)] + [(5, 3), (3, 5), (7, 7), (None, 4), (2, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(2, 2), (3, 2), (5, 2)] + [(i, 10) for i in range(10, 301)]


def test_a_winding_chain_of_hot_cells_is_one_zone(spark):
    chain = [(y, x) for y in range(0, 12, 2) for x in range(-3, 4)] + [(y, 3 if y % 4 == 1 else -3) for y in range(1, 11, 2)]
    cells = [(y, x, 9) for y, x in chain] + [(30, 30, 9), (31, 29, 10), (40, 40, 50)]
    cells += [(100 + i, 0, 1) for i in range(200)]
    got = hot_zones(spark.createDataFrame(cells, "cell_y long, cell_x long, crashes long")).collect()
    zones = {(r.cell_y, r.cell_x): (r.zone_y, r.zone_x, r.zone_crashes) for r in got}
    assert zones == {(30, 30): (30, 30, 19), (31, 29): (30, 30, 19), (40, 40): (40, 40, 50),
                     **{cell: (0, -3, 9 * len(chain)) for cell in chain}}


def test_no_cells_give_no_zones(spark):
    assert hot_zones(spark.createDataFrame([], "cell_y long, cell_x long, crashes long")).collect() == []


def test_a_tile_equals_its_four_children(spark):
    finest = spark.createDataFrame([(x, y, x + 2 * y + 1) for x in range(5) for y in range(3)],
                                   "tile_x long, tile_y long, crashes long")
    rows = {(r.zoom, r.tile_x, r.tile_y): r.crashes for r in tile_pyramid(finest, 17, 14).collect()}
    for (zoom, x, y), n in rows.items():
        if zoom < 17:
            assert n == sum(rows.get((zoom + 1, 2 * x + i, 2 * y + j), 0) for i in (0, 1) for j in (0, 1))
    assert rows[14, 0, 0] == sum(x + 2 * y + 1 for x in range(5) for y in range(3))


#: Degrees of latitude to a kilometre.
KM = 360 / (2 * math.pi * 6371)


@pytest.mark.parametrize("lat,lon", [(40.7, -73.9), (0.0, 179.9999), (89.99, 10.0)])
def test_earlier_events_nearby(spark, lat, lon):
    """Across midnight, the date line and near a pole; limits are included."""
    midnight = 86400 * 20000
    wrap = lambda x: (x + 180) % 360 - 180
    east = 2.9 * KM / math.cos(math.radians(lat)) if lat < 89 else 20.0
    events = [("late", lat, lon, midnight + 60), ("before midnight", lat - 2.9 * KM, lon, midnight - 7140),
              ("too early", lat, lon, midnight - 7141), ("too far", lat - 3.1 * KM, lon, midnight),
              ("same time", lat, lon, midnight + 60), ("east", lat, wrap(lon + east), midnight + 30),
              ("no place", None, lon, midnight), ("no time", lat, lon, None)]
    rows = join_earlier_nearby(spark.createDataFrame(events, "id string, lat double, lon double, moment long"), 3000, 7200)
    got = {r.earlier_id: (r.seconds_after, r.distance_m) for r in rows.where("id = 'late'").collect()}
    assert got.keys() == {"before midnight", "east"}
    assert got["before midnight"][0] == 7200 and abs(got["before midnight"][1] - 2900) < 1e-3
    assert got["east"][1] < 3000
