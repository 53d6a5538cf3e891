"""Learned fill-ins judged on held-out crashes, and sketches against exact answers."""

import math
import os

import pytest

from roadlog.plans import models, sketches
from roadlog.plans.sql_parts import CURRENT_CRASHES, CURRENT_PERSONS, digits, number, strip, upper_

from oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, duck(root)


def _current(con):
    return con.execute(f"""
        SELECT collision_id, {upper_('borough')} AS b, {number('latitude')} AS lat,
               {number('longitude')} AS lon, NULLIF({strip('zip_code')}, '') AS z,
               coalesce(NULLIF({strip('borough')}, ''), NULLIF({strip('zip_code')}, ''),
                        NULLIF({strip('on_street_name')}, ''),
                        NULLIF({strip('off_street_name')}, '')) IS NOT NULL AS any_feature
        FROM ({CURRENT_CRASHES})""").df().set_index("collision_id")


def _km(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(x))


def test_borough_classifier_holdout_accuracy(spark, tables):
    root, con = tables
    cur = _current(con)
    out = models.borough_classifier(spark, root).toPandas()
    assert out.collision_id.is_unique
    hold = out[out.role == "holdout"]
    truth = cur.loc[hold.collision_id, "b"].values
    assert (hold.borough_pred.values == truth).mean() >= 0.9
    trained = set(cur.b.dropna())
    assert set(out.borough_pred) <= trained


def test_coordinate_model_holdout_distance(spark, tables):
    root, con = tables
    cur = _current(con)
    out = models.coordinate_model(spark, root).toPandas()
    assert out.collision_id.is_unique
    hold = out[out.role == "holdout"]
    with_zip = hold[cur.loc[hold.collision_id, "z"].notna().values]
    dists = [_km(cur.at[c, "lat"], cur.at[c, "lon"], a, b)
             for c, a, b in zip(with_zip.collision_id, with_zip.pred_lat, with_zip.pred_lon)]
    assert sorted(dists)[len(dists) // 2] <= 2.0
    nulls = out[out.pred_lat.isna()]
    assert not cur.loc[nulls.collision_id, "any_feature"].any()


def test_approx_distinct_streets_within_five_percent(spark, tables):
    root, con = tables
    exact = dict(con.execute(f"""
        SELECT {upper_('borough')}, count(DISTINCT {upper_('on_street_name')})
        FROM ({CURRENT_CRASHES}) GROUP BY 1""").fetchall())
    got = {r["borough"]: r["approx_streets"] for r in sketches.approx_distinct_streets(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, math.ceil(0.05 * n))


def test_approx_age_quantiles_rank_error(spark, tables):
    root, con = tables
    ages = {}
    for t, a in con.execute(f"""
            SELECT person_type, {digits('person_age')} AS a FROM ({CURRENT_PERSONS})""").fetchall():
        if a is not None and 0 <= a <= 120:
            ages.setdefault(t, []).append(a)
    got = sketches.approx_age_quantiles(spark, root).collect()
    assert {r["person_type"] for r in got} == set(ages)
    for r in got:
        vals = sorted(ages[r["person_type"]])
        n = len(vals)
        assert r["persons"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_streets_bounds(spark, tables):
    root, con = tables
    counts = dict(con.execute(f"""
        SELECT {upper_('on_street_name')} s, count(*) FROM ({CURRENT_CRASHES})
        WHERE {upper_('on_street_name')} IS NOT NULL GROUP BY 1""").fetchall())
    n = sum(counts.values())
    got = {r["on_street"]: r["est_crashes"] for r in sketches.approx_top_streets(spark, root).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts.get(s, 0) >= 0.005 * n for s in got)
    assert all(abs(got[s] - counts[s]) <= 0.005 * n for s in got)
