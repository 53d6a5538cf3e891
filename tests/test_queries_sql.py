"""Every job with a reference query gives the same rows as DuckDB running
that query over the same tables (the sf0.01 tables and the odd tables with
nulls, repeated rows and repeated keys)."""

import os

import pytest

from roadlog.plans import accuracy, audits, factors, forecast, history, places, sql_parts, stored
from roadlog.schemas import CRASH_COLUMNS

from oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, duck(root)


def test_head_rows_are_the_first_five(spark, tables):
    root, con = tables
    got = [r["_seq"] for r in audits.head_rows(spark, root).collect()]
    want = [r[0] for r in con.execute(audits.HEAD_ROWS_SQL.replace("*", "_seq", 1)).fetchall()]
    assert sorted(got) == sorted(want)


def test_sort_rows_positions_follow_the_order(spark, tables):
    root, _ = tables
    rows = stored.sort_rows(spark, root).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["year"] is not None, r["year"] or 0, r["title"] or "", r["score"] is not None,
             r["score"] or 0.0) for r in rows]
    assert keys == sorted(keys)


def test_secondary_crashes_match_reference_sql(spark, tables):
    """Distances may differ in their last digits."""
    root, con = tables
    got = sorted(map(tuple, places.secondary_crashes(spark, root).collect()))
    want = sorted(con.execute(places.SECONDARY_CRASHES_SQL).fetchall())
    assert [r[:4] for r in got] == [r[:4] for r in want] and got
    assert all(abs(g[4] - w[4]) < 1e-3 for g, w in zip(got, want))


def test_raw_snapshot_counts_fields(spark, tables):
    import json
    root, con = tables
    bodies = con.execute("SELECT body FROM crash_feed_pages WHERE http_status = 200").fetchall()
    records = [r for (body,) in bodies for r in json.loads(body)]
    total = con.execute("SELECT count(*) FROM crashes").fetchone()[0] + len(records)
    landed_columns = set(CRASH_COLUMNS)
    want = set()
    for name in landed_columns.union(*records):
        filled = sum(r.get(name) is not None for r in records)
        if name in landed_columns:
            filled += con.execute(f"SELECT count({name}) FROM crashes").fetchone()[0]
        want.add((name, name not in landed_columns, filled, total))
    assert {tuple(r) for r in history.raw_snapshot_append(spark, root).collect()} == want


def test_injury_risk_beats_the_share(spark, tables):
    """On held-out crashes, whose outcome the model never saw."""
    from roadlog.plans.injury_risk import injury_risk_model
    root, con = tables
    rows = {r.collision_id: r for r in injury_risk_model(spark, root).collect()}
    known = con.execute(f"""SELECT collision_id, {sql_parts.digits('number_of_persons_injured')} > 0
                            FROM ({sql_parts.CURRENT_CRASHES})""").fetchall()
    held_out = lambda i: i.isdigit() and int(i) % 5 == 0
    assert {i for i, y in known if y is None or held_out(i)} == set(rows)
    assert all((y is None) == (rows[i].role == "missing") for i, y in known if i in rows)
    learnt = [y for i, y in known if y is not None and not held_out(i)]
    share = sum(learnt) / len(learnt)
    judged = [(rows[i].p_injured, y) for i, y in known if y is not None and held_out(i)]
    error = sum((p - y) ** 2 for p, y in judged)
    assert error <= 0.9 * sum((share - y) ** 2 for _, y in judged)


def test_coordinate_accuracy_matches_reference_sql(spark, tables):
    """Distances may differ in their last digits."""
    root, con = tables
    got = sorted(map(tuple, accuracy.coordinate_accuracy(spark, root).collect()))
    want = sorted(con.execute(accuracy.COORDINATE_ACCURACY_SQL).fetchall())
    assert [r[:3] for r in got] == [r[:3] for r in want] and len(got) == 4
    assert all((g[3] is None) == (w[3] is None) and abs((g[3] or 0) - (w[3] or 0)) < 1e-3 for g, w in zip(got, want))


def test_factor_odds_match_reference_sql(spark, tables):
    """Ratios may differ in their last digits."""
    root, con = tables
    got = sorted(map(tuple, factors.factor_injury_odds(spark, root).collect()))
    want = sorted(con.execute(factors.FACTOR_INJURY_ODDS_SQL).fetchall())
    assert [r[:3] for r in got] == [r[:3] for r in want] and got
    assert [r[3] for r in got] == [None if r[3] is None else pytest.approx(r[3]) for r in want]


def test_forecast_beats_the_same_month_a_year_earlier(spark, tables):
    root, con = tables
    rows = {(r.zip_code, r.month): r.predicted for r in forecast.crash_forecast(spark, root).collect()}
    counts = {(z, m): n for z, m, n in con.execute(f"""
        SELECT {sql_parts.strip('zip_code')} AS z, {sql_parts.ym(sql_parts.ts('crash_date'))} AS m, count(*)
        FROM ({sql_parts.CURRENT_CRASHES}) WHERE z <> '' AND m IS NOT NULL GROUP BY 1, 2""").fetchall()}
    zips = {z for z, m in counts if "2016" <= m < "2025"}
    assert set(rows) == {(z, f"{y}-{m:02d}") for z in zips for y in (2025, 2026) for m in range(1, 13)}
    assert min(rows.values()) >= 0
    error = lambda guess: sum((guess(z, m) - counts.get((z, m), 0)) ** 2 for z, m in rows if m < "2026")
    assert error(lambda z, m: rows[z, m]) <= 0.9 * error(lambda z, m: counts.get((z, m.replace("2025", "2024")), 0))
