"""Table operators on small hand-built tables."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from roadlog.operators.dedup import (duplicate_rows, keep_first, keep_last, page_duplicate_audit,
                                     repeated_or_loaded, upsert)
from roadlog.operators.folding import fold, with_folded
from roadlog.operators.joins import (CardinalityError, already_seen, attach_children, attach_whole_children,
                                     require_unique)
from roadlog.operators.ordering import running_sum, top_k, with_position
from roadlog.operators.stats import exact_medians

# Rows a..i of the page-audit example: (name, _page, _seq, key).
AUDIT_ROWS = [("a", 0, 0, "1"), ("b", 0, 1, "2"), ("c", 0, 2, "2"), ("d", 0, 3, None),
              ("e", 1, 4, "1"), ("f", 1, 5, "3"), ("g", 1, 6, None), ("h", 2, 7, "3"),
              ("i", 2, 8, "3")]


@pytest.fixture
def audit_df(spark):
    return spark.createDataFrame(AUDIT_ROWS, "name string, _page long, _seq long, collision_id string")


def _names(df):
    return sorted(r["name"] for r in df.collect())


def test_page_audit_and_dedup(audit_df):
    assert _names(page_duplicate_audit(audit_df)) == ["b", "c", "e", "h", "i"]
    assert _names(duplicate_rows(audit_df, "collision_id")) == list("abcdefghi")
    assert _names(keep_first(audit_df)) == ["a", "b", "d", "f"]
    assert _names(keep_last(audit_df)) == ["c", "e", "g", "i"]


def test_dedup_idempotent_and_partition_independent(audit_df):
    once = keep_first(audit_df)
    assert _names(keep_first(once)) == _names(once)
    shuffled = audit_df.repartition(5, F.rand(7))
    assert _names(keep_first(shuffled)) == _names(once)
    assert _names(keep_last(audit_df.repartition(3))) == _names(keep_last(audit_df))


def test_upsert_fold_equals_global_keep_last(audit_df):
    acc = audit_df.where("_page = 0")
    for page in (1, 2):
        acc = upsert(acc, audit_df.where(f"_page = {page}"))
    assert _names(acc) == _names(keep_last(audit_df))


def _e2(spark, extra_vehicles=()):
    crashes = spark.createDataFrame([(c,) for c in ("1", "2", "3", "4")], "collision_id string")
    vehicles = spark.createDataFrame(
        [("1", "10"), ("1", "11"), ("1", "11"), ("4", "40"), ("9", "90"), *extra_vehicles],
        "collision_id string, unique_id string")
    persons = spark.createDataFrame(
        [("p1", "1", "10"), ("p2", "1", "10"), ("p3", "1", None), ("p4", "2", None),
         ("p5", "2", " "), ("p6", "4", "41"), ("p7", "9", "90")],
        "person string, p_collision_id string, vehicle_id string")
    return crashes, vehicles, persons


def _wide(crashes, vehicles, persons):
    from roadlog.functions import composite_key, sentinel_key
    from roadlog.operators.dedup import keep_one
    v = vehicles.withColumn("__o", F.lit(0)).withColumn("mk", composite_key("collision_id", "unique_id"))
    v = keep_one(v, "mk", "__o").drop("__o", "mk")
    cv = attach_children(crashes, v, "collision_id", "collision_id", null_safe=True,
                         drop_child_key=True)
    cv = cv.withColumn("merge_key_vehicle", sentinel_key("collision_id", "unique_id"))
    require_unique(cv, "merge_key_vehicle")
    p = persons.withColumn("merge_key_person", sentinel_key("p_collision_id", "vehicle_id"))
    return attach_children(cv, p, "merge_key_vehicle", "merge_key_person")


def test_join_fixture(spark):
    wide = _wide(*_e2(spark))
    got = sorted((r["merge_key_vehicle"], r["person"]) for r in wide.collect())
    assert got == sorted([("1_10", "p1"), ("1_10", "p2"), ("1_11", None), ("2_NULL", "p4"),
                          ("2_NULL", "p5"), ("3_NULL", None), ("4_40", None)])


def test_join_guard_fails_on_blank_and_null_vehicle_ids(spark):
    crashes, vehicles, persons = _e2(spark, extra_vehicles=[("3", None), ("3", "")])
    with pytest.raises(CardinalityError):
        _wide(crashes, vehicles, persons)


def test_salted_join_equals_plain_join(spark):
    parents = spark.createDataFrame([(k,) for k in ("h", "a", "b", None, "z")], "k string")
    rng = random.Random(3)
    kids = [("h", i) for i in range(400)] + [("a", i) for i in range(3)] + \
           [(None, 1), ("q", 2)] + [("b", rng.randrange(5)) for _ in range(4)]
    children = spark.createDataFrame(kids, "ck string, v long")
    for null_safe in (False, True):
        salted = attach_children(parents, children, "k", "ck", null_safe=null_safe, hot_share=0.1)
        cond = parents.k.eqNullSafe(children.ck) if null_safe else parents.k == children.ck
        plain = parents.join(children, cond, "left")
        assert sorted(map(tuple, salted.collect()), key=repr) == \
            sorted(map(tuple, plain.collect()), key=repr)


def test_already_seen_is_a_semi_join(spark):
    batch = spark.createDataFrame([("1", 0), ("2", 1), (None, 2), ("1", 3)], "collision_id string, s long")
    loaded = spark.createDataFrame([("1",), ("1",), (None,)], "collision_id string")
    assert sorted(r["s"] for r in already_seen(batch, loaded).collect()) == [0, 3]


def test_positions_and_running_sums(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(50), rng.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "g long, v double").repartition(6)
    pos = with_position(df, [F.col("g").asc(), F.col("v").asc()]).orderBy("position").collect()
    assert [r["position"] for r in pos] == list(range(1, 501))
    assert [(r["g"], r["v"]) for r in pos] == sorted(rows)
    run = running_sum(df, [F.col("g").asc(), F.col("v").asc()], F.col("g"), "acc").orderBy("acc").collect()
    expect, total = [], 0
    for g, _ in sorted(rows):
        total += g
        expect.append(total)
    assert [r["acc"] for r in run] == expect


def test_exact_medians_against_python(spark):
    rng = random.Random(5)
    rows = [("hot", float(rng.randrange(1000))) for _ in range(2001)]
    rows += [("even", x) for x in (1.0, 2.0, 3.0, 10.0)] + [("one", 7.0)] + [("dup", 2.0)] * 5
    rows += [("nulls", None), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(4)
    got = {r["k"]: r["median"] for r in exact_medians(df, "k", "v").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert got == {k: statistics.median(v) for k, v in groups.items()}


def test_top_k_offset_fetches(spark):
    df = spark.createDataFrame([(1975, "b"), (1983, "a"), (1982, "c"), (1971, "d")], "year long, t string")
    order = [F.col("year").desc()]
    assert [r["year"] for r in top_k(df, order, 1, 0).collect()] == [1983]
    assert [r["year"] for r in top_k(df, order, 1, 1).collect()] == [1982]


def test_folded_rows_come_back_unchanged(spark):
    schema = "k string, seq long, a string, b string, c string"
    rows = [("1", 1, None, "", ' "x", [null]\n'), ("1", 2, "null", "\\", "\u00e9\u2028\t"), (None, 3, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    assert sorted(with_folded(df, ["k"], lambda d: d.where("seq > 0")).collect(), key=lambda r: r["seq"]) == rows
    assert fold(df, ["k"]).columns == ["k", "seq", "__texts"]


def test_whole_rows_are_attached_as_plain_ones(spark):
    parents = spark.createDataFrame([("a", "1", 1), ("b", None, 2), (None, "", 3)], "k string, p string, n int")
    children = spark.createDataFrame([("a", "x"), ("a", None), (None, "y"), ("z", "w")] + [("b", "h")] * 40, "k string, c string")
    for null_safe in (True, False):
        plain = attach_children(parents, children, "k", "k", null_safe=null_safe, drop_child_key=True)
        whole = attach_whole_children(parents, children, "k", "k", null_safe=null_safe, drop_child_key=True)
        assert whole.columns == plain.columns
        assert sorted(map(repr, whole.collect())) == sorted(map(repr, plain.collect()))


def test_lookup_of_loaded_keys_takes_only_asked_ones(spark, capsys):
    records = spark.createDataFrame([("5", 0), ("7", 0), (None, 0), ("-1", 0)], "collision_id string, _page long")
    loaded = spark.range(20000).selectExpr("CAST(id AS string) AS collision_id")
    found = repeated_or_loaded(records, loaded)
    assert sorted(r["collision_id"] for r in found.collect()) == ["5", "7"]
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_duplicate_flags_are_not_sent_through_the_driver(spark, capsys):
    records = spark.range(20).selectExpr("CAST(id % 9 AS string) AS collision_id", "id % 10 AS _page")
    loaded = spark.range(3).selectExpr("CAST(id AS string) AS collision_id")
    found = repeated_or_loaded(records, loaded)
    seen = sorted((r["collision_id"], r["_page"]) for r in found.where("seen_earlier").collect())
    assert seen == sorted([(str(i % 9), i % 10) for i in range(20)
                           if i % 9 < 3 or any(j % 9 == i % 9 and j % 10 < i % 10 for j in range(20))])
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
