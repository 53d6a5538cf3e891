"""Runs of repeated words, against a search of every period."""

import random
from fractions import Fraction

import numpy as np
import pytest

from roadlog.llm.word_runs import collapse_runs, find_runs, run_report


def every_run(words):
    """All runs by comparing the text with itself moved by each period; shortest period first."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = period
        while at < len(words):
            start = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(24, 3 * period):
                found.setdefault((start - period, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_a_search_of_every_period():
    rng = random.Random(5)
    total = 0
    for _ in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 160))]
        for _ in range(rng.randint(0, 4)):
            at, period = rng.randrange(200), rng.randint(1, 45)
            for i in range(at + period, min(len(words), at + rng.randint(10, 150))):
                words[i] = words[i - period]
        want = every_run(words)
        assert list(map(tuple, find_runs(np.array(words, dtype=np.int64)).tolist())) == want
        total += len(want)
    assert total > 300


def test_one_word_said_a_million_times():
    assert find_runs(np.zeros(1_000_000, dtype=np.int64)).tolist() == [[0, 1_000_000, 1]]


# Made up: texts that get stuck.
ODD = [
    (1, "on and on " * 20 + "it goes"),
    (2, "no " * 23),
    (3, "no\t" * 24),
    (4, None),
    (5, ""),
    (5, " \n"),
    (None, "a b c " * 12),
    (7, "x y z w " * 10 + "stop " + "x y " * 40),
    (8, "plain words without any loop"),
]


@pytest.fixture(scope="module")
def rows(spark):
    docs = spark.createDataFrame([(d, t, "extra") for d, t in ODD], "doc_id long, text string, runs string")
    return collapse_runs(docs.repartition(3)).collect()


def test_collapsed_texts_keep_the_first_period(rows):
    assert len(rows) == len(ODD)
    want = []
    for doc, text in ODD:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words)
        kept = [w for i, w in enumerate(words)
                if not any(start + period <= i < start + length for start, length, period in runs)]
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        want.append((doc, runs, best, " ".join(kept)))
    got = [(r.doc_id, list(map(tuple, r.runs)), r.strongest and tuple(r.strongest), r.collapsed) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_report_of_an_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
