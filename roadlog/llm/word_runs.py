"""Runs of repeated words: stretches of a text that say the same thing over and over.

A run is a stretch of words that equals itself moved by its period, at least
three periods and 24 words long, and that no neighbouring word continues.

Each word looks up its earlier occurrences, and the distance to one (the lag)
stays active while the next words match as well.  How long a lag has matched is
its match length; when a lag ends with enough of it, its run is complete.

Looking at all earlier occurrences would cost the square of a word's count.  But
a run of period q matches for at least 2 q words, so a word only has to look for
its earlier occurrences with the same ``size`` words from there on, for the
largest power of two up to 2 q.  Of those within ``size`` words, only the
nearest can be the period of a run: were there a nearer one as well, both
distances would be periods of those words, hence multiples of a shorter period
that runs through the whole stretch.  So each word has one active lag per size.
Words followed by something unique drop out, and most texts end at the first size.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.llm.staging import table
from roadlog.session import ship_with_tasks

ship_with_tasks(__name__)

MIN_WORDS = 24
MIN_PERIODS = 3
#: Words compared at first; a run of 24 words and three periods matches at least this long.
FIRST_SIZE = 16
#: Words of several texts that are searched together; a longer text is searched alone.
BATCH_WORDS = 400_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(RUN)), ("strongest", RUN),
                   ("collapsed", pa.string())])
FOUND_SQL = ("doc_id long, runs array<struct<start: long, length: long, period: long>>, "
             "strongest struct<start: long, length: long, period: long>, collapsed string")


def pair_up(label: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels of twice ``size`` words from labels of ``size`` words.

    ``at`` holds the places whose label occurs more than once.  Returns the new
    labels (-1 where unique), the places where they occur more than once, and
    each such place's distance from the one before it (0 for the first).
    """
    at = at[at + size < len(label)]
    at = at[label[at + size] >= 0]
    key = label[at] * len(label) + label[at + size]
    order = np.argsort(key, kind="stable")
    key, at = key[order], at[order]
    again = np.zeros(len(key) + 1, dtype=bool)
    again[1:-1] = key[1:] == key[:-1]
    shared = again[1:] | again[:-1]
    lag = np.where(again[:-1], at - np.roll(at, 1), 0)[shared]
    longer = np.full(len(label), -1, dtype=np.int64)
    longer[at[shared]] = np.cumsum(~again[:-1])[shared]
    at = at[shared]
    order = np.argsort(at)
    return longer, at[order], lag[order]


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, ordered by start, then period.

    ``words`` are numbers from 0 to its length; texts that share no number can
    follow one another.
    """
    label, at, size, found = words.astype(np.int64), np.arange(len(words)), 1, []
    while len(at):
        label, at, lag = pair_up(label, at, size)
        size *= 2
        if size < FIRST_SIZE:
            continue
        active = (lag > 0) & (lag <= size)
        if size > FIRST_SIZE:
            active &= 2 * lag > size
        here, lag = at[active], lag[active]
        goes_on = (np.diff(here) == 1) & (np.diff(lag) == 0)
        first = np.flatnonzero(np.r_[True, ~goes_on][:len(here)])
        last = np.flatnonzero(np.r_[~goes_on, True][:len(here)])
        period = lag[first]
        length = here[last] - here[first] + size + period
        enough = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append(np.stack([here[first] - period, length, period], axis=1)[enough])
    runs = np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """The run with most periods; of equal ones the earliest, then the shortest period."""
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))


def search(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    """Runs and collapsed text of each list of words."""
    number, ends = count(), np.cumsum([len(x) for x in texts])
    words = np.empty(ends[-1], dtype=np.int64)
    for text, end in zip(texts, ends):
        own = defaultdict(number.__next__)
        words[end - len(text):end] = np.fromiter(map(own.__getitem__, text), np.int64, len(text))
    runs = find_runs(words)
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    rows: dict[int, list] = {}
    for i, (start, length, period) in zip(owner.tolist(), runs.tolist()):
        rows.setdefault(i, []).append((start - int(ends[i]) + len(texts[i]), length, period))
    for i, own_runs in rows.items():
        keep = bytearray(b"\1") * len(texts[i])
        for start, length, period in own_runs:
            keep[start + period:start + length] = bytes(length - period)
        texts[i] = [w for w, k in zip(texts[i], keep) if k]
    names = ("start", "length", "period")
    named = lambda run: dict(zip(names, run))
    return pa.record_batch([
        pa.array(ids, pa.int64()),
        pa.array([[named(r) for r in rows.get(i, ())] for i in range(len(ids))], pa.list_(RUN)),
        pa.array([named(strongest(rows[i])) if i in rows else None for i in range(len(ids))], RUN),
        pa.array([b" ".join(x) for x in texts], pa.binary()).cast(pa.string()),
    ], schema=FOUND)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, its strongest run, and its text with each run said once.

    Words are what stands between ASCII white space.  ``collapsed`` keeps the
    first period of each run and joins the words that are left by one space.  A
    null or blank text has no runs, no strongest one and an empty collapsed text.
    Repeated rows and ids give a row each; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    def find(batches):
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or b"").split()
                if ids and size + len(words) > BATCH_WORDS:
                    yield search(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc)
                texts.append(words)
                size += len(words)
        if ids:
            yield search(ids, texts)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(find, FOUND_SQL))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of runs and collapsed text."""
    best = F.col("strongest")
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","),
                                                   r["period"], F.lit("\n")))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, root: str) -> DataFrame:
    """The run report of all documents."""
    return run_report(table(spark, root, "documents"))
