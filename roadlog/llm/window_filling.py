"""Packing documents into training windows by non-negative least squares.

A task tokenises its documents and packs them in large batches, each on its own, so
nothing is shuffled and a lost task is simply done again.  All shallow combinations of
lengths that fill a window exactly (some documents of one length and some of another)
are listed, and non-negative least squares finds how often to repeat each so that
together they use up the batch's histogram of lengths.  The repeats are rounded to
whole windows.

What is left over is packed greedily: laid end to end and cut wherever a window is
full.  The end of that line fills windows cut short at powers of two, which need no
padding.  So no window has any padding, and only documents that are left over, or
longer than a window, are cut.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.llm.staging import table
from roadlog.llm.word_tokens import MergedWords
from roadlog.session import ship_with_tasks

ship_with_tasks(__name__)

CAPACITY = 4096
END_ID = 2
#: Tokens that are packed together, about 2,000 windows or more.
BATCH_TOKENS = 8_000_000
STEPS = 150
#: Least squares is solved again for what rounding left, as long as it places this share of it.
WORTHWHILE = 0.05

PLACED = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def combinations(counts: np.ndarray) -> np.ndarray:
    """Rows (a, i, b, j): i documents of length a and j of a shorter length b fill a window.

    ``counts`` holds the number of documents per length; b and j are 0 where one
    length fills the window alone.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    fitting = capacity // np.maximum(lengths, 1)
    a = np.repeat(lengths, fitting)
    i = np.arange(len(a)) - np.repeat(np.cumsum(fitting) - fitting, fitting) + 1
    room = capacity - a * i
    alone = np.stack([a, i, 0 * a, 0 * a], axis=1)[room == 0]
    # All ways to write each room as j times b, ordered by room.
    b = np.repeat(np.arange(1, capacity + 1), capacity // np.arange(1, capacity + 1))
    product = b * (np.arange(len(b)) - np.searchsorted(b, b) + 1)
    b = b[np.argsort(product, kind="stable")]
    ways = np.r_[0, np.cumsum(np.bincount(product, minlength=capacity + 1))]
    many = ways[room + 1] - ways[room]
    at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(ways[room], many)
    a, i, b = np.repeat(a, many), np.repeat(i, many), b[at]
    both = np.stack([a, i, b, np.repeat(room, many) // b], axis=1)[b < a]
    found = np.concatenate([alone, both])
    return found[(found[:, 1] <= counts[found[:, 0]]) & (found[:, 3] <= counts[found[:, 2]] + (found[:, 2] == 0))]


def least_squares(counts: np.ndarray, combos: np.ndarray) -> np.ndarray:
    """Repeats of each combination, 0 or more, whose lengths add up closest to ``counts``.

    Each step scales every repeat by how much of its lengths is still called for, which
    keeps it non-negative and lowers the squared error.
    """
    a, i, b, j = combos.T
    called_for = i * counts[a] + j * counts[b]
    repeats = np.full(len(combos), counts.sum() / max(1, len(combos)), dtype=float)
    for _ in range(STEPS):
        used = np.bincount(a, i * repeats, len(counts)) + np.bincount(b, j * repeats, len(counts))
        used[0] = 0
        repeats *= called_for / np.maximum(i * used[a] + j * used[b], 1e-12)
    return repeats


def whole_repeats(counts: np.ndarray, combos: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """``repeats`` as whole numbers that ``counts`` allow, most repeated ones first."""
    order = np.argsort(-repeats, kind="stable")
    whole = np.zeros(len(combos), dtype=np.int64)
    # Fractions are carried on to the next combination, so that small repeats add up.
    wanted = np.diff(np.floor(np.cumsum(repeats[order]) + 1e-9), prepend=0).astype(np.int64)
    left = counts.copy()
    for k, times in zip(order[wanted > 0].tolist(), wanted[wanted > 0].tolist()):
        a, i, b, j = combos[k].tolist()
        times = min(times, int(left[a]) // i, int(left[b]) // j if j else times)
        left[a] -= i * times
        left[b] -= j * times
        whole[k] = times
    return whole


def window_plan(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Which documents of each length go to which windows.

    ``counts`` holds the number of documents per length from 0 to the window's size.
    A row (length, first, window, each, offset) of the plan, ordered by length and
    number, sends documents of that length from number ``first`` on to the windows from
    ``window`` on, ``each`` of them to a window, the first at ``offset``.  Also returns
    how many documents of each length that places, and the number of windows.
    """
    given = np.zeros(len(counts), dtype=np.int64)
    rows, window = [], 0
    while True:
        left = counts - given
        combos = combinations(left)
        whole = whole_repeats(left, combos, least_squares(left, combos))
        for (a, i, b, j), times in zip(combos[whole > 0].tolist(), whole[whole > 0].tolist()):
            rows.append((a, int(given[a]), window, i, 0))
            given[a] += i * times
            if j:
                rows.append((b, int(given[b]), window, j, a * i))
                given[b] += j * times
            window += times
        if (counts - given).sum() >= (1 - WORTHWHILE) * left.sum():
            return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5), given, window


def cut_line(tokens: int, capacity: int) -> np.ndarray:
    """Where a line of ``tokens`` is cut into windows, both ends included.

    Windows are full except for the last ones, which are powers of two.
    """
    cuts = list(range(0, tokens + 1, capacity))
    while cuts[-1] < tokens:
        cuts.append(cuts[-1] + (1 << ((tokens - cuts[-1]).bit_length() - 1)))
    return np.array(cuts, dtype=np.int64)


def fill_windows(docs: list, ids: list[bytes], capacity: int, number: int) -> tuple[pa.RecordBatch, int]:
    """Pack documents, given by their little-endian 32-bit token ids.

    Windows are numbered from ``number`` on; returns the placed pieces and the next
    free number.
    """
    sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
    spans = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(ids)), spans)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(spans) - spans, spans)) * capacity
    length = np.minimum(sizes[doc] - start, capacity)
    order = np.argsort(length, kind="stable")
    doc, start, length = doc[order], start[order], length[order]
    nth = np.arange(len(length)) - np.searchsorted(length, length)
    plan, given, windows = window_plan(np.bincount(length, minlength=capacity + 1))

    whole = nth < given[length]
    step = np.int64(1) << 40
    at = np.searchsorted(plan[:, 0] * step + plan[:, 1], length[whole] * step + nth[whole], side="right") - 1
    _, first, window, each, offset = plan[at].T
    within = nth[whole] - first
    placed = [np.stack([doc[whole], start[whole], length[whole], number + window + within // each,
                        offset + within % each * length[whole]], axis=1)]

    # Cutting the rest at the ends of both documents and windows gives its pieces.
    doc, start, length = doc[~whole], start[~whole], length[~whole]
    ends = np.cumsum(length)
    line = cut_line(int(length.sum()), capacity)
    cuts = np.union1d(np.r_[0, ends], line)
    left, size = cuts[:-1], np.diff(cuts)
    owner = np.searchsorted(ends, left, side="right")
    window = np.searchsorted(line, left, side="right") - 1
    placed.append(np.stack([doc[owner], start[owner] + left - (ends - length)[owner], size,
                            number + windows + window, left - line[window]], axis=1))

    doc, start, length, window, offset = np.concatenate(placed).T
    checks = [zlib.crc32(memoryview(ids[d])[4 * s:4 * (s + n)])
              for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
    columns = [pa.array(docs, pa.int64()).take(pa.array(doc)), start, length, checks, sizes[doc], window, offset]
    return (pa.record_batch([pa.array(c, pa.int64()) for c in columns], list(PLACED)),
            number + windows + len(line) - 1)


def fill_with_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its window and its place there.

    Each document is closed by ``END_ID``; a null or empty text is that id alone.
    Repeated rows and ids are packed each on its own; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"model": f.read()})
    end = np.array([END_ID], dtype="<u4").tobytes()

    def fill(batches):
        # A worker keeps broadcast values between tasks, and with them the words it has seen.
        state = shared.value
        if "words" not in state:
            state["words"] = MergedWords(state["model"])
        number = TaskContext.get().partitionId() << 40
        found, ids, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.append(doc)
                ids.append(state["words"].encode(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= BATCH_TOKENS:
                    placed, number = fill_windows(found, ids, capacity, number)
                    yield placed
                    found, ids, size = [], [], 0
        if ids:
            yield fill_windows(found, ids, capacity, number)[0]

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(fill, ", ".join(f"{c} long" for c in PLACED)))


def filled_windows(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens without padding.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    return fill_with_documents(table(spark, root, "documents"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
