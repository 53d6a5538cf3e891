"""Finding and removing benchmark passages in training documents.

Benchmark items are cut into windows of consecutive words.  The set of window
hashes is broadcast, every document is scanned once for windows in the set, and
each hit is verified word by word.  Contaminated documents, or only the hit
passages, can then be removed.

A benchmark larger than ``BLOCK_BYTES`` is searched in blocks of that size, one
scan of the documents per block, so what a task holds stays bounded.
"""

from __future__ import annotations

import re
import string
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlog.llm.staging import stage, table
from roadlog.session import ship_with_tasks

ship_with_tasks(__name__)

WINDOW = 13
BLOCK_BYTES = 16 << 20

#: A word is a run of digits, a-z (after lower-casing A-Z) and characters outside ASCII.
#: In UTF-8 the latter are bytes from 128 on, so bytes can be mapped one by one.
_WORD_BYTES = (string.digits + string.ascii_letters).encode()
_TO_WORDS = bytes(b if b > 127 or b in _WORD_BYTES else 32 for b in range(256)).lower()
_WORD_SPAN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = [T.StructField("n_words", T.LongType()),
         T.StructField("hit_ranges", T.ArrayType(T.LongType())),
         T.StructField("hit_items", T.ArrayType(T.StringType()))]


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of ``text``; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


def index_windows(items: list[tuple[str | None, str | None]], size: int = WINDOW) -> tuple[dict, list]:
    """The windows of benchmark items (id, text), ready to be looked up.

    An item shorter than a window, but not empty, is one window of its own
    length.  Returns the items' words, numbered from 1, and for each window
    length the sorted hashes, the windows and the ids of the items that have
    them.
    """
    words: dict[bytes, int] = {}
    found: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        ids = [words.setdefault(w, len(words) + 1) for w in words_of(text)]
        n = min(size, len(ids))
        for i in range(len(ids) - n + 1 if n else 0):
            found.setdefault(n, {}).setdefault(tuple(ids[i:i + n]), set()).add(item)
    by_length = []
    for n, windows in found.items():
        ids, owners = np.array(list(windows), dtype=np.uint64), list(windows.values())
        hashes = _hash(ids.T)
        order = np.argsort(hashes, kind="stable")
        by_length.append((n, hashes[order], ids[order], [owners[i] for i in order]))
    return words, by_length


def _hash(columns) -> np.ndarray:
    total = np.zeros(len(columns[0]), dtype=np.uint64)
    for c in columns:
        total = total * np.uint64(0x9E3779B97F4A7C15) + c
    return total


def find_windows(by_length: list, ids: np.ndarray):
    """(start, length, items) of each verified occurrence in numbered words.

    Words that no item has are 0.
    """
    for n, hashes, windows, owners in by_length:
        if len(ids) < n:
            continue
        got = _hash([ids[i:len(ids) - n + 1 + i] for i in range(n)])
        at = np.searchsorted(hashes, got)
        for start in np.flatnonzero(hashes[np.minimum(at, len(hashes) - 1)] == got):
            k = at[start]
            while k < len(hashes) and hashes[k] == got[start]:
                if np.array_equal(windows[k], ids[start:start + n]):
                    yield int(start), n, owners[k]
                k += 1


def _scan(frames, numbers: dict, by_length: list):
    for frame in frames:
        texts = [words_of(t) for t in frame["text"]]
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        # One zero after each document keeps windows from crossing into the next.
        starts = np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int64)
        ids = np.zeros(int(starts[-1]), dtype=np.uint64)
        for start, words in zip(starts, texts):
            ids[start:start + len(words)] = np.fromiter(
                map(numbers.get, words, repeat(0)), dtype=np.uint64, count=len(words))
        ranges: dict[int, list] = {}
        items: dict[int, set] = {}
        for start, n, owners in find_windows(by_length, ids):
            doc = int(np.searchsorted(starts, start, side="right")) - 1
            at = start - int(starts[doc])
            ranges.setdefault(doc, []).append((at, at + n))
            items.setdefault(doc, set()).update(str(o) for o in owners if o is not None)
        earlier = zip(frame["hit_ranges"], frame["hit_items"]) if "hit_ranges" in frame else repeat((None, None))
        merged, named = [], []
        for doc, (old_ranges, old_items) in zip(range(len(frame)), earlier):
            old = [] if old_ranges is None else [int(x) for x in old_ranges]
            merged.append(merge_ranges(ranges.get(doc, []) + list(zip(old[::2], old[1::2]))))
            named.append(sorted(items.get(doc, set()) | set([] if old_items is None else old_items)))
        yield frame.assign(n_words=sizes, hit_ranges=merged, hit_items=named)


def merge_ranges(ranges: list[tuple[int, int]]) -> list[int]:
    """Union of half-open ranges as a flat list: start, end, start, end."""
    flat: list[int] = []
    for start, end in sorted(ranges):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def cut_words(text: str, ranges: list[int]) -> str:
    """``text`` without the words in ``ranges`` and what stands between them."""
    spans = [m.span() for m in _WORD_SPAN.finditer(text)]
    kept, at = [], 0
    for start, end in zip(ranges[::2], ranges[1::2]):
        kept.append(text[at:spans[start][0]])
        at = spans[end - 1][1]
    return "".join(kept) + text[at:]


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES):
    """Yields the items in blocks of about ``block_bytes`` of text, and whether it is the last."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-total // block_bytes))
    if count == 1:
        yield [tuple(r) for r in items.collect()], True
        return
    for k in range(count):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k)
        yield [tuple(r) for r in block.collect()], k == count - 1


def find_benchmark(docs: DataFrame, benchmark: DataFrame, keep: list[str],
                   then=None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Columns ``keep`` of every document with what the benchmark hits in it.

    Adds ``n_words``, ``hit_ranges`` (hit word positions as start, end, ...)
    and ``hit_items`` (the items' ids as text).  ``then`` is applied to each
    scanned pandas batch of the last block, before it leaves Python.
    A null or empty text has no words and no hits; a benchmark item without an
    id still marks words but is not named.
    """
    spark = docs.sparkSession
    columns = [docs.schema[c] for c in dict.fromkeys([*keep, "text"])]
    docs = docs.select(*[f.name for f in columns])
    for items, last in benchmark_blocks(benchmark, block_bytes):
        shared = spark.sparkContext.broadcast(index_windows(items))
        out = T.StructType(([docs.schema[c] for c in keep] if last else columns) + FOUND)

        def scan(frames, shared=shared, last=last, names=out.names):
            for frame in _scan(frames, *shared.value):
                yield (then(frame) if last and then else frame)[names]

        docs = docs.mapInPandas(scan, out)
        if not last:
            docs = stage(docs, "benchmark_block")
    return docs


def _is_contaminated(frame: pd.DataFrame) -> np.ndarray:
    hit = np.array([sum(r[1::2]) - sum(r[::2]) for r in frame["hit_ranges"]], dtype=np.int64)
    return (hit > 0) & (20 * hit >= frame["n_words"].to_numpy())


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without its contaminated documents or without their hit words.

    A document is contaminated when at least one in twenty of its words lies in
    a benchmark window.  ``remove="documents"`` drops it; ``"spans"`` keeps it
    and cuts the hit passages.  All other documents come back unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    names = {f.name for f in FOUND} & set(docs.columns)
    aside = {c: f"input_{c}" for c in names}
    plain = docs.withColumnsRenamed(aside)

    def clean(frame):
        bad = _is_contaminated(frame)
        if remove == "documents":
            return frame[~bad]
        texts = [cut_words(t, r) if b else t
                 for t, r, b in zip(frame["text"], frame["hit_ranges"], bad)]
        return frame.assign(text=pd.Series(texts, index=frame.index, dtype=object))

    found = find_benchmark(plain, benchmark, plain.columns, clean, block_bytes)
    return found.select(*plain.columns).withColumnsRenamed({v: k for k, v in aside.items()})


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark passages."""
    found = find_benchmark(table(spark, root, "documents").select("doc_id", "text"),
                           table(spark, root, "benchmark"), ["doc_id"])
    n_hit = F.aggregate(
        F.transform("hit_ranges", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)),
        F.lit(0).cast("long"), lambda a, b: a + b)
    return found.withColumn("n_hit", n_hit).select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "hit_ranges")
