"""Packing tokenised documents into fixed-length training sequences.

Only a document's length matters for packing, and there are at most
``capacity`` different lengths.  So Spark tokenises and counts documents per
length, the packing is worked out on that short histogram, and every document
then looks up its place by its number within its length.  The plan's size
depends on the sequence length, not on the number of documents.

The packing first applies Martello-Toth dominance: where a piece has a partner
that is at least as good as any other filling of its sequence, the two are fixed
for good.  Best-fit decreasing packs the rest, or its opposite, which prefers the
emptiest sequence, where that needs fewer.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlog.llm.staging import stage, table
from roadlog.session import ship_with_tasks

ship_with_tasks(__name__)

CAPACITY = 4096
END_ID = 1
#: Words a worker remembers, about 250 MB.
CACHED_WORDS = 1_200_000

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "task int, nth long")


class TokenCache(dict):
    """Token ids, as little-endian 32-bit bytes, of words between white space.

    The tokenizer never joins characters across white space, so it has to run
    once per distinct word only.  It also always parts a full stop or comma from
    a letter before it, and ignores the case of A-Z.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".," and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word != word.lower():
            ids = self[word.lower()]
        else:
            got = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = np.array(got, dtype="<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every document's token ids, each document closed by ``END_ID``.

    A document longer than ``capacity`` is cut into pieces of that length and a
    shorter last one; no other document is cut.  A null or empty text is the
    closing id alone.  ``task`` and ``nth`` number the pieces of each length
    within the task that made them.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"model": f.read()})
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(frames):
        # A worker keeps broadcast values between tasks, and with them the words it has seen.
        state = shared.value
        if "words" not in state:
            state["words"] = TokenCache(state["model"])
        words = state["words"]
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids = words.encode(text) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    n = len(piece) // 4
                    rows.append((doc, k, at // 4, n, zlib.crc32(piece), task, seen[n]))
                    seen[n] += 1
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def fix_dominant(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take groups that provably belong together out of ``counts``.

    For each length w, from the longest, let k be the longest other piece that fits
    beside it.  Putting w and k together dominates every other filling if nothing
    else that fits beside w adds up to more than k: whatever lies there can then
    change places with k, which never costs a sequence.  That holds if k fills the
    sequence exactly, or if no three pieces fit beside w and no two that do exceed k.
    Lengths without a dominant filling are left for later.  Returns (lengths, how
    many such sequences).
    """
    fixed = []
    lengths = sorted(counts)
    for w in reversed(lengths.copy()):
        while w in counts:
            room = capacity - w
            at = bisect_left(lengths, room + 1) - 1
            if at >= 0 and lengths[at] == w and counts[w] == 1:
                at -= 1
            if at < 0:
                group, times = (w,), counts[w] if 2 * w > capacity else 1
            else:
                k = lengths[at]
                if k != room and (_three_fit(lengths, counts, room, w) or _best_pair(lengths, counts, room, w) > k):
                    break
                group = (w, k)
                times = counts[w] // 2 if k == w else min(counts[w], counts[k])
            fixed.append((group, times))
            for x in group:
                counts[x] -= times
            for x in set(group):
                if not counts[x]:
                    del counts[x]
                    lengths.remove(x)
    return fixed


def _three_fit(lengths: list[int], counts: dict[int, int], room: int, taken: int) -> bool:
    """Whether the three shortest pieces fit in ``room``; one ``taken`` is in use."""
    shortest = [x for x in lengths[:4] for _ in range(min(3, counts[x] - (x == taken)))][:3]
    return len(shortest) == 3 and sum(shortest) <= room


def _best_pair(lengths: list[int], counts: dict[int, int], room: int, taken: int) -> int:
    """Largest sum of two pieces within ``room``, 0 if none; one ``taken`` is in use."""
    best, low, high = 0, 0, len(lengths) - 1
    left = lambda x: counts[x] - (x == taken)
    while low <= high:
        a, b = lengths[low], lengths[high]
        if a + b > room or not left(b) or (low == high and left(a) < 2):
            high -= 1
        elif not left(a):
            low += 1
        else:
            best = max(best, a + b)
            low += 1
    return best


def best_fit(counts: dict[int, int], capacity: int, fullest: bool = True) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on counted lengths: (lengths in a sequence, how many such).

    Equal sequences are handled together.  A piece goes to the fullest sequence
    that has room, or to the emptiest if not ``fullest``; the next equal piece goes
    on there while it fits.
    """
    rooms: list[int] = []
    open_groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(room: int, lengths: tuple[int, ...], times: int) -> None:
        if room not in open_groups:
            open_groups[room] = []
            insort(rooms, room)
        open_groups[room].append((lengths, times))

    for w in sorted(counts, reverse=True):
        left = counts[w]
        while left:
            at = bisect_left(rooms, w)
            if at < len(rooms):
                at = at if fullest else -1
                room = rooms[at]
                lengths, times = open_groups[room].pop()
                if not open_groups[room]:
                    del open_groups[room]
                    rooms.pop(at)
            else:
                room, lengths, times = capacity, (), left
            each = room // w
            full = min(times, left // each)
            if full:
                put(room - each * w, lengths + (w,) * each, full)
                left -= full * each
            if full < times and left < each and left:
                put(room - left * w, lengths + (w,) * left, 1)
                full, left = full + 1, 0
            if full < times and lengths:
                put(room, lengths, times - full)
    return [g for groups in open_groups.values() for g in groups]


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the n-th piece of each length goes.

    One row per run of pieces of equal ``length``: numbers from ``first`` on go
    to the sequences from ``sequence`` on, ``each`` of them to a sequence, the
    first at ``offset``.
    """
    counts = {k: v for k, v in counts.items() if v}
    fixed = fix_dominant(counts, capacity)
    rest = [best_fit(counts, capacity, fullest) for fullest in (True, False)]
    groups = fixed + min(rest, key=lambda found: sum(times for _, times in found))
    given: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in groups:
        offset = 0
        for w in dict.fromkeys(lengths):
            each = lengths.count(w)
            rows.append((w, given.get(w, 0), sequence, each, offset))
            given[w] = given.get(w, 0) + each * times
            offset += each * w
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "each", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to staged pieces (see ``tokenized_pieces``)."""
    made = pieces.groupBy("length", "task").agg(F.count("*").alias("made"))
    before = (Window.partitionBy("length").orderBy("task")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = made.withColumn("before", F.coalesce(F.sum("made").over(before), F.lit(0)))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity).sort_values(["length", "first"])
    shared = pieces.sparkSession.sparkContext.broadcast(plan.to_numpy())

    def place(frames):
        rows = shared.value
        step = np.int64(1) << 44
        keys = rows[:, 0] * step + rows[:, 1]
        for frame in frames:
            nth = (frame["nth"] + frame["before"]).to_numpy()
            at = np.searchsorted(keys, frame["length"].to_numpy() * step + nth, side="right") - 1
            length, first, sequence, each, offset = rows[at].T
            yield frame.drop(columns=["task", "nth", "before"]).assign(
                sequence_id=sequence + (nth - first) // each,
                offset=offset + (nth - first) % each * length)

    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    schema = pieces.select(*kept, F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema
    return pieces.join(offsets.select("length", "task", "before"), ["length", "task"]).mapInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    return pack(stage(tokenized_pieces(docs, tokenizer_path, capacity), "token_pieces"), capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    return pack_documents(table(spark, root, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
