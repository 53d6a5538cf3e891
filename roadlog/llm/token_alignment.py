"""Aligning the tokens of two tokenizers by the bytes that they stand for.

Where a token of the first tokenizer (A) and one of the second (B) end at the
same byte, a text is cut, and the two are linked.  The groups between cuts show
how one vocabulary spells the other; how often two ids are linked over all texts
tells which A id best stands for a B id.

Most groups are one A token and the B token of the same bytes.  For these an
array gives the B id of each A id, so an A id is all there is to keep, and they
are counted in vectors as long as the vocabulary.  Only links of other groups are
counted as pairs in a shuffle.  Pairs that hold a fixed share of all links are few,
so their counts are sent to every task; documents meet the counts of the rest in
a join.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.llm.staging import stage, table
from roadlog.session import ship_with_tasks

ship_with_tasks(__name__)

#: How the byte-level vocabulary parts a text before it joins bytes.
PARTS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Where both tokenizers part a text: before white space, and around a line feed between
#: words.  No token of either goes on from something else into white space, except for
#: carriage returns.
CHUNKS = re.compile(r"(?<=\S)\n(?=\S)|\s*\S+|\s+")
#: Chunks whose tokens a worker remembers, about 60 MB, and the longest of them.
CACHED_CHUNKS, CACHED_LENGTH = 200_000, 40
#: Bytes of text that are aligned together; a longer text is aligned alone.
BATCH_BYTES = 250_000
#: Pairs with at least this share of the links outside the array: at most its inverse.
FREQUENT_SHARE = 1 / 200_000

ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups_sha256", pa.string()), ("same", pa.binary()), ("other", pa.list_(pa.int64()))])
ALIGNED_SQL = ("doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
               "same binary, other array<long>")


def bytes_of_a(tokenizer_json: str) -> list[bytes]:
    """What each id of a byte-level vocabulary stands for, nothing for special tokens.

    Its entries write bytes as letters.  Ids must follow the order of merging, since
    ``encoder`` joins the bytes with the lowest id first.
    """
    model = json.loads(tokenizer_json)["model"]
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    ids = [model["vocab"][x] for x in merged]
    if ids != sorted(ids):
        raise ValueError("the vocabulary's ids do not follow the order of its merges")
    if not model["vocab"].keys() >= byte.keys():
        raise ValueError("the vocabulary lacks tokens of single bytes")
    found = [b""] * (max(model["vocab"].values()) + 1)
    for entry in [*byte, *merged]:
        found[model["vocab"][entry]] = bytes(map(byte.__getitem__, entry))
    return found


def bytes_of_b(model: bytes) -> list[bytes]:
    """What each piece stands for; control pieces stand for nothing."""
    from sentencepiece import SentencePieceProcessor
    pieces = SentencePieceProcessor(model_proto=model)
    found = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            found.append(bytes([int(piece[1:-1], 16)]))
        elif pieces.is_control(i) or pieces.is_unknown(i):
            found.append(b"")
        else:
            found.append(piece.replace("▁", " ").encode())
    return found


def same_bytes(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """For each A id the B id of the same bytes, -1 if there is none.

    Where a piece and a byte piece stand for the same byte, the piece counts: the
    tokenizer falls back to bytes only for characters without a piece.
    """
    by_bytes = {x: i for i, x in reversed(list(enumerate(b))) if x}
    by_bytes.update({x: i for i, x in enumerate(b) if len(x) == 1 and i > by_bytes[x]})
    return np.array([by_bytes.get(x, -1) for x in a], dtype=np.int64)


class ChunkTokens(dict):
    """Both tokenizers' ids of chunks, as 32-bit numbers in bytes.

    A chunk that the piece tokenizer does not give back has None.
    """

    def __init__(self, a, b, bytes_b: list[bytes]):
        super().__init__()
        self.a, self.b, self.bytes_b = a, b, bytes_b

    def __missing__(self, chunk: str) -> tuple[bytes, bytes] | None:
        if chunk[-1] in ".," and chunk[-2:-1].isalpha():
            # No token joins a letter and the full stop or comma after it.
            word, end = self[chunk[:-1]], self[chunk[-1]]
            return word and (word[0] + end[0], word[1] + end[1])
        # A line feed keeps the tokenizer's own leading space away from the chunk.
        b = self.b.encode("\n" + chunk)[2:]
        found = None
        # A has a token for every single byte, so it always gives the text back.
        if b"".join(map(self.bytes_b.__getitem__, b)) == chunk.encode():
            found = array("i", self.a.encode_ordinary(chunk)).tobytes(), array("i", b).tobytes()
        if len(chunk) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = found
        return found


class Aligner:
    """Both tokenizers and the tables that align their tokens."""

    def __init__(self, tokenizer_json: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        self.bytes_a, self.bytes_b = bytes_of_a(tokenizer_json), bytes_of_b(model)
        ranks = {x: i for i, x in enumerate(self.bytes_a) if x}
        self.a = Encoding("a", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.chunks = ChunkTokens(self.a, SentencePieceProcessor(model_proto=model), self.bytes_b)
        self.same = same_bytes(self.bytes_a, self.bytes_b)
        self.length_a = np.array(list(map(len, self.bytes_a)))
        self.length_b = np.array(list(map(len, self.bytes_b)))
        # What is written for an id inside its side of a group, then for one that ends it.
        ids_a, ids_b = range(len(self.bytes_a)), range(len(self.bytes_b))
        self.written_a = np.array([[f"{i}," for i in ids_a], [f"{i}|" for i in ids_a]], dtype=object)
        self.written_b = np.array([[f"{i}," for i in ids_b], [f"{i};" for i in ids_b]], dtype=object)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text with a leading space; none unless both tokenizers give its bytes back."""
        text = f" {text}" if text else ""
        parts = [text] if "\r" in text else CHUNKS.findall(text)
        tokens = list(map(self.chunks.__getitem__, parts))
        if not tokens or None in tokens:
            tokens = [(b"", b"")]
        a, b = zip(*tokens)
        return np.frombuffer(b"".join(a), np.int32), np.frombuffer(b"".join(b), np.int32)

    def align(self, docs: list, texts: list[str | None]) -> pa.RecordBatch:
        tokens = [self.tokens(x) for x in texts]
        n_a, n_b = (np.array([len(x[side]) for x in tokens]) for side in (0, 1))
        a, b = (np.concatenate([x[side] for x in tokens]).astype(np.int64) for side in (0, 1))
        # Both sides of a text have equally many bytes, so texts can follow one another.
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends = np.zeros((2, end_a[-1] + 1 if len(a) else 0), dtype=bool)
        ends[0, end_a], ends[1, end_b] = True, True
        cut_a, cut_b = ends[1, end_a], ends[0, end_b]
        last_a, last_b = np.flatnonzero(cut_a), np.flatnonzero(cut_b)
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b

        # A group's A tokens are written before its B tokens.
        written = np.empty(len(a) + len(b), dtype=object)
        written[np.arange(len(a)) + np.r_[0, last_b + 1][group_a]] = self.written_a[cut_a.astype(int), a]
        written[np.arange(len(b)) + last_a[group_b] + 1] = self.written_b[cut_b.astype(int), b]
        written = written.tolist()
        ends = np.cumsum(n_a + n_b).tolist()
        digests = [hashlib.sha256("".join(written[end - n:end])[:-1].encode()).hexdigest() if n else ""
                   for end, n in zip(ends, (n_a + n_b).tolist())]

        single = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
        single &= self.same[a[last_a]] == b[last_b]
        groups_before = lambda which: np.r_[0, np.cumsum(which)][np.searchsorted(last_a, np.r_[0, np.cumsum(n_a)])]
        same = a[last_a][single].astype("<u4").tobytes()
        cuts = (4 * groups_before(single)).tolist()
        other = (a[last_a] * len(self.bytes_b) + b[last_b])[~single]
        return pa.record_batch([
            pa.array(docs, pa.int64()), pa.array(n_a), pa.array(n_b),
            pa.array(np.diff(groups_before(np.ones(len(last_a), dtype=bool)))), pa.array(digests, pa.string()),
            pa.array([same[i:j] for i, j in zip(cuts, cuts[1:])], pa.binary()),
            pa.ListArray.from_arrays(pa.array(groups_before(~single), pa.int32()), pa.array(other))], schema=ALIGNED)


def aligned_documents(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Token and group counts of every document, its groups' digest and its links.

    ``same`` holds the A ids of links within the array, as little-endian 32-bit numbers,
    which cross to Python much faster than a list; ``other`` lists the other links as
    A id times B's vocabulary size plus B id.  A text that is null, empty, or not given
    back by both tokenizers has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"files": (tokenizer_json, model)})

    def align(batches):
        # A worker keeps broadcast values between tasks, and with them the loaded tokenizers.
        state = shared.value
        if "aligner" not in state:
            state["aligner"] = Aligner(*state["files"])
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if size > BATCH_BYTES:
                    yield state["aligner"].align(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc)
                texts.append(text)
                size += len(text or "")
        if ids:
            yield state["aligner"].align(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED_SQL)


def count_same(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each A id is linked within the array; each task counts in one vector."""
    def tally(batches):
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for at in range(0, len(rows), 200):
                total += np.bincount(np.frombuffer(b"".join(rows[at:at + 200]), "<u4"), minlength=size)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(size, dtype=np.int64)
    found = aligned.select("same").mapInArrow(tally, "id long, n long").groupBy("id").agg(F.sum("n"))
    for i, n in found.collect():
        counts[i] = n
    return counts


def link_strengths(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """Per document: its tokens, groups and links, and how strong the links are.

    ``n_best`` counts links whose ids are linked at least as often, over all
    documents, as any other A id with that B id; ``count_sum`` adds up how often each
    link's ids are linked.  Repeated rows and ids give a row each and all count;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f, open(model_path, "rb") as g:
        tokenizer_json, model = f.read(), g.read()
    bytes_a, bytes_b = bytes_of_a(tokenizer_json), bytes_of_b(model)
    size_b = len(bytes_b)
    same = same_bytes(bytes_a, bytes_b)
    numbered = aligned_documents(docs, tokenizer_json, model).withColumn("row", F.monotonically_increasing_id())
    aligned = stage(numbered, "aligned_tokens")

    counts = count_same(aligned, len(same))
    link = aligned.select("row", F.explode("other").alias("link"))
    pairs = stage(link.groupBy("link").agg(F.count("*").alias("n")), "linked_pairs")
    best = np.zeros(size_b, dtype=np.int64)
    np.maximum.at(best, same[same >= 0], counts[same >= 0])
    # A row per B id at most.
    for b, n in pairs.groupBy(F.col("link") % size_b).agg(F.max("n")).collect():
        best[b] = max(best[b], n)
    total = pairs.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") >= total * FREQUENT_SHARE
    known = np.array(sorted(pairs.where(frequent).collect()), dtype=np.int64).reshape(-1, 2)
    tables = docs.sparkSession.sparkContext.broadcast((counts, same, best, known))

    def add_up(batches):
        counts, same, best, known = tables.value
        strong = (counts == best[same]) & (same >= 0)
        known_strong = known[:, 1] == best[known[:, 0] % len(best)]
        for batch in batches:
            n = batch.num_rows
            links, of = batch.column(2).flatten().to_numpy(), pa.compute.list_parent_indices(batch.column(2)).to_numpy()
            at = np.searchsorted(known[:, 0], links)
            hit = np.zeros(len(links), dtype=bool)
            inside = at < len(known)
            hit[inside] = known[at[inside], 0] == links[inside]
            at, of = at[hit], of[hit]
            sums, bests = np.zeros(n, dtype=np.int64), np.bincount(of[known_strong[at]], minlength=n)
            np.add.at(sums, of, known[at, 1])
            for row, same_ids in enumerate(batch.column(1).to_pylist()):
                ids = np.frombuffer(same_ids, "<u4")
                sums[row] += counts[ids].sum()
                bests[row] += np.count_nonzero(strong[ids])
            yield pa.record_batch([batch.column(0), pa.array(bests), pa.array(sums)], ["row", "n_best", "count_sum"])

    near = aligned.select("row", "same", "other").mapInArrow(add_up, "row long, n_best long, count_sum long")
    highest = docs.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(best)], "b long, highest long")
    rare = (pairs.where(~frequent).withColumn("b", F.col("link") % size_b).join(F.broadcast(highest), "b")
            .select("link", (F.col("n") == F.col("highest")).cast("long").alias("n_best"), F.col("n").alias("count_sum")))
    common = F.broadcast(pairs.where(frequent).select("link"))
    far = link.join(common, "link", "left_anti").join(rare, "link").select("row", "n_best", "count_sum")
    sums = near.unionByName(far).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents, aligned between a byte-level and a piece vocabulary.

    The tokenizers are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    return link_strengths(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                          os.path.join(folder, "piece_bpe_32k.model"))
