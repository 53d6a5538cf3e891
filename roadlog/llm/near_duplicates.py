"""Joining documents whose five-word shingles overlap: an n-gram Jaccard join.

Candidates come from a MinHash LSH forest.  Every document has a signature in
each of several trees, and documents that share a signature's prefix stand under
one node of that tree.  The join starts with long prefixes, which only very
similar documents share, and shortens them until the expected recall at the
threshold reaches its target.  Candidates are verified on their actual shingles.

A group of n similar documents is not compared pair by pair.  Under each node,
documents are first compared with one representative.  Those that still stand
outside their node's largest group afterwards are then compared with all of it,
block by block, and with each other, so no candidate pair that would join two
groups is left out.  Only to count how many texts each one is similar to are the
members of a group compared with each other, in blocks that return sums.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.llm.decontamination import words_of
from roadlog.llm.staging import join_few, stage, table
from roadlog.session import ship_with_tasks

ship_with_tasks(__name__)

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.995
TREES = 32
#: Length of a signature, and by how much a round shortens the matched prefix.
DEPTH = 12
STEP = 4
BLOCK = 4096
#: A hash is common in a block if more than so many members, and more than one in so many, have it.
COMMON = 32
#: Bytes of text on each side of a comparison of blocks.
BLOCK_BYTES = 4 << 20


def shingles(text: str | None) -> set[tuple]:
    """The text's runs of five words; a shorter text is one run, an empty one has none."""
    words = words_of(text)
    if len(words) < SHINGLE:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(SHINGLE))))


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each run of five words, in their order."""
    n = min(SHINGLE, len(words))
    ids = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    mixed = np.zeros(len(ids) - n + 1, dtype=np.uint64)
    for i in range(n):
        mixed = (mixed ^ ids[i:len(ids) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def depths(similarity: float = SIMILARITY, recall: float = RECALL) -> list[int]:
    """Prefix lengths to try, ending with the first that reaches ``recall``.

    Two documents of similarity s share a prefix of k minima in one of the trees
    with probability 1 - (1 - s^k)^trees.
    """
    tried = []
    for k in [*range(DEPTH, 1, -STEP), 1]:
        tried.append(k)
        if 1 - (1 - similarity ** k) ** TREES >= recall:
            break
    return tried


def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)


def nodes(words: list[bytes], multipliers: np.ndarray, levels: list[int]) -> np.ndarray:
    """The tree nodes of a document: one row for each prefix length, one column for each tree."""
    hashes = (shingle_hashes(words) >> np.uint64(16)).astype(np.uint32)
    minima = np.full(len(multipliers), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(hashes), BLOCK):
        np.minimum(minima, (hashes[at:at + BLOCK, None] * multipliers).min(0), out=minima)
    minima = minima.reshape(TREES, DEPTH).astype(np.uint64)
    found, key = {}, np.arange(TREES, dtype=np.uint64)
    for k in range(DEPTH):
        key = (key ^ minima[:, k]) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
        found[k + 1] = key.view(np.int64)
    return np.array([found[k] for k in levels])


def signatures(docs: DataFrame, levels: list[int]) -> DataFrame:
    """``id``, a digest of the normalised words, and the nodes of every document."""
    multipliers = _multipliers()

    def sign(frames):
        for frame in frames:
            digests, found = [], []
            for text in frame["text"]:
                words = words_of(text)
                digests.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
                found.append([list(x) for x in nodes(words, multipliers, levels)] if words else [])
            yield pd.DataFrame({"id": frame["id"], "digest": digests, "nodes": found}).astype({"id": "Int64"})

    return docs.select("id", "text").mapInPandas(sign, "id long, digest binary, nodes array<array<long>>")


def verify(pairs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The ``pairs`` (a, b) whose shingles are at least so similar."""
    def check(frames):
        for frame in frames:
            known: dict[int, set] = {}
            keep = []
            for a, b, one, two in zip(frame["a"], frame["b"], frame["one"], frame["two"]):
                x = shingles(one)
                if b not in known:
                    if len(known) > 100:
                        known.clear()
                    known[b] = shingles(two)
                shared = len(x & known[b])
                keep.append(shared >= similarity * (len(x) + len(known[b]) - shared) - 1e-9)
            yield frame.loc[keep, ["a", "b"]]

    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("one")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("two")), "b")
            .select("a", "b", "one", "two").mapInPandas(check, "a long, b long"))


def _close(members: pd.Series, others: pd.Series, similarity: float):
    """For each text of ``others``, which of ``members`` seem so similar by their hashes.

    Hashes that many members have are counted by a product of matrices, the others
    by looking up who has them.
    """
    hashes = [np.unique(shingle_hashes(words_of(t))) for t in members]
    sizes = np.array([len(h) for h in hashes])
    owner, hashes = np.repeat(np.arange(len(sizes)), sizes), np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    owner, hashes = owner[order], hashes[order]
    distinct, column, runs = np.unique(hashes, return_inverse=True, return_counts=True)
    often = runs > max(COMMON, len(sizes) // COMMON)
    common, column, rare = distinct[often], (np.cumsum(often) - 1)[column], ~np.repeat(often, runs)
    has = np.zeros((len(common), len(sizes)), dtype=np.float32)
    has[column[~rare], owner[~rare]] = 1
    owner, hashes = owner[rare], hashes[rare]
    step = max(1, min(256, BLOCK_BYTES // len(sizes)))
    for start in range(0, len(others), step):
        own = [np.unique(shingle_hashes(words_of(t))) for t in others.iloc[start:start + step]]
        mine = np.array([np.isin(common, h, assume_unique=True) for h in own], dtype=np.float32)
        for h, shared in zip(own, mine @ has):
            low, high = np.searchsorted(hashes, h), np.searchsorted(hashes, h, side="right")
            runs = high - low
            at = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(low, runs)
            shared = shared + np.bincount(owner[at], minlength=len(sizes))
            yield shared >= similarity * (len(h) + sizes - shared) - 1e-9


def _similar_in_blocks(members: pd.DataFrame, others: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Pairs (a, b) of ``others`` and ``members`` (id, text) that seem so similar by their hashes."""
    ids = members["id"].to_numpy()
    found = [(a, b) for a, close in zip(others["id"], _close(members["text"], others["text"], similarity))
             for b in ids[close] if a != b]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Into how many blocks of bounded size the texts of each ``label`` are cut."""
    parts = F.ceil((F.sum(F.octet_length("text")) + 1) / BLOCK_BYTES).cast("int")
    return rows.groupBy("label").agg(parts.alias(name))


def compare_with_groups(apart: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Likely similar pairs of the documents ``apart`` (id, label) and the members of group ``label``.

    Both sides of a group are cut into blocks of bounded size and every block
    meets every other, so a large group is spread over many tasks.
    """
    others = stage(apart.distinct().join(texts, "id"), "apart_texts")
    members = stage(groups.join(apart.select("label").distinct(), "label").join(texts, "id"), "group_texts")
    sizes = stage(_blocks(members, "blocks").join(_blocks(others, "lots"), "label"), "block_counts")
    part = lambda n: F.pmod(F.hash("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = members.join(sizes, "label").select("id", "text", "label", part("blocks").alias("block"), each("lots").alias("lot"))
    right = others.join(sizes, "label").select("id", "text", "label", part("lots").alias("lot"), each("blocks").alias("block"))
    key = ["label", "block", "lot"]

    def compare(members, others):
        if members.empty or others.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        return _similar_in_blocks(members, others, similarity)

    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(compare, "a long, b long")


def count_links(groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """How many texts of its group (``label``) each ``id`` is similar to.

    Every two blocks of a group meet once and return a sum for each text, not pairs.
    """
    sized = groups.join(groups.groupBy("label").agg(F.count("*").alias("size")), "label")
    members = stage(sized.where("size > 2").select("id", "label").join(texts, "id"), "class_texts")
    part = F.pmod(F.hash("id"), F.col("blocks")).cast("int")
    met = (members.join(_blocks(members, "blocks"), "label")
           .select("id", "text", "label", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
           .select("id", "text", "label", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def count(frame):
        low, high = frame["low"].iloc[0], frame["high"].iloc[0]
        one, two = frame[frame["part"] == low], frame[frame["part"] == high]
        if one.empty or two.empty:
            return pd.DataFrame({"id": [], "links": []}, dtype="int64")
        of_one, of_two = np.zeros(len(one), dtype=np.int64), np.zeros(len(two), dtype=np.int64)
        for i, close in enumerate(_close(one["text"], two["text"], similarity)):
            of_one += close
            of_two[i] = close.sum()
        if low == high:  # each text has met itself
            return pd.DataFrame({"id": one["id"], "links": of_one - 1})
        return pd.DataFrame({"id": np.concatenate([one["id"], two["id"]]), "links": np.concatenate([of_one, of_two])})

    counted = met.groupBy("label", "low", "high").applyInPandas(count, "id long, links long")
    return (counted.groupBy("id").agg(F.sum("links").alias("links"))
            .union(sized.where("size = 2").select("id", F.lit(1).cast("long"))))


def components(links: DataFrame) -> DataFrame:
    """The smallest id (``label``) that each linked ``id`` is connected with.

    Each round every id takes the smallest label among its neighbours, then that
    label's own label, so long chains shrink by half.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = stage(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                   .select("id", F.least("id", "b").alias("label")), "labels")
    while True:
        heard = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                 .agg(F.min("label").alias("heard")))
        lower = labels.join(heard, "id").select("id", F.col("label").alias("old"),
                                                F.least("label", "heard").alias("label"))
        up = labels.select(F.col("id").alias("label"), F.col("label").alias("up"))
        now = stage(lower.join(up, "label", "left").select("id", "old", F.least("label", "up").alias("label")), "labels")
        labels = now.select("id", "label")
        if now.where("old != label").isEmpty():
            return labels


def groups_of(signed: DataFrame, labels: DataFrame) -> DataFrame:
    """The group (``label``) of every document; an unlinked one is its own."""
    return signed.select("id").join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def _members(signed: DataFrame, level: int, groups: DataFrame | None) -> DataFrame:
    """Documents under each node of one level, with the group each belongs to."""
    rows = signed.select("id", F.explode(F.get("nodes", F.lit(level))).alias("node"))
    if groups is None:
        return rows.withColumn("label", F.col("id"))
    return rows.join(groups, "id", "left").withColumn("label", F.coalesce("label", "id"))


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Near-duplicate classes of ``docs`` (id, text).

    Returns a row per row of ``docs``: ``id``, ``class_id``, the smallest id that
    similar documents connect it with, ``copies``, the rows with the same words,
    and ``links``, how many different texts of its class it is similar to.

    Case and punctuation don't count.  Null and empty texts are copies of each
    other and similar to nothing else.
    """
    levels = depths(similarity, recall)
    signed = stage(signatures(docs, levels), "signatures")
    texts_of = signed.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    texts_of = stage(texts_of, "distinct_texts")
    distinct = stage(signed.join(texts_of.select(F.col("first").alias("id"), "digest"), ["id", "digest"], "left_semi")
                     .dropDuplicates(["id"]).select("id", "nodes"), "distinct_signatures")

    last = len(levels) - 1
    shared = _members(distinct, last, None).groupBy("node").count().where("count > 1").select("node")
    wanted = stage(_members(distinct, last, None).join(shared, "node", "left_semi").select("id").distinct(), "candidates")
    count = wanted.count()
    texts = stage(join_few(docs.select("id", "text"), wanted, "id", "inner", count).dropDuplicates(["id"]),
                  "candidate_texts")
    forest = stage(join_few(distinct, wanted, "id", "inner", count), "candidate_signatures")

    links, groups, tried = None, None, None
    for level in range(len(levels)):
        members = _members(forest, level, groups)
        heads = members.groupBy("node").agg(F.min("id").alias("b"), F.min("label").alias("low"), F.max("label").alias("high"))
        votes = (members.join(heads.where("low != high"), "node").where("id != b").groupBy(F.col("id").alias("a"), "b").count())
        pairs = stage(votes.groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b")), "pairs")
        tried = pairs if tried is None else tried.union(pairs)
        found = stage(verify(pairs, texts, similarity), "links")
        links = found if links is None else links.union(found)
        groups = components(links)

    members = stage(_members(forest, last, groups), "members")
    sizes = members.groupBy("node", "label").count()
    main = sizes.groupBy("node").agg(F.max_by("label", F.struct("count", "label")).alias("main"),
                                     F.count("*").alias("groups")).where("groups > 1")
    apart = stage(members.join(main, "node").where("label != main"), "apart")
    with_main = compare_with_groups(apart.select("id", F.col("main").alias("label")), groups_of(forest, groups),
                                    texts, similarity)
    others = apart.select("node", F.col("id").alias("b"), F.col("label").alias("other"))
    with_others = apart.join(others, "node").where("label != other and id > b").select(F.col("id").alias("a"), "b")
    pairs = with_main.union(with_others).distinct().join(tried, ["a", "b"], "left_anti")
    links = links.union(stage(verify(stage(pairs, "pairs"), texts, similarity), "links"))
    groups = components(links)

    degrees = count_links(groups, texts, similarity).withColumnRenamed("id", "first")
    classes = stage(texts_of.join(groups.withColumnRenamed("id", "first"), "first", "left").join(degrees, "first", "left")
                    .select("digest", F.coalesce("label", "first").alias("class_id"), "copies",
                            F.coalesce("links", F.lit(0)).cast("long").alias("links")), "classes")
    return signed.select("id", "digest").join(classes, "digest").select("id", "class_id", "copies", "links")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, that with the smallest id.

    Of rows that repeat a ``doc_id`` one stays; rows without an id all stay.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    found = stage(similar_documents(ids, similarity), "near_duplicates")
    gone = found.where("id != class_id").select(F.col("id").alias("doc_id")).distinct()
    kept = join_few(docs, gone, "doc_id", "left_anti", gone.count())
    if found.groupBy("id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its near-duplicate class, its copies and its links."""
    docs = table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return similar_documents(docs).withColumnRenamed("id", "doc_id")
