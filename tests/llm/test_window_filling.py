"""Windows hold every token once, and are full or as long as a power of two."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from roadlog.llm import window_filling
from roadlog.llm.window_filling import fill_with_documents, window_plan
from roadlog.llm.word_tokens import MergedWords

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, capacity):
    """Read every document's tokens back from its pieces; return the pieces per document."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(PATH)
    wanted = {r.doc_id: np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], dtype="<u4")
              for r in docs.collect()}
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in fill_with_documents(docs, PATH, capacity).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == wanted.keys()
    for doc, ids in wanted.items():
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for placed in windows.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at == capacity or (at < capacity and at & (at - 1) == 0)
    return pieces


@pytest.mark.parametrize("capacity", [64, 4096])
def test_texts_of_many_lengths(spark, capacity):
    rows = [(i, " ".join(["word"] * (i * 7 % 211)), None) for i in range(400)]
    rows += [(1000, None, 1), (1001, "", 2), (1002, "long " * 9000, 3), (1003, "\n\t ", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id int")
    check(docs.repartition(5), capacity)


def test_real_documents_are_seldom_cut(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    pieces = check(docs, 4096)
    short = [p for p in pieces.values() if p[0].doc_tokens <= 4096]
    assert sum(len(p) > 1 for p in short) < 0.3 * len(short)


def test_batches_of_documents(spark, monkeypatch):
    monkeypatch.setattr(window_filling, "BATCH_TOKENS", 3000)
    rows = [(i, " ".join(["word"] * (i * 5 % 97))) for i in range(500)]
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 128)


def test_words_have_the_tokenizers_ids():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as f:
        words = MergedWords(f.read())
    letters = [*map(chr, range(0x180)), "Σσς", "'s", "'re", "don't", "e\u0301", "<|endoftext|>", "漢字", "\u2028", "..."]
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(rng.choices(letters, k=rng.randint(1, 7)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), dtype="<u4").tolist() == want, text


def test_empty_table(spark):
    assert fill_with_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []


def test_plan_uses_up_counts_that_fit():
    """Windows of 5 + 3 and of 4 + 2 + 2 use up everything."""
    counts = np.zeros(9, dtype=np.int64)
    counts[[5, 3, 4, 2]] = 600, 600, 300, 600
    plan, given, windows = window_plan(counts)
    assert (given <= counts).all() and given.sum() > 0.99 * counts.sum()
    placed = defaultdict(int)
    for length, _, window, each, _ in plan.tolist():
        placed[window] += length * each
    assert set(placed.values()) == {8} and windows * 8 == (given * np.arange(9)).sum()
