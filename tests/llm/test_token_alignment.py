"""Aligned tokens, against plain loops over both tokenizers' output."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from roadlog.llm import token_alignment
from roadlog.llm.token_alignment import Aligner, bytes_of_b, link_strengths

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

# Made up: odd texts beside plain ones.
TEXTS = ["The weather stays fine in the north.", "the weather, the weather\n\n and  the weather", None, "",
         " ", "a▁b", "<s><|endoftext|> ok", "漢字 and ﬁne \U0001f600 ½", "tabs\tand\r\n\x00 more",
         "Unbelievably antidisestablishmentarian", "The weather stays fine in the north.", "x" * 3000]


def ends(tokens):
    at, found = 0, []
    for token in tokens:
        at += len(token)
        found.append(at)
    return found


def plain_alignment(texts):
    """The report by plain loops: (tokens, groups, links) of each text, then counts of all links."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel
    a_side, b_side = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_side.encode_special_tokens = True
    with open(FILES[1], "rb") as f:
        spelled_b = bytes_of_b(f.read())
    letters = sorted(ByteLevel.alphabet())
    plain = [b for b in range(256) if chr(b) in letters]
    byte = {chr(b): b for b in plain}
    byte.update({x: b for x, b in zip([x for x in letters if x not in byte], [b for b in range(256) if b not in plain])})
    spell_a = lambda i: bytes(byte[x] for x in a_side.id_to_token(i))
    texts_links, rows = [], []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        bytes_a, bytes_b = [spell_a(i) for i in a], [spelled_b[i] for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            a = b = bytes_a = bytes_b = []
        end_a, end_b = ends(bytes_a), ends(bytes_b)
        groups, links, i, j = [], [], 0, 0
        for cut in sorted(set(end_a) & set(end_b)):
            x, y = end_a.index(cut) + 1, end_b.index(cut) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links.append((a[x - 1], b[y - 1]))
            i, j = x, y
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        rows.append((len(a), len(b), len(groups), digest))
        texts_links.append(links)
    counts = Counter(link for links in texts_links for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, groups, groups, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for (n_a, n_b, groups, digest), links in zip(rows, texts_links)]


@pytest.mark.parametrize("share", [token_alignment.FREQUENT_SHARE, 0.02, 2])
def test_strengths_match_plain_loops(spark, monkeypatch, share):
    """With every link counted by broadcast, some, and none."""
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", share)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    got = sorted(map(tuple, link_strengths(docs.repartition(3), *FILES).collect()))
    assert got == [(i, *row) for i, row in enumerate(plain_alignment(TEXTS))]


def test_real_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    docs = docs.where("length(text) < 1500 or text is null").orderBy("doc_id")
    texts = [r.text for r in docs.collect()]
    got = [tuple(r)[1:] for r in link_strengths(docs, *FILES).orderBy("doc_id").collect()]
    assert sorted(got) == sorted(plain_alignment(texts))


def test_tokens_of_chunks_are_those_of_the_text():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    with open(FILES[0], encoding="utf-8") as f, open(FILES[1], "rb") as g:
        aligner = Aligner(f.read(), g.read())
    a_side, b_side = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_side.encode_special_tokens = True
    parts = ["a", "The", "s", "'s", "’", ".", " ", "  ", "\n", "\t", ",", "3", "½", "²", "\xa0", "▁", "é", "e\u0301",
             "<s>", "<|endoftext|>", "\x1c", "\x00", "\u3000", "漢字", "_", "-", "\r\n", "\U0001f600", "İ", "\u2028",
             "...", "0x", "\u200b", "\ufeff", "ﬁ", "\x85"]
    rng = random.Random(3)
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        want = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
        if "▁" in text:
            want = [], []
        assert tuple(x.tolist() for x in aligner.tokens(text)) == want, text


def test_empty_table(spark):
    assert link_strengths(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
