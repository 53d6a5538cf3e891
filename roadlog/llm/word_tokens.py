"""Token ids of words, for a vocabulary whose words end in a marked token."""

from __future__ import annotations

import json
from array import array

import regex

from roadlog.llm.packing import TokenCache
from roadlog.session import ship_with_tasks

ship_with_tasks(__name__)

#: Stands for the end of a word; no UTF-8 text holds this byte.
WORD_END = b"\xff"
#: What the vocabulary takes for a word.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Below this letter, lower case is the same alone and within a word, and no letter is composed.
PLAIN_BELOW = "İ"


class MergedWords(TokenCache):
    """A ``TokenCache`` that joins the bytes of new plain words itself, several times as fast.

    The vocabulary's merges become ranks of byte strings, in which the end of a word
    is a byte of its own that joins the last letter first.
    """

    def __init__(self, tokenizer_json: str):
        from tiktoken import Encoding
        super().__init__(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        end = model["end_of_word_suffix"]
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(
            b for b in range(256) if b not in shown)}
        byte = {x: b for b, x in letters.items()}
        spell = lambda entry: bytes(map(byte.__getitem__, entry.removesuffix(end))) + WORD_END * entry.endswith(end)
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        entries = [*letters.values(), *[x + end for b, x in letters.items() if b != WORD_END[0]], *merged]
        ranks: dict[bytes, int] = {}
        for entry in entries:
            ranks.setdefault(spell(entry), len(ranks))
        self.ids = [0] * len(ranks)
        for entry in entries:
            self.ids[ranks[spell(entry)]] = model["vocab"][entry]
        self.merge = Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    def __missing__(self, word: str) -> bytes:
        if max(word) >= PLAIN_BELOW or "<|" in word or (word[-1] in ".," and word[-2:-1].isalpha()) or (
                word.isascii() and word != word.lower()):
            return super().__missing__(word)
        found = array("I")
        for part in WORDS.findall(word.lower()):
            found.extend([self.ids[rank] for rank in self.merge(part.encode() + WORD_END)])
        self[word] = ids = found.tobytes()
        return ids
