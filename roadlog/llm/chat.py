"""Formatting chat data of different layouts with one template.

Records arrive as JSON in whatever layout their source uses.  A record's
fingerprint is the hash of its nested field names; it selects the declarative
mapping that turns the record into a list of turns.  The turns are then written
with one template, together with the parts a model is trained on.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

#: Types that schema_of_variant names for values without fields of their own.
SCALARS = r": (VOID|STRING|BOOLEAN|BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))"


@dataclass(frozen=True)
class Layout:
    """How one source lays out a conversation.

    Either ``turns`` names a list whose items hold the role in ``role`` and the
    text in ``text``, or ``fields`` pairs roles with top-level text fields, in
    the order of the turns.  ``roles`` translates the source's role names.
    """
    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def fingerprint(self) -> str:
        listed = ", ".join(sorted((self.role, self.text)))
        inner = (f"{self.turns}: ARRAY<OBJECT<{listed}>>" if self.turns
                 else ", ".join(sorted(f for _, f in self.fields)))
        return hashlib.sha256(f"OBJECT<{inner}>".encode()).hexdigest()

    def read(self, record: Column) -> Column:
        if not self.turns:
            return F.array(*[_turn(F.lit(role), F.variant_get(record, f"$.{field}", "string"))
                             for role, field in self.fields])
        items = F.variant_get(record, f"$.{self.turns}", f"array<struct<{self.role}: string, {self.text}: string>>")
        return F.transform(items, lambda t: _turn(self._role(t[self.role]), t[self.text]))

    def _role(self, role: Column) -> Column:
        out = role
        for theirs, ours in self.roles:
            out = F.when(role == theirs, ours).otherwise(out)
        return out


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("from_value", turns="conversations", role="from", text="value",
           roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("prompt", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("instruction", fields=(("system", "system"), ("user", "instruction"), ("assistant", "output"))),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def fingerprint(record: Column) -> Column:
    """Hash of the nested field names of a parsed record, whatever their values."""
    return F.sha2(F.regexp_replace(F.schema_of_variant(record), SCALARS, ""), 256)


def escape(text: Column) -> Column:
    """Make control strings in ``text`` harmless: ``<|`` gets a backslash inside,
    and one that has backslashes there already gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout``, ``formatted`` and ``loss`` to ``records`` (record: JSON text).

    ``loss`` lists the trained parts: the turn's number from 0, where its text
    starts, counted from behind the turn's start mark, and its length in
    characters.  Null roles and texts count as empty, and line breaks in a role
    as spaces.  A record that is no JSON or has an unknown layout comes back with
    nulls in the new columns, so that a mapping can be declared for it.
    """
    plain = records.withColumn("__record", F.try_parse_json("record"))
    plain = plain.withColumn("__print", fingerprint(F.col("__record")))
    turns, name = F.lit(None), F.lit(None)
    for layout in layouts:
        known = F.col("__print") == layout.fingerprint()
        turns = F.when(known, layout.read(F.col("__record"))).otherwise(turns)
        name = F.when(known, layout.name).otherwise(name)
    safe = F.transform(turns, lambda t: F.struct(
        escape(F.regexp_replace(t["role"], r"\n", " ")).alias("role"), escape(t["text"]).alias("text")))
    plain = plain.withColumn("layout", name).withColumn("__turns", safe)
    written = F.transform("__turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n")))
    spans = F.transform("__turns", lambda t, i: F.when(t["role"] == TRAINED_ROLE, F.struct(
        i.alias("turn"), (F.char_length(t["role"]) + 1).alias("start"), F.char_length(t["text"]).alias("length"))))
    return (plain.withColumn("formatted", F.array_join(written, "")).withColumn("loss", F.array_compact(spans))
            .drop("__record", "__print", "__turns"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, with their original texts."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(part):
        role = F.substring_index(part, "\n", 1)
        size = F.char_length(part) - F.char_length(role) - len("\n" + END + "\n")
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substr(part, F.char_length(role) + 2, size)).alias("text"))

    return F.transform(parts, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, with its control strings restored."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    pieces = F.transform(loss, lambda s: unescape(F.substr(F.get(parts, s["turn"]), s["start"] + 1, s["length"])))
    return F.array_join(pieces, "")


def chat_summary(records: DataFrame) -> DataFrame:
    """Format ``records`` (conv_id, record) and describe what the output holds."""
    done = format_chats(records)
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (done.withColumn("__turns", turns).withColumn("__loss", read_loss(F.col("formatted"), F.col("loss")))
            .select("conv_id", F.size("__turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("__turns", ""), 256).alias("turns_sha256"),
                    F.char_length("__loss").cast("long").alias("loss_chars"),
                    F.sha2("__loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"), "layout"))
