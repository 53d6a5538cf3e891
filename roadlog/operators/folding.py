"""Folding a row's text columns into one text while the row moves between tasks.

A shuffled row spends eight bytes on each column and pads its texts to a multiple of
eight, and compression takes little of that back.  Tables here have dozens of short
text columns, so one JSON text for all of them takes about half the room.

Fold only rows that are wanted whole: columns inside the text can't be pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def folded_columns(df: DataFrame, keep) -> list[str]:
    """The text columns of ``df`` that :func:`fold` folds: all but ``keep``."""
    return [c for c, kind in df.dtypes if kind == "string" and c not in keep]


def fold(df: DataFrame, keep, name: str = "__texts") -> DataFrame:
    """``df`` with its text columns in one column ``name``; ``keep`` and other types stay."""
    texts = folded_columns(df, keep)
    return df.select(*[c for c in df.columns if c not in texts],
                     F.to_json(F.array(*[F.col(c) for c in texts])).alias(name))


def unfold(df: DataFrame, texts: list[str], name: str = "__texts") -> DataFrame:
    """``df`` with the columns ``texts`` that were folded into ``name``; all null where it is null."""
    rest = [c for c in df.columns if c != name]
    return (df.withColumn(name, F.from_json(name, "array<string>"))
            .select(*rest, *[F.col(name)[i].alias(c) for i, c in enumerate(texts)]))


def with_folded(df: DataFrame, keep, step) -> DataFrame:
    """``step(df)`` for a step that needs no text column but ``keep`` and only picks rows."""
    return unfold(step(fold(df, keep)), folded_columns(df, keep)).select(*df.columns)
