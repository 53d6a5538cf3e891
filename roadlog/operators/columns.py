"""Column-level table operators: drop, rename, move, conform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Remove columns; unlike ``DataFrame.drop`` a missing name is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by mapping; names that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def move_column(df: DataFrame, col: str, pos: int) -> DataFrame:
    """Move ``col`` to 0-based position ``pos``."""
    rest = [c for c in df.columns if c != col]
    rest.insert(pos, col)
    return df.select(*rest)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Force a fixed column list and order: extra columns are dropped and
    absent ones added as null, with the declared types."""
    from pyspark.sql import functions as F
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def append(*dfs: DataFrame) -> DataFrame:
    """Append batches by column name, keeping duplicates; new fields widen the table."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
