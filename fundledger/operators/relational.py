"""Relational building blocks of the loads.

Each is one DataFrame expression; they exist so the loads read as the
steps they perform (cut an entity out of a feed, skip what is stored, keep
the first row of each key).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.operators.ordering import first_per_key


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select ``mapping``'s source columns under their new names; a missing
    source column is an error, not a NULL column."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    return df.select(*[F.col(a).alias(b) for a, b in mapping.items()])


def normalize_headers(df: DataFrame, lower: bool = False) -> DataFrame:
    """Column names repaired (UTF-8 read as Latin-1), byte-order mark and
    surrounding spaces removed, optionally lower-cased."""
    from fundledger.sources.delimited import repair_name
    names = [repair_name(c) for c in df.columns]
    return df.toDF(*[n.lower() if lower else n for n in names])


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(subset=list(cols))


def anti_join_key(new: DataFrame, stored: DataFrame, key: str,
                  stored_key: str | None = None) -> DataFrame:
    """Rows of ``new`` whose ``key`` (compared as text) is not stored."""
    keys = stored.select(F.col(stored_key or key).cast("string").alias("_stored_key")).distinct()
    return new.join(keys, F.col(key).cast("string") == keys["_stored_key"], "left_anti")


def anti_join_composite(new: DataFrame, stored: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose values in ``cols`` match no stored row, NULL
    matching NULL; one stored match removes every copy."""
    keys = stored.select(*[F.col(c).alias(f"_s_{c}") for c in cols]).distinct()
    cond = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(keys[f"_s_{c}"]) for c in cols])
    return new.join(keys, cond, "left_anti")


def union_ledger(income: DataFrame, expense: DataFrame) -> DataFrame:
    """Income rows then expense rows, by column name, copies kept."""
    return income.unionByName(expense)


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key in ``order`` (see ``first_per_key``)."""
    return first_per_key(df, keys, order)
