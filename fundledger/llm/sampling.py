"""Bounded samples for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def about(df: DataFrame, most: int, key: str) -> DataFrame:
    """All rows of ``df`` if it has up to ``most``; else about ``most`` of
    them, those with the smallest hashes of ``key``. The same rows are chosen
    every time, in the tasks, without sorting or gathering the others."""
    share = most / max(1, df.count())
    if share >= 1:
        return df
    return df.filter(F.pmod(F.xxhash64(key), F.lit(_PARTS)) < int(share * _PARTS))
