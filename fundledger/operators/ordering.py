"""Order-dependent operators that stay distributed.

"First row per key", dense positions in a total order and running sums are
usually written as a window over one partition, or over one partition per
key. Both put a hot key (or the whole table) into one task. These versions
use partial aggregation or range partitioning instead:

* :func:`first_per_key` keeps the smallest ``order`` row per key with a
  ``min`` over a struct, which Spark combines map-side before the shuffle.
* :func:`positions` and :func:`running_sum` range-partition on the order
  (a hot group spans several ranges), write the ranges once so they stay fixed,
  and turn per-range counts or sums into offsets. The only windows run over
  one row per (group, range), whose number is bounded by groups plus ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundledger.operators.materialize import materialize
from fundledger.session import shuffle_partitions

_PART = "_range_part"
_ROW = "_range_row"


def _cols(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str] | None = None) -> DataFrame:
    """The first row of each key by ``order`` (ascending), keeping ``values``.

    Rows equal in ``order`` are interchangeable for this purpose (repeated
    feed lines). NULL keys form their own group, as in ``GROUP BY``.
    """
    values = [c for c in (values or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in values])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*keys, *[F.col("_first")[c].alias(c) for c in values])


def _ranged(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Range-partition and sort on ``keys`` and tag each row with its range
    and its place in the range, then write the result to the shared work
    folder and read it back: the tags become plain columns, fixed for every
    later use, and the input is computed once (a lost executor re-reads the
    written files instead of recomputing the ranges)."""
    n = max(1, shuffle_partitions(df.sparkSession))
    return materialize(df.repartitionByRange(n, *keys)
                         .sortWithinPartitions(*keys)
                         .withColumn(_PART, F.spark_partition_id())
                         .withColumn(_ROW, F.monotonically_increasing_id()), "ranges")


def _join_segments(ranged: DataFrame, seg: DataFrame, groups: list[str]) -> DataFrame:
    """Join per-(group, range) values back to the rows; NULL group values
    match each other, as they group together."""
    renamed = seg.select(*[F.col(g).alias(f"_seg_{i}") for i, g in enumerate(groups)],
                         *[F.col(c) for c in seg.columns if c not in groups])
    cond = [ranged[_PART] == renamed[_PART]] + [
        ranged[g].eqNullSafe(renamed[f"_seg_{i}"]) for i, g in enumerate(groups)]
    return (ranged.join(renamed, cond)
            .drop(renamed[_PART])
            .drop(*[f"_seg_{i}" for i in range(len(groups))]))


def positions(df: DataFrame, order: Sequence, name: str = "position",
              groups: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (within
    ``groups`` when given). Ties in ``order`` get distinct, adjacent
    positions in an unspecified order."""
    groups = list(groups)
    ranged = _ranged(df, _cols(groups) + _cols(order))
    seg = (ranged.groupBy(*groups, _PART)
           .agg(F.count(F.lit(1)).alias("_n"), F.min(_ROW).alias("_start")))
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    seg = seg.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = _join_segments(ranged, seg.select(*groups, _PART, "_offset", "_start"), groups)
    return (out.withColumn(name, (F.col("_offset") + F.col(_ROW) - F.col("_start") + 1)
                           .cast("long"))
               .drop(_PART, _ROW, "_offset", "_start"))


def running_total(df: DataFrame, order: Sequence, value: str, name: str,
                  groups: Sequence[str] = (), how: str = "sum",
                  include_current: bool = True) -> DataFrame:
    """Add ``name`` = sum or max (``how``) of ``value`` over the rows before
    this one in ``order`` within ``groups`` (and this one when
    ``include_current``). NULL values are skipped; with no values the
    result is NULL.

    A group's rows are range-partitioned, so a large group spans several
    ranges: each range contributes its own total, earlier ranges of the
    group are combined over one row per (group, range), and a window inside
    each (group, range) finishes the job.
    """
    groups = list(groups)
    agg = {"sum": F.sum, "max": F.max}[how]
    ranged = _ranged(df, _cols(groups) + _cols(order))
    seg = ranged.groupBy(*groups, _PART).agg(agg(value).alias("_seg"))
    earlier_parts = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    seg = seg.withColumn("_before", agg("_seg").over(earlier_parts)).drop("_seg")
    upto = Window.currentRow if include_current else -1
    within = Window.partitionBy(*groups, _PART).orderBy(_ROW).rowsBetween(
        Window.unboundedPreceding, upto)
    out = _join_segments(ranged.withColumn("_run", agg(value).over(within)), seg, groups)
    if how == "sum":
        combined = F.when(F.col("_run").isNull() & F.col("_before").isNull(), F.lit(None)) \
            .otherwise(F.coalesce("_run", F.lit(0)) + F.coalesce("_before", F.lit(0)))
    else:
        combined = F.greatest("_run", "_before")
    return out.withColumn(name, combined).drop(_PART, _ROW, "_run", "_before")


def running_sum(df: DataFrame, order: Sequence, value: str, name: str,
                position_name: str | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows up to and including this
    one in ``order`` (a total order), and optionally its 1-based position."""
    ranged = _ranged(df, _cols(order))
    seg = ranged.groupBy(_PART).agg(F.sum(value).alias("_seg_sum"),
                                    F.count(F.lit(1)).alias("_seg_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    seg = (seg.withColumn("_sum_before", F.sum("_seg_sum").over(before))
              .withColumn("_n_before", F.coalesce(F.sum("_seg_n").over(before), F.lit(0))))
    within = Window.partitionBy(_PART).orderBy(_ROW).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = (ranged.withColumn("_run", F.sum(value).over(within))
                 .withColumn("_k", F.row_number().over(Window.partitionBy(_PART).orderBy(_ROW)))
                 .join(F.broadcast(seg.select(_PART, "_sum_before", "_n_before")), _PART))
    total = F.col("_run") + F.coalesce(F.col("_sum_before"), F.lit(0))
    out = out.withColumn(name, total)
    if position_name:
        out = out.withColumn(position_name, (F.col("_n_before") + F.col("_k")).cast("long"))
    return out.drop(_PART, _ROW, "_run", "_k", "_sum_before", "_n_before")
