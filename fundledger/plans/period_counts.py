"""Distinct donors and suppliers of any period, from small stored summaries.

Each day with movements has one summary: a HyperLogLog sketch of its donors and one of its
suppliers. Sketches of several days merge into that of the whole period. So that a long
period needs few of them, days are also merged into blocks of 2, 4, 8 ... days; any
range of days is made up of at most two blocks of each size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundledger.functions.parsing import month_start

#: 2 ** 13 registers: a standard error of 1.15 %.
PRECISION = 13
#: The largest blocks have 2 ** 12 days.
TOP = 12
PARTIES = {"donors": "donor_id", "suppliers": "supplier_id"}


def daily_parties(ledger: DataFrame) -> DataFrame:
    """One summary per day with movements: ``day``, and sketches ``donors`` and ``suppliers``
    of its distinct non-NULL ids."""
    return (ledger.filter(F.col("movement_date").isNotNull())
            .groupBy(F.col("movement_date").alias("day"))
            .agg(*[F.hll_sketch_agg(column, PRECISION).alias(name)
                   for name, column in PARTIES.items()]))


def day_blocks(daily: DataFrame) -> DataFrame:
    """The daily summaries merged into blocks: block ``number`` of ``size`` s holds the
    2 ** s days from day ``number * 2 ** s`` since 1970-01-01 on."""
    sized = daily.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(TOP))))
    return (sized.groupBy("size", F.expr("shiftright(unix_date(day), size)").alias("number"))
            .agg(*[F.hll_union_agg(name).alias(name) for name in PARTIES]))


def _blocks_of(first: str, last: str) -> Column:
    """The blocks that make up the days from ``first`` to ``last``."""
    blocks = []
    for size in range(TOP + 1):
        start = f"shiftright(unix_date({first}) + {2 ** size - 1}, {size})"
        end = f"shiftright(unix_date({last}) + 1, {size})"
        if size == TOP:
            numbers = f"IF({start} < {end}, sequence({start}, {end} - 1), array())"
        else:  # a block whose neighbour also belongs to the period is part of a larger one
            numbers = (f"filter(array({start}, {end} - 1), (x, i) -> {start} < {end} "
                       "AND pmod(x, 2) = 1 - i)")
        blocks.append(f"transform({numbers}, x -> struct({size} AS size, x AS number))")
    return F.expr(f"concat({', '.join(blocks)})")


def parties_in_periods(blocks: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct ``donors`` and ``suppliers`` of each period (``first_day`` to
    ``last_day``, both included) that has movements. Other columns of ``periods`` are kept;
    equal periods give one row."""
    parts = periods.withColumn("_block", F.explode(_blocks_of("first_day", "last_day")))
    keys = [F.col("_block.size") == blocks["size"], F.col("_block.number") == blocks["number"]]
    return (parts.join(blocks, keys).groupBy(*periods.columns)
            .agg(*[F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name)
                   for name in PARTIES]))


def month_periods(daily: DataFrame) -> DataFrame:
    """Every pair of months with movements, the first not after the last."""
    months = daily.select(month_start("day").alias("month")).distinct()
    # One row holds all months: a ledger of a hundred years has 1200.
    every = months.agg(F.sort_array(F.collect_set("month")).alias("months"))
    return (every.select("months", F.explode("months").alias("first_month"))
            .select("first_month", F.explode("months").alias("last_month"))
            .filter("first_month <= last_month")
            .withColumn("first_day", F.col("first_month"))
            .withColumn("last_day", F.last_day("last_month")))


PARTY_COUNTS_ANY_PERIOD_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', movement_date)::DATE AS month
                FROM ledger_entries WHERE movement_date IS NOT NULL)
SELECT a.month AS first_month, b.month AS last_month,
       count(DISTINCT donor_id)::DOUBLE AS donors, count(DISTINCT supplier_id)::DOUBLE AS suppliers
FROM months a JOIN months b ON a.month <= b.month
JOIN ledger_entries ON movement_date BETWEEN a.month AND last_day(b.month)
GROUP BY ALL"""
