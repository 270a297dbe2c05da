"""Approximate aggregates with stated error bounds.

All three combine partial results map-side (HyperLogLog++ sketches,
Greenwald-Khanna quantile summaries, per-key counts), so a hot key never
gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.functions.parsing import month_start
from fundledger.schemas import INCOME


def approx_distinct_donors_monthly(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct donors giving per month (relative standard error
    ``rsd``; 0.01 keeps estimates well inside 5%)."""
    return (ledger.filter((F.col("movement_type") == INCOME) & F.col("donor_id").isNotNull())
            .groupBy(month_start("movement_date").alias("month"))
            .agg(F.approx_count_distinct("donor_id", rsd).cast("double").alias("n_donors")))


def approx_amount_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per movement type; the
    rank error is at most 1/accuracy of the rows."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (ledger.groupBy("movement_type").agg(q.alias("_q"))
            .select("movement_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_donors(donations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Donor numbers holding at least ``min_share`` of the feed's rows.

    Counting rows per donor number is a combinable aggregate, so the exact
    count costs no more than a sketch would here; shares are exact.
    """
    per_donor = (donations.groupBy("donor_no").agg(F.count(F.lit(1)).alias("_n")))
    total = per_donor.select(F.sum("_n")).scalar()
    return (per_donor.filter(F.col("donor_no").isNotNull())
            .select("donor_no", (F.col("_n") / total).alias("share"))
            .filter(F.col("share") >= min_share))
