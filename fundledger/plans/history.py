"""Reading the donor status history as valid-time data.

A status row holds on the half-open interval ``[valid_from, valid_to)``;
an open row (``valid_to`` NULL) holds from its start on. When several rows
hold on one day, the one with the latest start wins, then the larger id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.schemas import INCOME

DEFAULT_AS_OF = dt.date(2024, 1, 1)


def _holds(day: F.Column, s: str = "") -> F.Column:
    return ((F.col(f"{s}valid_from") <= day)
            & (F.col(f"{s}valid_to").isNull() | (day < F.col(f"{s}valid_to"))))


def donor_status_asof(donors: DataFrame, status: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each registered donor's status on ``as_of``; NULLs when none holds."""
    day = F.lit(as_of).cast("date")
    holding = (status.filter(_holds(day)).groupBy("donor_id")
               .agg(F.max_by(F.struct("status_id", "active", "frequency"),
                             F.struct("valid_from", "status_id")).alias("_s")))
    return (donors.select("donor_id").join(holding, "donor_id", "left")
            .select("donor_id", F.col("_s.status_id").alias("status_id"),
                    F.col("_s.active").alias("active"), F.col("_s.frequency").alias("frequency")))


def donation_status_at_time(ledger: DataFrame, status: DataFrame) -> DataFrame:
    """Each donation with the donor's status on its date.

    An equi-join on the donor plus a range condition on the date: a donor
    has few status rows, so each donation meets only those; adaptive
    execution splits a heavily giving donor's partition of donations.
    """
    gifts = (ledger.filter(F.col("movement_type") == INCOME)
             .select("movement_id", "donor_id", "movement_date"))
    s = status.select(F.col("donor_id").alias("s_donor_id"), "status_id", "valid_from",
                      "valid_to", "active")
    cond = ((gifts["donor_id"] == s["s_donor_id"])
            & (s["valid_from"] <= gifts["movement_date"])
            & (s["valid_to"].isNull() | (gifts["movement_date"] < s["valid_to"])))
    matched = (gifts.join(s, cond, "left")
               .groupBy("movement_id", "donor_id", "movement_date")
               .agg(F.max_by(F.struct("status_id", "active"),
                             F.struct("valid_from", "status_id")).alias("_s")))
    return matched.select("movement_id", "donor_id", "movement_date",
                          F.col("_s.status_id").alias("status_id"),
                          F.col("_s.active").alias("active"))


def status_overlap_check(status: DataFrame) -> DataFrame:
    """Pairs of one donor's rows whose intervals share at least one day.

    Empty intervals (end on or before start) overlap nothing. Of two
    overlapping rows, the later-starting one's start lies inside the other,
    so each row is matched only with the rows of its donor that cover the
    calendar year its start falls in (an interval join on (donor, year)),
    not with every row of the donor; each pair is found exactly once.
    """
    live = status.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    # Later years hold no row's start, so open and far-future ends stop here.
    horizon = live.select(F.max("valid_from")).scalar()
    last_day = F.least(F.date_sub("valid_to", 1), horizon)
    a = (live
         .select(F.col("donor_id"), F.col("status_id").alias("status_id_a"),
                 F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to"),
                 F.explode(F.sequence(F.year("valid_from"), F.year(last_day))).alias("year")))
    b = live.select(F.col("donor_id").alias("b_donor"), F.col("status_id").alias("status_id_b"),
                    F.col("valid_from").alias("b_from"), F.year("valid_from").alias("b_year"))
    earlier = ((a["a_from"] < b["b_from"])
               | ((a["a_from"] == b["b_from"]) & (a["status_id_a"] < b["status_id_b"])))
    cond = ((a["donor_id"] == b["b_donor"]) & (a["year"] == b["b_year"]) & earlier
            & (a["a_to"].isNull() | (a["a_to"] > b["b_from"])))
    return (a.join(b, cond).select(
        "donor_id",
        F.least("status_id_a", "status_id_b").alias("status_id_a"),
        F.greatest("status_id_a", "status_id_b").alias("status_id_b"),
        F.col("b_from").alias("overlap_from")))


DONOR_STATUS_ASOF_SQL = """
WITH h AS (
  SELECT *, row_number() OVER (PARTITION BY donor_id
                               ORDER BY valid_from DESC, status_id DESC) AS rn
  FROM donor_status_log
  WHERE valid_from <= DATE '2024-01-01'
    AND (valid_to IS NULL OR DATE '2024-01-01' < valid_to))
SELECT d.donor_id, h.status_id, h.active, h.frequency
FROM donor_registry d LEFT JOIN h ON h.donor_id = d.donor_id AND h.rn = 1
"""

DONATION_STATUS_AT_TIME_SQL = """
WITH m AS (SELECT movement_id, donor_id, movement_date FROM ledger_entries
           WHERE movement_type = 'INGRESO'),
j AS (
  SELECT m.*, s.status_id, s.active,
         row_number() OVER (PARTITION BY m.movement_id
                            ORDER BY s.valid_from DESC NULLS LAST, s.status_id DESC NULLS LAST)
           AS rn
  FROM m LEFT JOIN donor_status_log s
    ON s.donor_id = m.donor_id AND s.valid_from <= m.movement_date
   AND (s.valid_to IS NULL OR m.movement_date < s.valid_to))
SELECT movement_id, donor_id, movement_date, status_id, active FROM j WHERE rn = 1
"""

STATUS_OVERLAP_CHECK_SQL = """
WITH s AS (SELECT * FROM donor_status_log WHERE valid_to IS NULL OR valid_to > valid_from)
SELECT a.donor_id, a.status_id AS status_id_a, b.status_id AS status_id_b,
       greatest(a.valid_from, b.valid_from) AS overlap_from
FROM s a JOIN s b ON a.donor_id = b.donor_id AND a.status_id < b.status_id
 AND (b.valid_to IS NULL OR a.valid_from < b.valid_to)
 AND (a.valid_to IS NULL OR b.valid_from < a.valid_to)
"""
