"""Distinct parties of any period, estimated from stored summaries."""

import datetime as dt
import random

import pytest

from fundledger import jobs
from fundledger.plans import period_counts
from ledger_checks import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_span_of_months_is_within_five_percent(spark, folder):
    want = {r[:2]: r[2:] for r in duck(data_dir(folder)).execute(
        period_counts.PARTY_COUNTS_ANY_PERIOD_SQL).fetchall()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in
           jobs.party_counts_any_period(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys()
    for period, exact in want.items():
        assert got[period] == pytest.approx(exact, rel=0.05), period


def test_any_range_of_days_is_answered(spark):
    """Ranges before and after 1970, of one day up to longer than the largest block."""
    draw = random.Random(5)
    origin = dt.date(1950, 1, 1)
    moves = [(origin + dt.timedelta(draw.randrange(30_000)), f"D{draw.randrange(400)}", None)
             for _ in range(3000)]
    ledger = spark.createDataFrame(moves + [(None, "D1", None)],
                                   "movement_date date, donor_id string, supplier_id string")
    periods = [(day, day) for day, _, _ in moves[:20]]
    for length in (2, 30, 365, 4000, 9000, 29_000):
        for _ in range(10):
            first = origin + dt.timedelta(draw.randrange(30_000 - length))
            periods.append((first, first + dt.timedelta(length - 1)))
    asked = spark.createDataFrame(sorted(set(periods)), "first_day date, last_day date")
    blocks = period_counts.day_blocks(period_counts.daily_parties(ledger))
    got = {(r.first_day, r.last_day): (r.donors, r.suppliers)
           for r in period_counts.parties_in_periods(blocks, asked).collect()}
    for first, last in set(periods):
        exact = len({donor for day, donor, _ in moves if first <= day <= last})
        assert got.get((first, last), (0, 0)) == (pytest.approx(exact, rel=0.05), 0)
