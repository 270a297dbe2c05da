"""Status history and ledger analyses against SQL and brute force."""

import bisect

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledger_checks import data_dir
from fundledger import jobs
from fundledger.plans import history


def components_brute_force(folder):
    donors = pd.read_parquet(f"{data_dir(folder)}/donor_registry.parquet")
    tax = pd.read_parquet(f"{data_dir(folder)}/donor_tax_records.parquet")
    ids = sorted(set(donors.donor_id.dropna()))
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(groups):
        for members in groups.values():
            members = [m for m in members if m in parent]
            for m in members[1:]:
                a, b = find(members[0]), find(m)
                if a != b:
                    parent[max(a, b)] = min(a, b)

    by_email = {}
    for i, e in zip(donors.donor_id, donors.email):
        if i is not None and e is not None and e.strip().lower():
            by_email.setdefault(e.strip().lower(), []).append(i)
    by_tax = {}
    for i, t in zip(tax.donor_id, tax.tax_id):
        digits = "".join(ch for ch in (t or "") if ch.isdigit())
        if i is not None and digits:
            by_tax.setdefault(digits, []).append(i)
    link(by_email)
    link(by_tax)
    roots = {i: find(i) for i in ids}
    sizes = pd.Series(list(roots.values())).value_counts().to_dict()
    return {i: (r, sizes[r]) for i, r in roots.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entity_resolution_matches_union_find(spark, folder):
    want = components_brute_force(folder)
    got = {r["donor_id"]: (r["cluster_id"], r["cluster_size"])
           for r in jobs.donor_entity_resolution(spark, data_dir(folder)).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_distinct_donor_estimates_within_bounds(spark):
    d = data_dir("sf0.01")
    exact = {r["month"]: r["n"] for r in spark.read.parquet(f"{d}/ledger_entries.parquet")
             .filter("movement_type = 'INGRESO' AND donor_id IS NOT NULL")
             .selectExpr("trunc(movement_date, 'MM') AS month", "donor_id")
             .groupBy("month").agg(F.count_distinct("donor_id").alias("n")).collect()}
    got = {r["month"]: r["n_donors"]
           for r in jobs.approx_distinct_donors_monthly(spark, d).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantile_ranks_within_bounds(spark):
    d = data_dir("sf0.01")
    ledger = pd.read_parquet(f"{d}/ledger_entries.parquet")
    for r in jobs.approx_amount_quantiles(spark, d).collect():
        amounts = sorted(float(a) for a in ledger[ledger.movement_type == r["movement_type"]].amount)
        n = len(amounts)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = bisect.bisect_left(amounts, v) + 1, bisect.bisect_right(amounts, v)
            assert hi >= lo, "value is not an amount of that type"
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1


def test_heavy_donors_exact_shares(spark):
    d = data_dir("sf0.01")
    feed = pd.read_parquet(f"{d}/donation_feed.parquet")
    share = feed.donor_no.value_counts(dropna=True) / len(feed)
    got = {r["donor_no"]: r["share"] for r in jobs.approx_heavy_donors(spark, d).collect()}
    assert set(got) == set(share[share >= 0.01].index)
    assert all(abs(got[k] - share[k]) <= 0.1 * share[k] for k in got)
