"""Merging donors, against a plain simulation, and the chart of accounts."""

import json
import re

import pandas as pd
import pytest

from fundledger import jobs
from fundledger.plans import chart, merging
from fundledger.sources.tables import open_tables
from ledger_checks import assert_same_rows, data_dir


def plain_map(folder):
    """Old to kept ids, by relabelling groups until nothing changes."""
    donors = pd.read_parquet(f"{data_dir(folder)}/donor_registry.parquet")
    tax = pd.read_parquet(f"{data_dir(folder)}/donor_tax_records.parquet")
    kept = {d: d for d in donors.donor_id}
    keys = {}
    for d, email in zip(donors.donor_id, donors.email):
        if isinstance(email, str) and email.strip(" "):
            keys.setdefault(email.strip(" ").lower(), set()).add(d)
    for d, number in zip(tax.donor_id, tax.tax_id):
        digits = re.sub("[^0-9]", "", number or "")
        if digits and d in kept:
            keys.setdefault(digits, set()).add(d)
    changed = True
    while changed:
        changed = False
        for members in keys.values():
            least = min(kept[d] for d in members)
            changed |= any(kept[d] != least for d in members)
            kept.update(dict.fromkeys(members, least))
    return kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_donors_match_sql(spark, folder):
    assert_same_rows(jobs.merge_duplicate_donors(spark, data_dir(folder)), merging.MERGE_DUPLICATE_DONORS_SQL,
                     data_dir(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_tables_match_simulation(spark, folder):
    t = open_tables(spark, data_dir(folder))
    merged = merging.merge_duplicate_donors(t.donor_registry, t.donor_tax_records, t.donor_status_log,
                                            t.ledger_entries, t.ledger_audit)
    kept = plain_map(folder)
    assert {r.donor_id: r.kept_id for r in merged.donor_map.collect()} == kept
    assert any(a != b for a, b in kept.items())

    before = {r.movement_id: r.asDict() for r in t.ledger_entries.collect()}
    after = {r.movement_id: r.asDict() for r in merged.ledger_entries.collect()}
    assert after == {i: r | {"donor_id": kept.get(r["donor_id"], r["donor_id"])} for i, r in before.items()}
    log = merged.ledger_audit.collect()
    assert {r.movement_id for r in log} == {i for i in before if before[i] != after[i]}
    top = max(r.audit_id for r in t.ledger_audit.collect())
    assert len({r.audit_id for r in log}) == len(log) and all(r.audit_id > top for r in log)
    for r in log:
        assert json.loads(r.old_row)["donor_id"] == before[r.movement_id]["donor_id"]
        assert json.loads(r.new_row) == json.loads(r.old_row) | {"donor_id": after[r.movement_id]["donor_id"]}

    groups = {k for d, k in kept.items() if d != k}
    old = {r.status_id: r for r in t.donor_status_log.collect()}
    new = {r.status_id: r for r in merged.donor_status_log.collect()}
    assert new.keys() == old.keys()
    latest = {}
    for r in old.values():
        k = kept.get(r.donor_id)
        if k in groups and r.is_current:
            latest[k] = max(latest.get(k, (r.valid_from, r.status_id)), (r.valid_from, r.status_id))
    for i, r in old.items():
        k = kept.get(r.donor_id, r.donor_id)
        want = r.asDict() | {"donor_id": k}
        if k in latest and r.is_current and latest[k][1] != i:
            want |= {"is_current": False, "valid_to": r.valid_to or latest[k][0]}
        assert new[i].asDict() == want

    tax = merged.donor_tax_records.collect()
    assert len({r.donor_id for r in tax}) == len(tax)
    assert {r.donor_id for r in tax} == {kept.get(r.donor_id, r.donor_id) for r in t.donor_tax_records.collect()}


def test_several_current_statuses_become_one(spark):
    """Three records of one donor, made up for the test; the latest status wins."""
    status = spark.createDataFrame(
        [(1, "A", "2020-01-01", None, True), (2, "B", "2022-05-01", None, True), (3, "C", "2021-01-01", "2021-02-01", True),
         (4, "D", "2020-01-01", None, True), (5, "D", "2020-02-01", None, True)],
        "status_id long, donor_id string, f string, t string, is_current boolean").selectExpr(
        "status_id", "donor_id", "date(f) AS valid_from", "date(t) AS valid_to", "true AS active",
        "'Anual' AS frequency", "is_current")
    moved = spark.createDataFrame([("A", "A"), ("B", "A"), ("C", "A")], "donor_id string, kept_id string")
    got = {r.status_id: (r.donor_id, str(r.valid_to), r.is_current) for r in merging.merged_status(status, moved).collect()}
    assert got == {1: ("A", "2022-05-01", False), 2: ("A", "None", True), 3: ("A", "2021-02-01", False),
                   4: ("D", "None", True), 5: ("D", "None", True)}
