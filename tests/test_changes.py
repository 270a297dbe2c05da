"""Queued changes against a one-request-at-a-time simulation."""

import json

import pandas as pd
import pytest

from ledger_checks import data_dir, rows_of
from fundledger import jobs
from fundledger.plans import changes
from fundledger.sources.tables import open_tables


def table(folder, name):
    df = pd.read_parquet(f"{data_dir(folder)}/{name}.parquet")
    return [{k: (None if (v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT)
                 else v) for k, v in r.items()} for r in df.to_dict("records")]


def simulate_status(folder, kinds):
    rows = table(folder, "donor_status_log")
    top = max(r["status_id"] for r in rows)
    known = {r["donor_id"] for r in table(folder, "donor_registry")}
    reqs = sorted((r for r in table(folder, "admin_requests") if r["request_kind"] in kinds),
                  key=lambda r: r["request_id"])
    rejected = {}
    for q in reqs:
        party, day = q["party_id"], q["effective_date"]
        if party is None:
            rejected[q["request_id"]] = "null_party"
            continue
        if day is None:
            rejected[q["request_id"]] = "null_date"
            continue
        if party not in known:
            rejected[q["request_id"]] = "unknown_donor"
            continue
        cur = [r for r in rows if r["donor_id"] == party and r["is_current"]]
        if cur and day < max(r["valid_from"] for r in cur):
            rejected[q["request_id"]] = "date_before_current"
            continue
        for r in cur:
            r["valid_to"], r["is_current"] = day, False
        react = q["request_kind"] == "reactivate"
        rows.append({"status_id": None, "donor_id": party, "valid_from": day, "valid_to": None,
                     "active": react, "frequency": q["frequency"] if react else None,
                     "is_current": True})
    return rows, top, rejected


COLS = ["status_id", "donor_id", "valid_from", "valid_to", "active", "frequency", "is_current"]


@pytest.mark.parametrize("kinds", [("deactivate", "reactivate"), ("deactivate",),
                                   ("reactivate",)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_requests_match_simulation(spark, folder, kinds):
    want, top, want_rejected = simulate_status(folder, kinds)
    t = open_tables(spark, data_dir(folder))
    got, rejected = changes.apply_status_requests(t.admin_requests, t.donor_status_log,
                                                  t.donor_registry, kinds)
    got = got.collect()
    new_ids = [r["status_id"] for r in got if r["status_id"] > top]
    assert len(new_ids) == len(set(new_ids))
    got_rows = [tuple(None if (c == "status_id" and r[c] > top) else r[c] for c in COLS)
                for r in got]
    assert rows_of(got_rows) == rows_of(tuple(r[c] for c in COLS) for r in want)
    assert {r["request_id"]: r["reason"] for r in rejected.collect()} == want_rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delete_parties_match_simulation(spark, folder):
    donors = {r["donor_id"] for r in table(folder, "donor_registry")}
    suppliers = {r["supplier_id"] for r in table(folder, "supplier_registry")}
    ledger = table(folder, "ledger_entries")
    used = {("delete_donor", r["donor_id"]) for r in ledger} | \
           {("delete_supplier", r["supplier_id"]) for r in ledger}
    want = {}
    for q in sorted(table(folder, "admin_requests"), key=lambda r: r["request_id"]):
        kind, party = q["request_kind"], q["party_id"]
        if kind not in ("delete_donor", "delete_supplier"):
            continue
        reg = donors if kind == "delete_donor" else suppliers
        if party is None or party not in reg:
            want[q["request_id"]] = "unknown"
        elif (kind, party) in used:
            want[q["request_id"]] = "blocked"
        else:
            want[q["request_id"]] = "deleted"
            reg.discard(party)
    got = jobs.delete_parties(spark, data_dir(folder)).collect()
    assert {r["request_id"]: r["outcome"] for r in got} == want


def simulate_edits(folder):
    cols = ["movement_type", "donor_id", "supplier_id", "account_no", "movement_date",
            "amount", "concept"]
    ledger = {r["movement_id"]: r for r in table(folder, "ledger_entries")}
    log = []
    for e in sorted(table(folder, "ledger_edits"), key=lambda r: r["edit_id"]):
        mid = e["movement_id"]
        if mid not in ledger:
            continue
        old = dict(ledger[mid])
        if e["edit_kind"] == "update":
            ledger[mid] = {"movement_id": mid, **{c: e[c] for c in cols}}
            log.append((e["edit_id"], "UPDATE", old, ledger[mid]))
        else:
            del ledger[mid]
            log.append((e["edit_id"], "DELETE", old, None))
    return ledger, log


def image_tuple(img):
    if img is None:
        return None
    if isinstance(img, str):
        img = json.loads(img)
        img["amount"] = None if img["amount"] is None else round(float(img["amount"]), 2)
        return tuple(sorted(img.items()))
    out = dict(img)
    out["movement_date"] = None if out["movement_date"] is None else str(out["movement_date"])
    out["amount"] = None if out["amount"] is None else round(float(out["amount"]), 2)
    return tuple(sorted(out.items()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_edits_match_simulation(spark, folder):
    want_ledger, want_log = simulate_edits(folder)
    got = jobs.apply_ledger_edits(spark, data_dir(folder)).collect()
    cols = ["movement_id", "movement_type", "donor_id", "supplier_id", "account_no",
            "movement_date", "amount", "concept"]
    assert rows_of(tuple(r[c] for c in cols) for r in got) == \
        rows_of(tuple(r[c] for c in cols) for r in want_ledger.values())
    log = jobs.audit_ledger_edits(spark, data_dir(folder)).collect()
    assert [(r["edit_id"], r["action"], image_tuple(r["old_row"]), image_tuple(r["new_row"]))
            for r in sorted(log, key=lambda r: r["edit_id"])] == \
        [(i, a, image_tuple(o), image_tuple(n)) for i, a, o, n in want_log]
    ids = [r["audit_id"] for r in sorted(log, key=lambda r: r["edit_id"])]
    assert ids == sorted(set(ids))
