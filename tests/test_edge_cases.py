"""Reports and checks on small hand-built tables with boundary rows."""

import datetime as dt
from decimal import Decimal

from fundledger.plans import changes, history, integrity, reports
from fundledger.schemas import (DONOR_REGISTRY, DONOR_STATUS_LOG, LEDGER_ENTRIES,
                                SUPPLIER_REGISTRY)

D = dt.date
AS_OF = D(2025, 7, 1)


def ledger(spark, rows):
    full = [(i, t, d, s, a, day, Decimal(str(amt)), "x") for i, t, d, s, a, day, amt in rows]
    return spark.createDataFrame(full, LEDGER_ENTRIES)


def test_empty_ledger_still_has_a_total_row(spark):
    out = reports.general_balance(ledger(spark, [])).collect()
    assert len(out) == 1
    assert out[0]["movement_type"] == "TOTAL" and out[0]["n"] == 0
    assert out[0]["total"] is None and out[0]["average"] is None


def test_recency_boundaries(spark):
    donors = spark.createDataFrame([(f"D{i}", f"n{i}", "Persona", None, None, "AR")
                                    for i in range(6)], DONOR_REGISTRY)
    gifts = [(1, "INGRESO", "D0", None, "411100", AS_OF - dt.timedelta(days=180), 10),
             (2, "INGRESO", "D1", None, "411100", AS_OF - dt.timedelta(days=181), 10),
             (3, "INGRESO", "D2", None, "411100", AS_OF - dt.timedelta(days=365), 10),
             (4, "INGRESO", "D3", None, "411100", AS_OF - dt.timedelta(days=366), 10),
             (5, "INGRESO", "D4", None, "411100", AS_OF - dt.timedelta(days=1), 10)]
    # D4 has no current status row but gave yesterday; D5 gave nothing.
    status = spark.createDataFrame([(1, "D4", D(2020, 1, 1), D(2021, 1, 1), True, None, False)],
                                   DONOR_STATUS_LOG)
    got = {r["donor_id"]: r["classification"]
           for r in reports.donor_summary(donors, status, ledger(spark, gifts), AS_OF).collect()}
    assert got == {"D0": "Activo", "D1": "Seguimiento", "D2": "Seguimiento",
                   "D3": "Dormido", "D4": "Activo", "D5": "Prospecto"}
    labels = {r["donor_id"]: r["status_text"]
              for r in reports.donor_current_status(donors, status).collect()}
    assert labels["D4"] == "Inactivo"
    classes = {r["donor_id"]: r["classification"] for r in
               reports.classify_donors(donors, status, ledger(spark, gifts), AS_OF).collect()}
    assert classes["D5"] == "Prospecto" and classes["D0"] == "Activo Comprometido"


def test_top_k_tie_keeps_lower_id(spark):
    donors = spark.createDataFrame([(f"D{i:02d}", "n", "Persona", None, None, "AR")
                                    for i in range(25)], DONOR_REGISTRY)
    gifts = [(i, "INGRESO", f"D{i:02d}", None, "411100", D(2024, 1, 1), 100 - i)
             for i in range(19)]
    gifts += [(100 + i, "INGRESO", f"D{i:02d}", None, "411100", D(2024, 1, 1), 50)
              for i in (22, 20, 21)]
    top = [r["donor_id"] for r in reports.top_donors(donors, ledger(spark, gifts)).collect()]
    assert len(top) == 20 and top[-1] == "D20"


def test_period_bounds_are_inclusive_and_empty_is_zero(spark):
    rows = [(1, "INGRESO", "D1", None, "411100", D(2025, 1, 1), 5),
            (2, "EGRESO", None, "P1", "511100", D(2025, 6, 30), 2),
            (3, "INGRESO", "D1", None, "411100", D(2025, 7, 1), 100)]
    r = reports.financial_summary(ledger(spark, rows)).first()
    assert (r["income"], r["expense"], r["balance"]) == (Decimal("5.00"), Decimal("2.00"),
                                                          Decimal("3.00"))
    e = reports.financial_summary(ledger(spark, rows), D(2030, 1, 1), D(2030, 2, 1)).first()
    assert (e["label"], e["income"], e["expense"]) == ("RESUMEN", Decimal("0.00"),
                                                       Decimal("0.00"))


def test_unused_account_has_null_total(spark):
    from fundledger.schemas import ACCOUNT_CHART
    chart = spark.createDataFrame([("410100", "A", "Ingresos", None),
                                   ("510100", "B", "Gastos", None)], ACCOUNT_CHART)
    rows = [(1, "INGRESO", "D1", None, "410100", D(2025, 1, 1), 5)]
    out = {r["account_no"]: r for r in reports.account_summary(chart, ledger(spark, rows)).collect()}
    assert out["510100"]["n"] == 0 and out["510100"]["total"] is None
    assert out["510100"]["average"] is None


def test_counterparty_and_direction_rules(spark):
    rows = [(1, "INGRESO", "D1", "P1", "411100", D(2025, 1, 1), 5),   # both parties
            (2, "INGRESO", None, None, "411100", D(2025, 1, 1), 5),   # neither
            (3, "EGRESO", None, "P1", "411100", D(2025, 1, 1), 5),    # expense on class 4
            (4, "INGRESO", "D1", None, "511100", D(2025, 1, 1), 5),   # income on class 5
            (5, "INGRESO", "D1", None, "711100", D(2025, 1, 1), 5),   # unknown class
            (6, "EGRESO", None, "P1", "611100", D(2025, 1, 1), 5)]    # class 6 takes both
    led = ledger(spark, rows)
    assert {r["movement_id"] for r in integrity.check_counterparty(led).collect()} == {1, 2}
    assert {r["movement_id"] for r in integrity.check_account_direction(led).collect()} == \
        {3, 4, 5}


def test_status_date_rules(spark):
    status = spark.createDataFrame([
        (1, "D1", D(2024, 1, 1), D(2024, 1, 1), True, None, False),   # end equals start
        (2, "D1", D(2024, 1, 2), D(2024, 1, 1), True, None, False),   # end before start
        (3, "D2", D(2024, 1, 1), D(2024, 6, 1), True, None, True),    # current with an end
        (4, "D3", D(2024, 1, 1), None, True, None, False),            # open, not current
    ], DONOR_STATUS_LOG)
    assert [r["status_id"] for r in integrity.check_status_dates(status).collect()] == [2]
    assert [r["status_id"] for r in integrity.check_current_is_open(status).collect()] == [3]


def test_deactivate_then_reactivate_chain(spark):
    donors = spark.createDataFrame([("D1", "n", None, None, None, None)], DONOR_REGISTRY)
    status = spark.createDataFrame([(7, "D1", D(2024, 1, 1), None, True, "Anual", True)],
                                   DONOR_STATUS_LOG)
    reqs = spark.createDataFrame([
        (1, "deactivate", "D1", D(2024, 8, 20), None, "u", dt.datetime(2024, 8, 20)),
        (2, "reactivate", "D1", D(2024, 9, 1), "Mensual", "u", dt.datetime(2024, 9, 1)),
        (3, "deactivate", "D1", D(2024, 8, 1), None, "u", dt.datetime(2024, 9, 2)),
        (4, "deactivate", None, D(2024, 9, 5), None, "u", dt.datetime(2024, 9, 3)),
        (5, "deactivate", "D9", D(2024, 9, 5), None, "u", dt.datetime(2024, 9, 3)),
        (6, "deactivate", "D1", None, None, "u", dt.datetime(2024, 9, 3)),
    ], "request_id long, request_kind string, party_id string, effective_date date, "
       "frequency string, requested_by string, requested_at timestamp_ntz")
    nxt, rejected = changes.apply_status_requests(reqs, status, donors)
    rows = sorted((r["valid_from"], r["valid_to"], r["active"], r["frequency"], r["is_current"])
                  for r in nxt.collect())
    assert rows == [(D(2024, 1, 1), D(2024, 8, 20), True, "Anual", False),
                    (D(2024, 8, 20), D(2024, 9, 1), False, None, False),
                    (D(2024, 9, 1), None, True, "Mensual", True)]
    assert {r["request_id"]: r["reason"] for r in rejected.collect()} == {
        3: "date_before_current", 4: "null_party", 5: "unknown_donor", 6: "null_date"}


def test_overlapping_status_pairs(spark):
    status = spark.createDataFrame([
        (1, "D1", D(2020, 1, 1), D(2021, 1, 1), True, None, False),
        (2, "D1", D(2020, 6, 1), None, True, None, True),             # overlaps 1 and 3
        (3, "D1", D(2021, 1, 1), D(2021, 1, 1), True, None, False),   # empty, overlaps nothing
        (4, "D1", D(2021, 1, 1), D(2022, 1, 1), True, None, False),   # touches 1 only at its end
        (5, "D2", D(2020, 1, 1), None, True, None, True),
    ], DONOR_STATUS_LOG)
    got = {(r["status_id_a"], r["status_id_b"], r["overlap_from"])
           for r in history.status_overlap_check(status).collect()}
    assert got == {(1, 2, D(2020, 6, 1)), (2, 4, D(2021, 1, 1))}


def test_movements_with_unknown_party_keep_null_names(spark):
    from fundledger.schemas import ACCOUNT_CHART
    chart = spark.createDataFrame([("410100", "A", "Ingresos", None),
                                   ("510100", "B", "Gastos", None)], ACCOUNT_CHART)
    donors = spark.createDataFrame([("D1", "Ana", None, None, None, "AR")], DONOR_REGISTRY)
    suppliers = spark.createDataFrame([("P1", "Prov", None, None, None, None, None, "UY")],
                                      SUPPLIER_REGISTRY)
    rows = [(1, "INGRESO", "D1", None, "410100", D(2025, 1, 1), 5),
            (2, "INGRESO", "D9", None, "410100", D(2025, 1, 2), 5),
            (3, "EGRESO", None, "P1", "510100", D(2025, 1, 3), 5),
            (4, "EGRESO", None, "P1", "999999", D(2025, 1, 4), 5)]
    out = reports.movements_enriched(ledger(spark, rows), donors, suppliers, chart).collect()
    assert [(r["movement_id"], r["party_name"], r["party_country"]) for r in out] == \
        [(3, "Prov", "UY"), (2, None, None), (1, "Ana", "AR")]
