"""Chart seeding and column defaults."""

from fundledger.schemas import apply_defaults
from fundledger.sources.tables import seed_accounts


def test_seed_accounts_reports_faults(spark):
    chart, findings = seed_accounts(spark, [
        ("410100", "Aportes", "Ingresos", None),
        ("410100", "Aportes bis", "Ingresos", None),
        ("510100", "Gastos varios", "Gastos ", None),
        ("610100", None, "Resultados financieros netos", "texto"),
    ])
    assert chart.count() == 4
    got = {tuple(r) for r in findings.collect()}
    assert got == {("account_chart", "check_primary_keys", "410100"),
                   ("account_chart", "check_domains", "510100"),
                   ("account_chart", "check_not_null", "610100")}


def test_omitted_columns_get_defaults(spark):
    status = spark.createDataFrame([(1, "D1", None)], "status_id long, donor_id string, "
                                                      "is_current boolean")
    row = apply_defaults(status, "donor_status_log").first()
    assert row["is_current"] is None and row["valid_to"] is None
    omitted = apply_defaults(status.drop("is_current"), "donor_status_log").first()
    assert omitted["is_current"] is False
    audit = apply_defaults(spark.createDataFrame([(1, "INSERT")], "audit_id long, action string"),
                           "ledger_audit").first()
    assert audit["changed_at"] is not None


def test_relational_helpers(spark):
    import pytest
    from fundledger.operators import relational as R
    df = spark.createDataFrame([("1", None, "a"), ("2", "x", "b"), ("2", "x", "c")],
                               "k string, v string, w string")
    with pytest.raises(ValueError):
        R.project_rename(df, {"nope": "x"})
    assert R.project_rename(df, {"k": "key"}).columns == ["key"]
    assert R.drop_missing(df, ["v"]).count() == 2
    stored = spark.createDataFrame([(2,)], "k long")
    assert [r["k"] for r in R.anti_join_key(df, stored, "k").collect()] == ["1"]
    both = spark.createDataFrame([("1", None)], "k string, v string")
    assert R.anti_join_composite(df, both, ["k", "v"]).count() == 2
    # A header read as Latin-1 from UTF-8 with a byte-order mark (made up for the test).
    raw = spark.createDataFrame([(1,)], ["ï»¿ NÃºmero "])
    assert R.normalize_headers(raw, lower=True).columns == ["número"]
