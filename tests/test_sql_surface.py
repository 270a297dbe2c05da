"""Views and SQL functions agree with the DataFrame jobs."""

from ledger_checks import data_dir
from fundledger import jobs
from fundledger.plans import sql_surface
from fundledger.schemas import STORED_TABLES
from fundledger.sources.tables import open_tables


def test_views_and_functions(spark):
    d = data_dir("sf0.001")
    t = open_tables(spark, d)
    names = sql_surface.register_views(spark, {n: getattr(t, n) for n in STORED_TABLES})
    assert "v_donor_summary" in names
    sql_surface.register_functions(spark)
    got = spark.sql("SELECT * FROM financial_summary()").collect()
    assert got == jobs.financial_summary(spark, d).collect()
    n_balance = spark.sql("SELECT count(*) FROM v_general_balance").first()[0]
    assert n_balance == jobs.general_balance(spark, d).count()
    day = jobs.changes_on_day(spark, d).first()["changed_at"].date()
    via_sql = spark.sql(f"SELECT * FROM changes_on_day(DATE'{day}')").collect()
    assert sorted(r["audit_id"] for r in via_sql) == \
        sorted(r["audit_id"] for r in jobs.changes_on_day(spark, d).collect())
    classes = {r["donor_id"]: r["classification"]
               for r in jobs.classify_donors(spark, d).limit(5).collect()}
    for donor, label in classes.items():
        assert spark.sql(f"SELECT classify_donor('{donor}')").first()[0] == label
    mid = t.ledger_audit.first()["movement_id"]
    assert spark.sql(f"SELECT count(*) FROM movement_history({mid})").first()[0] >= 1
