"""Dashboard datasets against their plain-SQL statements."""

import pytest

from ledger_checks import assert_same_rows, data_dir
from fundledger import jobs
from fundledger.plans import dashboard, reports
from fundledger.session import new_work_dir
from fundledger.sources.tables import open_tables

CASES = [
    ("ledger_filter", dashboard.LEDGER_FILTER_SQL, False),
    ("kpi_summary", dashboard.KPI_SUMMARY_SQL, False),
    ("monthly_trend", dashboard.MONTHLY_TREND_SQL, True),
    ("party_ranking", dashboard.PARTY_RANKING_SQL, True),
    ("donor_concentration", dashboard.DONOR_CONCENTRATION_SQL, True),
    ("expense_by_category", dashboard.EXPENSE_BY_CATEGORY_SQL, True),
    ("ledger_drilldown", dashboard.LEDGER_DRILLDOWN_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dataset_matches_sql(spark, name, sql, ordered, folder):
    d = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), sql, d, ordered=ordered)


def test_kpis_agree_with_financial_summary(spark):
    t = open_tables(spark, data_dir("sf0.01"))
    k = dashboard.kpi_summary(dashboard.ledger_filter(t.ledger_entries, None, None)).first()
    f = reports.financial_summary(t.ledger_entries, "1900-01-01", "2999-12-31").first()
    assert (k["income"], k["expense"]) == (f["income"], f["expense"])


def test_refresh_counts_match_datasets(spark):
    d = data_dir("sf0.01")
    got = {r["dataset"]: r["n_rows"] for r in jobs.dashboard_refresh(spark, d).collect()}
    for name in ("kpi_summary", "monthly_trend", "party_ranking", "donor_concentration",
                 "expense_by_category", "ledger_drilldown"):
        assert got[name] == getattr(jobs, name)(spark, d).count()


def test_readers_see_the_latest_finished_refresh(spark):
    root = new_work_dir(spark, "test_refresh")
    rows = {"a": spark.range(3), "b": spark.range(2)}
    dashboard.publish_datasets(rows, root, "r1")
    assert dashboard.read_published(spark, root, "a").count() == 3
    spark.range(9).write.parquet(f"{root}/a/refresh=r2")  # a refresh that stopped halfway
    assert dashboard.read_published(spark, root, "a").count() == 3
    dashboard.publish_datasets({n: df.limit(0) for n, df in rows.items()}, root, "r3")
    assert dashboard.read_published(spark, root, "a").isEmpty()
    assert dashboard.read_published(spark, root, "b").isEmpty()
