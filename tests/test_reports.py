"""Reports against their plain-SQL statements."""

import pytest

from ledger_checks import assert_same_rows
from fundledger import jobs
from fundledger.plans import reports

CASES = [
    ("general_balance", reports.GENERAL_BALANCE_SQL, True),
    ("donor_current_status", reports.DONOR_CURRENT_STATUS_SQL, False),
    ("donor_summary", reports.DONOR_SUMMARY_SQL, False),
    ("classify_donors", reports.CLASSIFY_DONORS_SQL, False),
    ("movements_enriched", reports.MOVEMENTS_ENRICHED_SQL, True),
    ("top_donors", reports.TOP_DONORS_SQL, True),
    ("top_suppliers", reports.TOP_SUPPLIERS_SQL, True),
    ("account_summary", reports.ACCOUNT_SUMMARY_SQL, True),
    ("monthly_movements", reports.MONTHLY_MOVEMENTS_SQL, True),
    ("financial_summary", reports.FINANCIAL_SUMMARY_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_sql(spark, name, sql, ordered, folder):
    from ledger_checks import data_dir
    d = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), sql, d, ordered=ordered)
