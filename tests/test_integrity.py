"""Integrity rules against their plain-SQL statements, on clean and odd data."""

import pytest

from ledger_checks import assert_same_rows, data_dir
from fundledger import jobs
from fundledger.plans import integrity

CASES = [
    ("check_primary_keys", integrity.CHECK_PRIMARY_KEYS_SQL),
    ("check_not_null", integrity.CHECK_NOT_NULL_SQL),
    ("check_widths", integrity.CHECK_WIDTHS_SQL),
    ("check_foreign_keys", integrity.CHECK_FOREIGN_KEYS_SQL),
    ("check_domains", integrity.CHECK_DOMAINS_SQL),
    ("check_counterparty", integrity.CHECK_COUNTERPARTY_SQL),
    ("check_account_direction", integrity.CHECK_ACCOUNT_DIRECTION_SQL),
    ("check_positive_amount", integrity.CHECK_POSITIVE_AMOUNT_SQL),
    ("check_status_dates", integrity.CHECK_STATUS_DATES_SQL),
    ("check_current_is_open", integrity.CHECK_CURRENT_IS_OPEN_SQL),
    ("check_single_current", integrity.CHECK_SINGLE_CURRENT_SQL),
    ("integrity_report", integrity.INTEGRITY_REPORT_SQL),
    ("table_row_counts", integrity.TABLE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_matches_sql(spark, name, sql, folder):
    d = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), sql, d)


# The stored tables promise unique, present keys, so those two rules are
# tested on planted rows instead.
RULES_WITH_FAULTS_IN_DATA = [c[0] for c in CASES[2:-1]]


@pytest.mark.parametrize("name", RULES_WITH_FAULTS_IN_DATA)
def test_rule_sees_a_violation(spark, name):
    assert getattr(jobs, name)(spark, data_dir("sf0.1")).limit(1).count() == 1


def test_planted_key_and_null_faults(spark):
    from fundledger.schemas import STORED_TABLES
    rows = {name: [] for name in STORED_TABLES}
    rows["account_chart"] = [("410100", "A", "Ingresos", None),
                             ("410100", "B", "Ingresos", None),
                             (None, None, "Gastos", None)]
    tables = {n: spark.createDataFrame(rows[n], STORED_TABLES[n]) for n in STORED_TABLES}
    keys = {tuple(r) for r in integrity.check_primary_keys(tables).collect()}
    assert keys == {("account_chart", "410100", 2), ("account_chart", None, 1)}
    nulls = {tuple(r) for r in integrity.check_not_null(tables).collect()}
    assert nulls == {("account_chart", "account_no", None),
                     ("account_chart", "account_name", None)}
