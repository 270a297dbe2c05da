"""Audit activity windows read as a stream equal the batch answer; feed files are
loaded one by one."""

from ledger_checks import assert_same_rows, data_dir
from fundledger import jobs

HOURLY_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, action, count(*) AS n,
       count(DISTINCT movement_id) AS n_movements
FROM ledger_audit GROUP BY 1, 2
"""


def test_audit_activity_windows(spark):
    d = data_dir("sf0.01")
    assert_same_rows(jobs.audit_activity_windows(spark, d), HOURLY_SQL, d)
