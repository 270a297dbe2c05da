"""Feed loads against their plain-SQL statements."""

import pytest

from ledger_checks import assert_same_rows, data_dir
from fundledger import jobs
from fundledger.plans import loads

CASES = [
    ("load_movements", loads.LOAD_MOVEMENTS_SQL),
    ("assign_movement_ids", loads.ASSIGN_MOVEMENT_IDS_SQL),
    ("feed_rejects", loads.FEED_REJECTS_SQL),
    ("load_donors", loads.LOAD_DONORS_SQL),
    ("load_donor_tax", loads.LOAD_DONOR_TAX_SQL),
    ("load_donor_status", loads.LOAD_DONOR_STATUS_SQL),
    ("feed_quality_profile", loads.FEED_QUALITY_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_sql(spark, name, sql, folder):
    d = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), sql, d)
