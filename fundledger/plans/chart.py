"""Load a chart of accounts, with the rules that each account breaks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.operators.materialize import materialize
from fundledger.operators.ordering import first_per_key
from fundledger.plans.integrity import ACCOUNT_TYPES, WIDTHS
from fundledger.schemas import ACCOUNT_CHART
from fundledger.sources.store import LedgerStore


def with_faults(chart: DataFrame) -> DataFrame:
    """``chart`` with ``faults``, the names of each account's faulty columns: a number or
    name that is missing or too long, a type outside the allowed ones. Values
    are judged as given, apart from trailing spaces in their length."""
    def too_long(column: str) -> F.Column:
        return F.col(column).isNull() | (F.length(F.rtrim(F.col(column))) > WIDTHS[column])

    faulty = {"account_no": too_long("account_no"), "account_name": too_long("account_name"),
              "account_type": F.col("account_type").isNull() | ~F.col("account_type").isin(ACCOUNT_TYPES)}
    return chart.select(*ACCOUNT_CHART.fieldNames(), F.array_compact(F.array(
        *[F.when(failed, F.lit(column)) for column, failed in faulty.items()])).alias("faults"))


def load_account_chart(store: LedgerStore, chart: DataFrame) -> DataFrame:
    """Store the accounts without faults that are not stored yet, put the others with their
    faults into the store's quarantine, and return all with their faults. Of rows that
    share a number one is stored. Loading a chart again stores nothing."""
    run_id = uuid.uuid4().hex[:12]
    checked = materialize(with_faults(chart), "account_chart")
    good = first_per_key(checked.filter(F.size("faults") == 0).drop("faults"), ["account_no"],
                         ACCOUNT_CHART.fieldNames()[1:])
    new = good.join(store.read("account_chart").select("account_no"), "account_no", "left_anti")
    checked.filter(F.size("faults") > 0).write.parquet(f"{store.quarantine_path(run_id)}/account_chart")
    store.append("account_chart", new, run_id)
    return checked


LOAD_ACCOUNT_CHART_SQL = f"""
SELECT *, list_filter([
    CASE WHEN length(rtrim(account_no, ' ')) > {WIDTHS['account_no']} THEN 'account_no' END,
    CASE WHEN length(rtrim(account_name, ' ')) > {WIDTHS['account_name']} THEN 'account_name' END,
    CASE WHEN account_type NOT IN ({', '.join(f"'{t}'" for t in ACCOUNT_TYPES)}) THEN 'account_type' END],
    lambda fault: fault IS NOT NULL) AS faults
FROM account_chart"""
