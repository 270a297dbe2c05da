"""The ledger for SQL users: temporary views and SQL functions.

:func:`register_views` names every stored table and every report as a
temporary view, so analysts can write plain ``SELECT`` statements over
them; :func:`register_functions` adds parameterized reports as SQL table
functions (period summary, one movement's history, one day's changes) and
the donor classifier as a scalar function. Both are session-scoped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundledger.plans import dashboard, reports
from fundledger.schemas import STORED_TABLES


def register_views(spark: SparkSession, tables: dict[str, DataFrame],
                   as_of: dt.date = reports.DEFAULT_AS_OF) -> list[str]:
    """Create temporary views of the stored tables and the reports; returns
    the view names."""
    for name in STORED_TABLES:
        tables[name].createOrReplaceTempView(name)
    t = tables
    views = {
        "v_general_balance": reports.general_balance(t["ledger_entries"]),
        "v_donor_current_status": reports.donor_current_status(t["donor_registry"],
                                                               t["donor_status_log"]),
        "v_donor_summary": reports.donor_summary(t["donor_registry"], t["donor_status_log"],
                                                 t["ledger_entries"], as_of),
        "v_movements_enriched": reports.movements_enriched(
            t["ledger_entries"], t["donor_registry"], t["supplier_registry"],
            t["account_chart"]),
        "v_top_donors": reports.top_donors(t["donor_registry"], t["ledger_entries"]),
        "v_top_suppliers": reports.top_suppliers(t["supplier_registry"], t["ledger_entries"]),
        "v_account_summary": reports.account_summary(t["account_chart"], t["ledger_entries"]),
        "v_monthly_movements": reports.monthly_movements(t["ledger_entries"]),
        "v_monthly_trend": dashboard.monthly_trend(t["ledger_entries"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return [*STORED_TABLES, *views]


FUNCTIONS = [
    """
CREATE OR REPLACE TEMPORARY FUNCTION financial_summary(
    start_date DATE DEFAULT DATE'2025-01-01', end_date DATE DEFAULT DATE'2025-06-30')
RETURNS TABLE (label STRING, income DECIMAL(25,2), expense DECIMAL(25,2),
               balance DECIMAL(25,2))
RETURN
  SELECT 'RESUMEN', i, e, CAST(i - e AS DECIMAL(25,2)) FROM (
    SELECT CAST(coalesce(sum(CASE WHEN movement_type = 'INGRESO' THEN amount END), 0)
                AS DECIMAL(25,2)) AS i,
           CAST(coalesce(sum(CASE WHEN movement_type = 'EGRESO' THEN amount END), 0)
                AS DECIMAL(25,2)) AS e
    FROM ledger_entries WHERE movement_date BETWEEN start_date AND end_date)
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION movement_history(id BIGINT)
RETURNS TABLE (audit_id BIGINT, action STRING, user_name STRING, changed_at TIMESTAMP_NTZ,
               old_row STRING, new_row STRING)
RETURN
  SELECT audit_id, action, user_name, changed_at, old_row, new_row
  FROM ledger_audit WHERE movement_id = id
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION changes_on_day(day DATE)
RETURNS TABLE (audit_id BIGINT, action STRING, user_name STRING, changed_at TIMESTAMP_NTZ,
               movement_id BIGINT, movement_type STRING, amount DECIMAL(15,2))
RETURN
  SELECT audit_id, action, user_name, changed_at, movement_id,
         coalesce(get_json_object(new_row, '$.movement_type'),
                  get_json_object(old_row, '$.movement_type')),
         CAST(coalesce(from_json(new_row, 'amount DECIMAL(15,2)').amount,
                       from_json(old_row, 'amount DECIMAL(15,2)').amount) AS DECIMAL(15,2))
  FROM ledger_audit
  WHERE changed_at >= CAST(day AS TIMESTAMP_NTZ)
    AND changed_at < CAST(date_add(day, 1) AS TIMESTAMP_NTZ)
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION classify_donor(
    id STRING, as_of DATE DEFAULT DATE'2025-07-01')
RETURNS STRING
RETURN
  CASE WHEN coalesce((SELECT bool_or(NOT active) FROM donor_status_log
                      WHERE donor_id = classify_donor.id AND is_current), false)
         THEN 'Inactivo'
       WHEN (SELECT max(movement_date) FROM ledger_entries
             WHERE movement_type = 'INGRESO' AND donor_id = classify_donor.id) IS NULL
         THEN 'Prospecto'
       WHEN (SELECT max(movement_date) FROM ledger_entries
             WHERE movement_type = 'INGRESO' AND donor_id = classify_donor.id)
            >= date_sub(as_of, 180) THEN 'Activo Comprometido'
       WHEN (SELECT max(movement_date) FROM ledger_entries
             WHERE movement_type = 'INGRESO' AND donor_id = classify_donor.id)
            >= date_sub(as_of, 365) THEN 'Activo con Seguimiento'
       ELSE 'Activo Dormido' END
""",
]


def register_functions(spark: SparkSession) -> None:
    """Create the SQL functions over the registered views."""
    for statement in FUNCTIONS:
        spark.sql(statement)
