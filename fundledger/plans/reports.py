"""Ledger and donor reports.

Each report is a function from DataFrames to a lazy DataFrame. Aggregates
are computed per key before any join to a dimension table, so the shuffle
carries one partial row per key and partition, and a donor or supplier
that holds a large share of the ledger is combined map-side. Only the chart
of accounts, which is fixed in size, is broadcast explicitly; other joins
are left to adaptive execution, which broadcasts a side when its measured
size allows and splits skewed partitions otherwise.

Each ``*_SQL`` constant states the same report in plain SQL over tables
registered under their stored names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.functions.parsing import as_double_ratio, month_start
from fundledger.schemas import EXPENSE, INCOME, SUM_MONEY

DEFAULT_AS_OF = dt.date(2025, 7, 1)
DEFAULT_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 6, 30))


def _date(value) -> F.Column:
    return F.lit(value).cast("date") if value is not None else F.current_date()


def _measures(amount: str = "amount", date: str = "movement_date") -> list:
    return [F.count(F.lit(1)).alias("n"),
            F.sum(amount).cast(SUM_MONEY).alias("total"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date")]


def general_balance(ledger: DataFrame) -> DataFrame:
    """Totals per movement type, then a ``TOTAL`` row over every row.

    ``TOTAL`` is gross turnover (income plus expense). The grand total is an
    aggregate of the per-type rows, so the ledger is scanned once, and it
    exists even for an empty ledger (n = 0, NULL measures).
    """
    by_type = ledger.groupBy("movement_type").agg(*_measures())
    total = by_type.agg(
        F.lit("TOTAL").alias("movement_type"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.sum("total").cast(SUM_MONEY).alias("total"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))
    out = (by_type.withColumn("_last", F.lit(0))
           .unionByName(total.withColumn("_last", F.lit(1))))
    return (out.withColumn("average", as_double_ratio("total", "n"))
               .orderBy("_last", "movement_type")
               .select("movement_type", "n", "total", "first_date", "last_date",
                       "average"))


GENERAL_BALANCE_SQL = """
WITH by_type AS (
  SELECT movement_type, count(*) AS n, sum(amount) AS total,
         min(movement_date) AS first_date, max(movement_date) AS last_date
  FROM ledger_entries GROUP BY movement_type
), all_rows AS (
  SELECT movement_type, n, total, first_date, last_date, 0 AS last_row FROM by_type
  UNION ALL
  SELECT 'TOTAL', count(*), sum(amount), min(movement_date), max(movement_date), 1
  FROM ledger_entries
)
SELECT movement_type, CAST(n AS BIGINT) AS n, CAST(total AS DECIMAL(25,2)) AS total,
       first_date, last_date, CAST(total AS DOUBLE) / NULLIF(n, 0) AS average
FROM all_rows ORDER BY last_row, movement_type
"""


def income_by_donor(ledger: DataFrame) -> DataFrame:
    """n, total, first and last date of each donor's income rows."""
    return (ledger.filter((F.col("movement_type") == INCOME) & F.col("donor_id").isNotNull())
            .groupBy("donor_id").agg(*_measures()))


def expense_by_supplier(ledger: DataFrame) -> DataFrame:
    return (ledger.filter((F.col("movement_type") == EXPENSE)
                          & F.col("supplier_id").isNotNull())
            .groupBy("supplier_id").agg(*_measures()))


def donor_current_status(donors: DataFrame, status: DataFrame) -> DataFrame:
    """Every registered donor with each of its current status rows.

    The status table is filtered to current rows *before* the outer join,
    so a donor without one keeps its row with NULL status columns.
    """
    current = (status.filter(F.col("is_current"))
               .select("donor_id", "active", "frequency",
                       F.col("valid_from").alias("status_since")))
    return (donors.select("donor_id", "name", "donor_type", "email", "country")
            .join(current, "donor_id", "left")
            .withColumn("status_text",
                        F.when(F.col("active"), F.lit("Activo")).otherwise(F.lit("Inactivo"))))


DONOR_CURRENT_STATUS_SQL = """
SELECT d.donor_id, d.name, d.donor_type, d.email, d.country, s.active, s.frequency,
       s.valid_from AS status_since,
       CASE WHEN s.active THEN 'Activo' ELSE 'Inactivo' END AS status_text
FROM donor_registry d
LEFT JOIN donor_status_log s ON s.donor_id = d.donor_id AND s.is_current
"""


def _recency_class(active, n, last_date, as_of, labels) -> F.Column:
    inactive, prospect, recent, follow_up, dormant = labels
    return (F.when(active == F.lit(False), F.lit(inactive))
             .when(n == 0, F.lit(prospect))
             .when(last_date >= F.date_sub(as_of, 180), F.lit(recent))
             .when(last_date >= F.date_sub(as_of, 365), F.lit(follow_up))
             .otherwise(F.lit(dormant)))


def donor_summary(donors: DataFrame, status: DataFrame, ledger: DataFrame,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every donor with its income totals and a retention class.

    One row per donor and distinct ``active`` value among its current rows
    (NULL when it has none). Classes: ``Inactivo`` when that value is false,
    ``Prospecto`` without income, ``Activo`` when the last gift is at most
    180 days before ``as_of``, ``Seguimiento`` at most 365, else ``Dormido``.
    """
    as_of = _date(as_of)
    current = status.filter(F.col("is_current")).select("donor_id", "active").distinct()
    income = income_by_donor(ledger).select("donor_id", "n", "total", "last_date")
    out = (donors.select("donor_id", "name", "donor_type", "country")
           .join(current, "donor_id", "left")
           .join(income, "donor_id", "left")
           .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
           .withColumn("total", F.coalesce("total", F.lit(0)).cast(SUM_MONEY)))
    label = _recency_class(F.col("active"), F.col("n"), F.col("last_date"), as_of,
                           ("Inactivo", "Prospecto", "Activo", "Seguimiento", "Dormido"))
    return (out.withColumn("classification", label)
               .orderBy(F.desc("total"), "donor_id")
               .select("donor_id", "name", "donor_type", "country", "active", "n", "total",
                       "last_date", "classification"))


DONOR_SUMMARY_SQL = """
WITH cur AS (SELECT DISTINCT donor_id, active FROM donor_status_log WHERE is_current),
inc AS (
  SELECT donor_id, count(*) AS n, sum(amount) AS total, max(movement_date) AS last_date
  FROM ledger_entries WHERE movement_type = 'INGRESO' AND donor_id IS NOT NULL
  GROUP BY donor_id)
SELECT d.donor_id, d.name, d.donor_type, d.country, c.active,
       CAST(coalesce(i.n, 0) AS BIGINT) AS n,
       CAST(coalesce(i.total, 0) AS DECIMAL(25,2)) AS total, i.last_date,
       CASE WHEN c.active = false THEN 'Inactivo'
            WHEN coalesce(i.n, 0) = 0 THEN 'Prospecto'
            WHEN i.last_date >= DATE '2025-07-01' - INTERVAL 180 DAY THEN 'Activo'
            WHEN i.last_date >= DATE '2025-07-01' - INTERVAL 365 DAY THEN 'Seguimiento'
            ELSE 'Dormido' END AS classification
FROM donor_registry d
LEFT JOIN cur c ON c.donor_id = d.donor_id
LEFT JOIN inc i ON i.donor_id = d.donor_id
ORDER BY total DESC, d.donor_id
"""


def classify_donors(donors: DataFrame, status: DataFrame, ledger: DataFrame,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """One class per registered donor: ``Inactivo`` when some current row is
    inactive, ``Prospecto`` without income, then ``Activo Comprometido``,
    ``Activo con Seguimiento`` or ``Activo Dormido`` by the last gift."""
    as_of = _date(as_of)
    inactive = (status.filter(F.col("is_current") & (F.col("active") == F.lit(False)))
                .select("donor_id").distinct().withColumn("active", F.lit(False)))
    income = income_by_donor(ledger).select("donor_id", "n", "last_date")
    out = (donors.select("donor_id")
           .join(inactive, "donor_id", "left")
           .join(income, "donor_id", "left")
           .withColumn("n", F.coalesce("n", F.lit(0))))
    label = _recency_class(F.col("active"), F.col("n"), F.col("last_date"), as_of,
                           ("Inactivo", "Prospecto", "Activo Comprometido",
                            "Activo con Seguimiento", "Activo Dormido"))
    return out.select("donor_id", label.alias("classification"))


CLASSIFY_DONORS_SQL = """
WITH inactive AS (
  SELECT DISTINCT donor_id FROM donor_status_log WHERE is_current AND active = false),
inc AS (
  SELECT donor_id, max(movement_date) AS last_date FROM ledger_entries
  WHERE movement_type = 'INGRESO' AND donor_id IS NOT NULL GROUP BY donor_id)
SELECT d.donor_id,
       CASE WHEN x.donor_id IS NOT NULL THEN 'Inactivo'
            WHEN i.donor_id IS NULL THEN 'Prospecto'
            WHEN i.last_date >= DATE '2025-07-01' - INTERVAL 180 DAY THEN 'Activo Comprometido'
            WHEN i.last_date >= DATE '2025-07-01' - INTERVAL 365 DAY THEN 'Activo con Seguimiento'
            ELSE 'Activo Dormido' END AS classification
FROM donor_registry d
LEFT JOIN inactive x ON x.donor_id = d.donor_id
LEFT JOIN inc i ON i.donor_id = d.donor_id
"""


def movements_enriched(ledger: DataFrame, donors: DataFrame, suppliers: DataFrame,
                       accounts: DataFrame) -> DataFrame:
    """The ledger with its account and its counterparty, newest first.

    Income rows are joined to donors and expense rows to suppliers in two
    branches, so neither join sees the other side's NULL keys (a NULL key
    shuffles to one partition). Rows on unknown accounts are dropped by an
    inner join with the broadcast chart of accounts.
    """
    chart = accounts.select("account_no", "account_name", "account_type")
    booked = ledger.join(chart, "account_no")
    party = ["party_name", "party_country"]
    income = booked.filter(F.col("movement_type") == INCOME).join(
        donors.select("donor_id", F.col("name").alias("party_name"),
                      F.col("country").alias("party_country")), "donor_id", "left")
    expense = booked.filter(F.col("movement_type") == EXPENSE).join(
        suppliers.select("supplier_id", F.col("name").alias("party_name"),
                         F.col("country").alias("party_country")), "supplier_id", "left")
    other = (booked.filter(~F.col("movement_type").isin(INCOME, EXPENSE)
                           | F.col("movement_type").isNull())
             .select("*", *[F.lit(None).cast("string").alias(c) for c in party]))
    cols = ["movement_id", "movement_type", "movement_date", "amount", "concept",
            "party_name", "party_country", "account_no", "account_name", "account_type"]
    return (income.select(cols).unionByName(expense.select(cols))
            .unionByName(other.select(cols))
            .orderBy(F.desc("movement_date"), F.desc("movement_id")))


MOVEMENTS_ENRICHED_SQL = """
SELECT m.movement_id, m.movement_type, m.movement_date, m.amount, m.concept,
       CASE m.movement_type WHEN 'INGRESO' THEN d.name WHEN 'EGRESO' THEN s.name END AS party_name,
       CASE m.movement_type WHEN 'INGRESO' THEN d.country WHEN 'EGRESO' THEN s.country END
         AS party_country,
       m.account_no, a.account_name, a.account_type
FROM ledger_entries m
JOIN account_chart a ON a.account_no = m.account_no
LEFT JOIN donor_registry d ON d.donor_id = m.donor_id AND m.movement_type = 'INGRESO'
LEFT JOIN supplier_registry s ON s.supplier_id = m.supplier_id AND m.movement_type = 'EGRESO'
ORDER BY m.movement_date DESC, m.movement_id DESC
"""


def top_donors(donors: DataFrame, ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` registered donors with the largest income, ties by id."""
    income = income_by_donor(ledger)
    return (income.join(donors.select("donor_id", "name", "donor_type", "country"),
                        "donor_id")
            .withColumn("average", as_double_ratio("total", "n"))
            .orderBy(F.desc("total"), "donor_id").limit(k)
            .select("donor_id", "name", "donor_type", "country", "n", "total", "average",
                    "first_date", "last_date"))


TOP_DONORS_SQL = """
WITH inc AS (
  SELECT donor_id, count(*) AS n, sum(amount) AS total, min(movement_date) AS first_date,
         max(movement_date) AS last_date
  FROM ledger_entries WHERE movement_type = 'INGRESO' AND donor_id IS NOT NULL
  GROUP BY donor_id)
SELECT d.donor_id, d.name, d.donor_type, d.country, CAST(i.n AS BIGINT) AS n,
       CAST(i.total AS DECIMAL(25,2)) AS total, CAST(i.total AS DOUBLE) / i.n AS average,
       i.first_date, i.last_date
FROM inc i JOIN donor_registry d ON d.donor_id = i.donor_id
ORDER BY i.total DESC, d.donor_id LIMIT 20
"""


def top_suppliers(suppliers: DataFrame, ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` registered suppliers with the largest expense, ties by id."""
    spend = expense_by_supplier(ledger)
    return (spend.join(suppliers.select("supplier_id", "name", "category", "city",
                                        "country"), "supplier_id")
            .withColumn("average", as_double_ratio("total", "n"))
            .orderBy(F.desc("total"), "supplier_id").limit(k)
            .select("supplier_id", "name", "category", "city", "country", "n", "total",
                    "average", "first_date", "last_date"))


TOP_SUPPLIERS_SQL = """
WITH exp AS (
  SELECT supplier_id, count(*) AS n, sum(amount) AS total, min(movement_date) AS first_date,
         max(movement_date) AS last_date
  FROM ledger_entries WHERE movement_type = 'EGRESO' AND supplier_id IS NOT NULL
  GROUP BY supplier_id)
SELECT s.supplier_id, s.name, s.category, s.city, s.country, CAST(e.n AS BIGINT) AS n,
       CAST(e.total AS DECIMAL(25,2)) AS total, CAST(e.total AS DOUBLE) / e.n AS average,
       e.first_date, e.last_date
FROM exp e JOIN supplier_registry s ON s.supplier_id = e.supplier_id
ORDER BY e.total DESC, s.supplier_id LIMIT 20
"""


def account_summary(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every chart account with its movement count and sum (both
    directions); an unused account has n = 0 and NULL total and average."""
    usage = (ledger.groupBy("account_no")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast(SUM_MONEY).alias("total")))
    return (accounts.select("account_no", "account_name", "account_type")
            .join(usage, "account_no", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
            .withColumn("average", as_double_ratio("total", "n"))
            .orderBy("account_type", "account_no"))


ACCOUNT_SUMMARY_SQL = """
WITH u AS (SELECT account_no, count(*) AS n, sum(amount) AS total
           FROM ledger_entries GROUP BY account_no)
SELECT a.account_no, a.account_name, a.account_type, CAST(coalesce(u.n, 0) AS BIGINT) AS n,
       CAST(u.total AS DECIMAL(25,2)) AS total, CAST(u.total AS DOUBLE) / u.n AS average
FROM account_chart a LEFT JOIN u ON u.account_no = a.account_no
ORDER BY a.account_type, a.account_no
"""


def monthly_movements(ledger: DataFrame) -> DataFrame:
    """Count, total and average per calendar month and movement type."""
    return (ledger.groupBy(month_start("movement_date").alias("month"), "movement_type")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast(SUM_MONEY).alias("total"))
            .withColumn("average", as_double_ratio("total", "n"))
            .orderBy(F.desc("month"), "movement_type"))


MONTHLY_MOVEMENTS_SQL = """
SELECT CAST(date_trunc('month', movement_date) AS DATE) AS month, movement_type,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(amount) AS DECIMAL(25,2)) AS total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS average
FROM ledger_entries GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""


def financial_summary(ledger: DataFrame, start=DEFAULT_PERIOD[0],
                      end=DEFAULT_PERIOD[1]) -> DataFrame:
    """One ``RESUMEN`` row: income, expense and their difference between two
    inclusive dates; zeros when nothing falls in the range."""
    rows = ledger.filter(F.col("movement_date").between(_date(start), _date(end)))

    def side(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("movement_type") == kind, F.col("amount"))),
                          F.lit(0)).cast(SUM_MONEY)

    return (rows.agg(side(INCOME).alias("income"), side(EXPENSE).alias("expense"))
            .select(F.lit("RESUMEN").alias("label"), "income", "expense",
                    (F.col("income") - F.col("expense")).cast(SUM_MONEY).alias("balance")))


FINANCIAL_SUMMARY_SQL = """
WITH r AS (
  SELECT CAST(coalesce(sum(CASE WHEN movement_type = 'INGRESO' THEN amount END), 0)
              AS DECIMAL(25,2)) AS income,
         CAST(coalesce(sum(CASE WHEN movement_type = 'EGRESO' THEN amount END), 0)
              AS DECIMAL(25,2)) AS expense
  FROM ledger_entries
  WHERE movement_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30')
SELECT 'RESUMEN' AS label, income, expense, CAST(income - expense AS DECIMAL(25,2)) AS balance
FROM r
"""
