"""Datasets behind the dashboard: one global filter and the tables its
charts read.

Every dataset starts from :func:`ledger_filter`, so one filter setting
drives all of them. Rankings use ``row_number() <= k`` per movement type,
which Spark runs as a per-partition top-k before the shuffle
(``WindowGroupLimit``), so only k rows per partition and type move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundledger.functions.parsing import as_double_ratio, month_start
from fundledger.operators.ordering import positions, running_sum
from fundledger.plans.reports import DEFAULT_PERIOD, movements_enriched
from fundledger.schemas import EXPENSE, INCOME, SUM_MONEY
from fundledger.sources.store import committed_batches


def ledger_filter(ledger: DataFrame, start=DEFAULT_PERIOD[0], end=DEFAULT_PERIOD[1],
                  movement_type=None, party_id=None) -> DataFrame:
    """Ledger rows in an inclusive period, of one type and for one
    counterparty; a NULL parameter does not filter."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("movement_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("movement_date") <= F.lit(end).cast("date"))
    if movement_type is not None:
        cond = cond & (F.col("movement_type") == F.lit(movement_type))
    if party_id is not None:
        cond = cond & ((F.col("donor_id") == F.lit(party_id))
                       | (F.col("supplier_id") == F.lit(party_id)))
    return ledger.filter(cond)


def _side_sum(kind: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("movement_type") == kind, F.col("amount"))),
                      F.lit(0)).cast(SUM_MONEY)


def kpi_summary(filtered: DataFrame) -> DataFrame:
    """Income, expense, net and the distinct donors and suppliers present."""
    return (filtered.agg(_side_sum(INCOME).alias("income"), _side_sum(EXPENSE).alias("expense"),
                         F.count_distinct("donor_id").alias("donors"),
                         F.count_distinct("supplier_id").alias("suppliers"))
            .select("income", "expense",
                    (F.col("income") - F.col("expense")).cast(SUM_MONEY).alias("net"),
                    "donors", "suppliers"))


def monthly_trend(filtered: DataFrame) -> DataFrame:
    """Income and expense side by side per month, oldest first."""
    return (filtered.groupBy(month_start("movement_date").alias("month"))
            .agg(_side_sum(INCOME).alias("income"), _side_sum(EXPENSE).alias("expense"))
            .withColumn("net", (F.col("income") - F.col("expense")).cast(SUM_MONEY))
            .orderBy("month"))


def party_totals(filtered: DataFrame) -> DataFrame:
    """Per counterparty: its type, id, row count and amount total."""
    income = (filtered.filter((F.col("movement_type") == INCOME) & F.col("donor_id").isNotNull())
              .groupBy(F.lit(INCOME).alias("movement_type"), F.col("donor_id").alias("party_id"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast(SUM_MONEY).alias("total")))
    expense = (filtered.filter((F.col("movement_type") == EXPENSE)
                               & F.col("supplier_id").isNotNull())
               .groupBy(F.lit(EXPENSE).alias("movement_type"),
                        F.col("supplier_id").alias("party_id"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast(SUM_MONEY).alias("total")))
    return income.unionByName(expense)


def party_ranking(filtered: DataFrame, donors: DataFrame, suppliers: DataFrame,
                  k: int = 10) -> DataFrame:
    """The k largest donors by income and suppliers by expense."""
    order = Window.partitionBy("movement_type").orderBy(F.desc("total"), "party_id")
    top = (party_totals(filtered).withColumn("rank", F.row_number().over(order))
           .filter(F.col("rank") <= k))
    names = (donors.select(F.lit(INCOME).alias("movement_type"),
                           F.col("donor_id").alias("party_id"), F.col("name").alias("party_name"))
             .unionByName(suppliers.select(F.lit(EXPENSE).alias("movement_type"),
                                           F.col("supplier_id").alias("party_id"),
                                           F.col("name").alias("party_name"))))
    return (top.join(names, ["movement_type", "party_id"], "left")
            .select("movement_type", F.col("rank").cast("int").alias("rank"), "party_id",
                    "party_name", "n", "total")
            .orderBy("movement_type", "rank"))


def donor_concentration(filtered: DataFrame) -> DataFrame:
    """Each donor's share and cumulative share of income, largest first.

    The running total is computed over range partitions of the ordered
    donor totals (see :func:`fundledger.operators.ordering.running_sum`), so
    no single task sees every donor.
    """
    totals = (filtered.filter((F.col("movement_type") == INCOME) & F.col("donor_id").isNotNull())
              .groupBy("donor_id").agg(F.sum("amount").cast(SUM_MONEY).alias("total")))
    grand = totals.select(F.sum("total")).scalar()
    ranked = running_sum(totals.withColumn("_neg", -F.col("total")), ["_neg", "donor_id"],
                         "total", "_cum", position_name="rank")
    return (ranked.select(
        "donor_id", "rank", "total",
        as_double_ratio("total", grand).alias("share"),
        as_double_ratio("_cum", grand).alias("cumulative_share"))
        .orderBy("rank"))


def expense_by_category(filtered: DataFrame, suppliers: DataFrame, k: int = 5) -> DataFrame:
    """Spending per supplier category: the k largest groups as they are,
    the rest folded into ``Otros``. A NULL category (or unknown supplier) is
    a group of its own. Groups are ranked with the range-partitioned
    positions operator, so the ranking holds however many categories there
    are."""
    spend = filtered.filter(F.col("movement_type") == EXPENSE)
    cats = suppliers.select("supplier_id", "category")
    groups = (spend.join(cats, "supplier_id", "left").groupBy("category")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))
    ranked = positions(groups.withColumn("_neg", -F.col("total")),
                       [F.col("_neg"), F.asc_nulls_last("category")], "_rank").drop("_neg")
    folded = ranked.withColumn(
        "category", F.when(F.col("_rank") <= k, F.col("category")).otherwise(F.lit("Otros")))
    out = (folded.groupBy("category", (F.col("_rank") <= k).alias("_kept"))
           .agg(F.sum("n").alias("n"), F.sum("total").cast(SUM_MONEY).alias("total"),
                F.min("_rank").alias("_rank")))
    grand = groups.select(F.sum("total")).scalar()
    return (out
            .select("category", F.col("n").cast("long").alias("n"), "total",
                    as_double_ratio("total", grand).alias("share"))
            .orderBy(F.desc("total")))


def ledger_drilldown(filtered: DataFrame, donors: DataFrame, suppliers: DataFrame,
                     accounts: DataFrame) -> DataFrame:
    """The rows behind a figure: date, counterparty, amount and account."""
    return (movements_enriched(filtered, donors, suppliers, accounts)
            .select("movement_id", "movement_date", "movement_type", "party_name", "amount",
                    "account_no", "account_name")
            .orderBy(F.desc("movement_date"), F.desc("movement_id")))


def dashboard_datasets(ledger: DataFrame, donors: DataFrame, suppliers: DataFrame,
                       accounts: DataFrame, **filter_args) -> dict[str, DataFrame]:
    """Every dataset of the dashboard for one filter setting."""
    filtered = ledger_filter(ledger, **filter_args)
    return {
        "kpi_summary": kpi_summary(filtered),
        "monthly_trend": monthly_trend(filtered),
        "party_ranking": party_ranking(filtered, donors, suppliers),
        "donor_concentration": donor_concentration(filtered),
        "expense_by_category": expense_by_category(filtered, suppliers),
        "ledger_drilldown": ledger_drilldown(filtered, donors, suppliers, accounts),
    }


def publish_datasets(datasets: dict[str, DataFrame], root: str, refresh_id: str) -> DataFrame:
    """Write each dataset as ``root/<dataset>/refresh=<refresh_id>``.

    A refresh never overwrites files: each writes a new version folder, and
    at last its row counts to ``root/refreshes``. Readers take the latest
    refresh that has them (:func:`read_published`), for every dataset the same.
    Returns the rows written per dataset, counted from the written files
    (Parquet footers).
    """
    counts = []
    for name, df in datasets.items():
        path = f"{root}/{name}/refresh={refresh_id}"
        df.write.parquet(path)
        counts.append(df.sparkSession.read.parquet(path)
                      .agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("dataset"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    log = f"{root}/refreshes/refresh={refresh_id}"
    out.write.parquet(log)
    return out.sparkSession.read.parquet(log)


def read_published(spark, root: str, dataset: str) -> DataFrame:
    """A dataset of the latest finished refresh, which may have no rows."""
    finished = committed_batches(spark, f"{root}/refreshes", key="refresh")
    if not finished:
        raise FileNotFoundError(f"no finished refresh in {root}")
    return spark.read.parquet(f"{root}/{dataset}/refresh={finished[-1]}")


_FILTER_SQL = """ledger_entries
  WHERE movement_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'"""

LEDGER_FILTER_SQL = f"SELECT * FROM {_FILTER_SQL}"

KPI_SUMMARY_SQL = f"""
WITH f AS (SELECT * FROM {_FILTER_SQL}),
s AS (
  SELECT CAST(coalesce(sum(amount) FILTER (WHERE movement_type = 'INGRESO'), 0)
              AS DECIMAL(25,2)) AS income,
         CAST(coalesce(sum(amount) FILTER (WHERE movement_type = 'EGRESO'), 0)
              AS DECIMAL(25,2)) AS expense,
         count(DISTINCT donor_id) AS donors, count(DISTINCT supplier_id) AS suppliers
  FROM f)
SELECT income, expense, CAST(income - expense AS DECIMAL(25,2)) AS net, donors, suppliers FROM s
"""

MONTHLY_TREND_SQL = f"""
WITH f AS (SELECT * FROM {_FILTER_SQL}),
s AS (
  SELECT CAST(date_trunc('month', movement_date) AS DATE) AS month,
         CAST(coalesce(sum(amount) FILTER (WHERE movement_type = 'INGRESO'), 0)
              AS DECIMAL(25,2)) AS income,
         CAST(coalesce(sum(amount) FILTER (WHERE movement_type = 'EGRESO'), 0)
              AS DECIMAL(25,2)) AS expense
  FROM f GROUP BY 1)
SELECT month, income, expense, CAST(income - expense AS DECIMAL(25,2)) AS net FROM s
ORDER BY month
"""

PARTY_RANKING_SQL = f"""
WITH f AS (SELECT * FROM {_FILTER_SQL}),
t AS (
  SELECT movement_type, donor_id AS party_id, count(*) AS n, sum(amount) AS total FROM f
  WHERE movement_type = 'INGRESO' AND donor_id IS NOT NULL GROUP BY 1, 2
  UNION ALL
  SELECT movement_type, supplier_id, count(*), sum(amount) FROM f
  WHERE movement_type = 'EGRESO' AND supplier_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY movement_type
                                   ORDER BY total DESC, party_id) AS rank FROM t)
SELECT r.movement_type, CAST(r.rank AS INTEGER) AS rank, r.party_id,
       CASE r.movement_type WHEN 'INGRESO' THEN d.name ELSE s.name END AS party_name,
       r.n, CAST(r.total AS DECIMAL(25,2)) AS total
FROM r
LEFT JOIN donor_registry d ON r.movement_type = 'INGRESO' AND d.donor_id = r.party_id
LEFT JOIN supplier_registry s ON r.movement_type = 'EGRESO' AND s.supplier_id = r.party_id
WHERE r.rank <= 10
ORDER BY 1, 2
"""

DONOR_CONCENTRATION_SQL = f"""
WITH f AS (SELECT * FROM {_FILTER_SQL}),
t AS (SELECT donor_id, sum(amount) AS total FROM f
      WHERE movement_type = 'INGRESO' AND donor_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY total DESC, donor_id) AS rank,
             sum(total) OVER (ORDER BY total DESC, donor_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(total) OVER () AS grand
      FROM t)
SELECT donor_id, rank, CAST(total AS DECIMAL(25,2)) AS total,
       CAST(total AS DOUBLE) / CAST(grand AS DOUBLE) AS share,
       CAST(cum AS DOUBLE) / CAST(grand AS DOUBLE) AS cumulative_share
FROM r ORDER BY rank
"""

EXPENSE_BY_CATEGORY_SQL = f"""
WITH f AS (SELECT * FROM {_FILTER_SQL} AND movement_type = 'EGRESO'),
g AS (SELECT s.category, count(*) AS n, sum(f.amount) AS total
      FROM f LEFT JOIN supplier_registry s ON s.supplier_id = f.supplier_id
      GROUP BY s.category),
r AS (SELECT *, row_number() OVER (ORDER BY total DESC, category ASC NULLS LAST) AS rk FROM g),
o AS (SELECT CASE WHEN rk <= 5 THEN category ELSE 'Otros' END AS category, rk <= 5 AS kept,
             sum(n) AS n, sum(total) AS total
      FROM r GROUP BY 1, 2)
SELECT category, CAST(n AS BIGINT) AS n, CAST(total AS DECIMAL(25,2)) AS total,
       CAST(total AS DOUBLE) / (SELECT CAST(sum(total) AS DOUBLE) FROM g) AS share
FROM o ORDER BY total DESC
"""

LEDGER_DRILLDOWN_SQL = f"""
WITH f AS (SELECT * FROM {_FILTER_SQL})
SELECT m.movement_id, m.movement_date, m.movement_type,
       CASE m.movement_type WHEN 'INGRESO' THEN d.name WHEN 'EGRESO' THEN s.name END
         AS party_name,
       m.amount, m.account_no, a.account_name
FROM f m
JOIN account_chart a ON a.account_no = m.account_no
LEFT JOIN donor_registry d ON d.donor_id = m.donor_id AND m.movement_type = 'INGRESO'
LEFT JOIN supplier_registry s ON s.supplier_id = m.supplier_id AND m.movement_type = 'EGRESO'
ORDER BY m.movement_date DESC, m.movement_id DESC
"""
