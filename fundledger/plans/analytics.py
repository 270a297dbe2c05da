"""Analyses of the ledger and the party registries.

Per-donor work is aggregated per donor (or per donor and month) before any
join or window, so a donor that gives a third of all rows turns into one
row per month at most before anything is shuffled by donor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundledger.functions.parsing import as_double_ratio, digits_only, month_start
from fundledger.operators.components import connected_components, star_edges
from fundledger.operators.ordering import positions, running_sum
from fundledger.schemas import EXPENSE, INCOME, SUM_MONEY


def _income(ledger: DataFrame) -> DataFrame:
    return ledger.filter((F.col("movement_type") == INCOME) & F.col("donor_id").isNotNull())


def _side_sum(kind: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("movement_type") == kind, F.col("amount"))),
                      F.lit(0)).cast(SUM_MONEY)


def income_statement_monthly(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per month and account type (as stored; NULL for unknown accounts):
    rows, income and expense."""
    chart = accounts.select("account_no", "account_type")
    return (ledger.join(chart, "account_no", "left")
            .groupBy(month_start("movement_date").alias("month"), "account_type")
            .agg(F.count(F.lit(1)).alias("n"), _side_sum(INCOME).alias("income"),
                 _side_sum(EXPENSE).alias("expense")))


def donor_giving_summary(ledger: DataFrame) -> DataFrame:
    """Lifetime giving per donor: count, total, first and last gift, span
    and mean gap between gifts (NULL for a single gift)."""
    g = (_income(ledger).groupBy("donor_id")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast(SUM_MONEY).alias("total"),
              F.min("movement_date").alias("first_date"),
              F.max("movement_date").alias("last_date")))
    span = F.datediff("last_date", "first_date")
    return g.select("donor_id", "n", "total", "first_date", "last_date",
                    span.cast("int").alias("span_days"),
                    F.when(F.col("n") > 1, span.cast("double") / (F.col("n") - 1))
                    .alias("mean_gap_days"))


def income_by_country_type(ledger: DataFrame, donors: DataFrame) -> DataFrame:
    """Income by donor country and type, with subtotals and a grand total
    (a cube). Income is summed per donor first, so the join and the cube
    see one row per donor."""
    per_donor = (ledger.filter(F.col("movement_type") == INCOME).groupBy("donor_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))
    attrs = donors.select("donor_id", "country", "donor_type")
    rows = per_donor.join(attrs, "donor_id", "left")
    cube = (rows.cube("country", "donor_type")
            .agg(F.sum("n").cast("long").alias("n"), F.sum("total").cast(SUM_MONEY).alias("total"),
                 F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "both").when(F.col("_g") == 1, "country")
              .when(F.col("_g") == 2, "donor_type").otherwise("total"))
    return cube.select(level.alias("level"), "country", "donor_type", "n", "total")


def recurring_donor_gaps(status: DataFrame, ledger: DataFrame,
                         start_month=dt.date(2025, 1, 1),
                         end_month=dt.date(2025, 6, 1)) -> DataFrame:
    """Active monthly donors that skipped months of giving in a period."""
    start, end = F.lit(start_month).cast("date"), F.lit(end_month).cast("date")
    n_months = (F.months_between(end, start).cast("int") + 1)
    monthly = (status.filter(F.col("is_current") & (F.col("active") == F.lit(True))
                             & (F.col("frequency") == "Mensual"))
               .select("donor_id").distinct())
    income = _income(ledger)
    given = (income.filter((F.col("movement_date") >= start)
                           & (F.col("movement_date") < F.add_months(end, 1)))
             .groupBy("donor_id")
             .agg(F.count_distinct(month_start("movement_date")).alias("_months")))
    last = income.groupBy("donor_id").agg(F.max("movement_date").alias("last_date"))
    return (monthly.join(given, "donor_id", "left").join(last, "donor_id", "left")
            .select("donor_id",
                    (n_months - F.coalesce("_months", F.lit(0))).cast("int")
                    .alias("missing_months"), "last_date")
            .filter(F.col("missing_months") >= 1))


def donor_retention_cohorts(ledger: DataFrame) -> DataFrame:
    """Donors first giving in a month (cohort) who give in each later month."""
    active = (_income(ledger).select("donor_id", month_start("movement_date").alias("month"))
              .distinct())
    cohort = active.groupBy("donor_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    return (active.join(cohort, "donor_id")
            .groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("n_donors"))
            .join(sizes, "cohort_month"))


def running_cash_balance(ledger: DataFrame) -> DataFrame:
    """Daily income, expense, net and the running balance over all days."""
    daily = (ledger.filter(F.col("movement_type").isin(INCOME, EXPENSE))
             .groupBy("movement_date")
             .agg(_side_sum(INCOME).alias("income"), _side_sum(EXPENSE).alias("expense"))
             .withColumn("net", (F.col("income") - F.col("expense")).cast(SUM_MONEY)))
    out = running_sum(daily, ["movement_date"], "net", "balance")
    return (out.select("movement_date", "income", "expense", "net",
                       F.col("balance").cast("decimal(38,2)").alias("balance"))
            .orderBy("movement_date"))


def account_book(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account's movements in date order, numbered, with its running balance.

    Balances at the start of each day come from daily totals per account, so that only the
    movements of one account and day are ordered together, however busy the account.
    """
    money = "decimal(38,2)"
    def side(kind: str) -> F.Column:
        return F.when(F.col("movement_type") == kind, F.col("amount")).otherwise(0).cast("decimal(15,2)")

    lines = ledger.select("account_no", "movement_id", "movement_date", "concept",
                          side(INCOME).alias("income"), side(EXPENSE).alias("expense"))
    net = (F.col("income") - F.col("expense")).cast(money)
    day = ["account_no", "movement_date"]
    earlier = Window.partitionBy("account_no").orderBy("movement_date").rowsBetween(
        Window.unboundedPreceding, -1)
    before = (lines.groupBy(*day).agg(F.count(F.lit(1)).alias("n"), F.sum(net).cast(money).alias("net"))
              .select(F.col("account_no").alias("_account"), F.col("movement_date").alias("_day"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n"),
                      F.coalesce(F.sum("net").over(earlier), F.lit(0)).cast(money).alias("_balance")))
    within = Window.partitionBy(*day).orderBy("movement_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = lines.withColumn("_k", F.row_number().over(within)).withColumn("_sum", F.sum(net).over(within))
    names = accounts.select("account_no", "account_name")
    return (ranked.join(before, ranked["account_no"].eqNullSafe(before["_account"])
                        & ranked["movement_date"].eqNullSafe(before["_day"]))
            .join(names, "account_no", "left")
            .select("account_no", (F.col("_n") + F.col("_k")).cast("long").alias("entry_no"),
                    "account_name", "movement_id", "movement_date", "concept", "income", "expense",
                    (F.col("_balance") + F.col("_sum")).cast(money).alias("balance")))


def movement_fingerprint_collisions(ledger: DataFrame) -> DataFrame:
    """Stored movements sharing the load fingerprint (date, amount, account,
    type); ``n_parties`` counts the distinct counterparties among them."""
    return (ledger.groupBy("movement_date", "amount", "account_no", "movement_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct(F.coalesce("donor_id", "supplier_id")).alias("n_parties"))
            .filter(F.col("n") > 1))


def party_tax_id_conflicts(donor_tax: DataFrame, supplier_tax: DataFrame) -> DataFrame:
    """Tax ids (digits only) recorded for more than one party."""
    ids = (donor_tax.select(F.col("donor_id").alias("party"), "tax_id")
           .unionByName(supplier_tax.select(F.col("supplier_id").alias("party"), "tax_id"))
           .select("party", digits_only("tax_id").alias("tax_digits"))
           .filter(F.col("tax_digits").isNotNull() & F.col("party").isNotNull())
           .distinct())
    return (ids.groupBy("tax_digits")
            .agg(F.count(F.lit(1)).alias("n_parties"),
                 F.sort_array(F.collect_list("party")).alias("parties"))
            .filter(F.col("n_parties") > 1))


def donor_entity_resolution(donors: DataFrame, donor_tax: DataFrame) -> DataFrame:
    """Clusters of donor records linked, transitively, by a shared email
    (trimmed, lower-case) or tax id (digits only)."""
    ids = donors.select(F.col("donor_id").alias("vertex")).filter(F.col("vertex").isNotNull()) \
        .distinct()
    email = (donors.select(F.col("donor_id").alias("vertex"),
                           F.lower(F.trim("email")).alias("key"))
             .filter(F.col("key").isNotNull() & (F.col("key") != "")))
    tax = (donor_tax.select(F.col("donor_id").alias("vertex"),
                            digits_only("tax_id").alias("key"))
           .filter(F.col("key").isNotNull())
           .join(ids, "vertex", "left_semi"))
    memberships = (email.withColumn("kind", F.lit("email"))
                   .unionByName(tax.withColumn("kind", F.lit("tax")))
                   .select("vertex", F.concat_ws(":", "kind", "key").alias("group"))
                   .distinct())
    edges = star_edges(memberships, "vertex", "group")
    comp = connected_components(ids, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("vertex").alias("donor_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))


def duplicate_payment_candidates(ledger: DataFrame, days: int = 3) -> DataFrame:
    """Pairs of expense movements to one supplier for one amount at most
    ``days`` apart.

    The date range becomes an equi-join key: dates fall into buckets of
    ``days + 1`` days, and each row meets only rows of its own and the two
    neighbouring buckets, so a supplier paid the same amount every month
    is not compared with every one of its payments.
    """
    width = days + 1
    pay = (ledger.filter((F.col("movement_type") == EXPENSE) & F.col("supplier_id").isNotNull())
           .select("supplier_id", "amount", "movement_id", "movement_date",
                   F.floor(F.datediff("movement_date", F.lit("1970-01-01").cast("date"))
                           / width).alias("bucket")))
    a = pay.select("supplier_id", "amount", F.col("movement_id").alias("movement_id_a"),
                   F.col("movement_date").alias("date_a"), "bucket")
    b = (pay.select(F.col("supplier_id").alias("s_b"), F.col("amount").alias("amount_b"),
                    F.col("movement_id").alias("movement_id_b"),
                    F.col("movement_date").alias("date_b"),
                    F.explode(F.array(F.col("bucket") - 1, F.col("bucket"),
                                      F.col("bucket") + 1)).alias("bucket_b")))
    cond = ((a["supplier_id"] == b["s_b"]) & (a["amount"] == b["amount_b"])
            & (a["bucket"] == b["bucket_b"]) & (a["movement_id_a"] < b["movement_id_b"]))
    gap = F.abs(F.datediff("date_a", "date_b"))
    return (a.join(b, cond).filter(gap <= days)
            .select("supplier_id", "amount", "movement_id_a", "movement_id_b",
                    gap.cast("int").alias("days_apart")))


def payment_outliers(ledger: DataFrame, min_n: int = 5, factor: float = 10) -> DataFrame:
    """Expense rows at least ``factor`` times their supplier's median
    payment, for suppliers with at least ``min_n`` payments.

    The exact median comes from each row's position among its supplier's
    payments (range-partitioned, so a large supplier spans several tasks);
    only the one or two middle rows per supplier are kept and averaged. The
    ratio to a median of 0 is NULL.
    """
    pay = ledger.filter((F.col("movement_type") == EXPENSE) & F.col("supplier_id").isNotNull()) \
        .select("movement_id", "supplier_id", "amount")
    counts = pay.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") >= min_n)
    ranked = positions(pay.join(counts, "supplier_id", "left_semi"), ["amount", "movement_id"], "_pos",
                       groups=["supplier_id"])
    mids = (ranked.join(counts, "supplier_id")
            .filter((F.col("_pos") == F.floor((F.col("_n") + 1) / 2))
                    | (F.col("_pos") == F.floor(F.col("_n") / 2) + 1))
            .groupBy("supplier_id").agg(F.avg(F.col("amount").cast("double")).alias("median")))
    return (pay.join(mids, "supplier_id")
            .filter(F.col("amount").cast("double") >= factor * F.col("median"))
            .select("movement_id", "supplier_id", "amount", "median",
                    F.try_divide(F.col("amount").cast("double"), F.col("median")).alias("ratio")))


def supplier_spend_trend(ledger: DataFrame, suppliers: DataFrame,
                         as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Spending per supplier category and month against the same month a year
    before, to follow cost drift.

    Spending without a registered supplier or category has category NULL. A
    month that was over at ``as_of`` also has a row if only the year before
    had spending; one that was not has no change yet.
    """
    by_supplier = (ledger.filter(F.col("movement_type") == EXPENSE)
                   .groupBy("supplier_id", F.trunc("movement_date", "MM").alias("month"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))
    spent = (by_supplier.join(suppliers.select("supplier_id", "category"), "supplier_id", "left")
             .groupBy("category", "month").agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                                               F.lit(None).cast(SUM_MONEY).alias("previous")))
    over = F.add_months("month", 1) <= F.lit(as_of)
    before = spent.select("category", F.add_months("month", 12).alias("month"),
                          F.lit(None).cast("long").alias("n"), F.lit(None).cast(SUM_MONEY).alias("total"),
                          F.col("total").alias("previous"))
    both = (spent.unionByName(before).groupBy("category", "month")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                 F.sum("previous").alias("previous"))
            .filter(F.col("n").isNotNull() | over))
    total = F.coalesce("total", F.lit(0)).cast(SUM_MONEY)
    change = F.when(over, total - F.col("previous")).cast(SUM_MONEY)
    return both.select("category", "month", F.coalesce("n", F.lit(0)).alias("n"), total.alias("total"),
                       F.col("previous").cast(SUM_MONEY).alias("previous"), change.alias("change"),
                       F.try_divide(change.cast("double"), F.col("previous").cast("double"))
                       .alias("change_rate"))


SUPPLIER_SPEND_TREND_SQL = """
WITH s AS (
  SELECT p.category, CAST(date_trunc('month', movement_date) AS DATE) AS month, count(*) AS n,
         sum(amount) AS total
  FROM ledger_entries m LEFT JOIN supplier_registry p ON p.supplier_id = m.supplier_id
  WHERE movement_type = 'EGRESO' GROUP BY 1, 2),
k AS (SELECT category, month FROM s
      UNION SELECT category, CAST(month + INTERVAL 1 YEAR AS DATE) FROM s
      WHERE month + INTERVAL 13 MONTH <= DATE '2025-07-01'),
j AS (
  SELECT k.category, k.month, coalesce(a.n, 0) AS n, coalesce(a.total, 0) AS total,
         b.total AS previous, k.month + INTERVAL 1 MONTH <= DATE '2025-07-01' AS done
  FROM k LEFT JOIN s a ON a.category IS NOT DISTINCT FROM k.category AND a.month = k.month
  LEFT JOIN s b ON b.category IS NOT DISTINCT FROM k.category
    AND b.month = k.month - INTERVAL 1 YEAR)
SELECT category, month, n, CAST(total AS DECIMAL(25,2)) AS total,
       CAST(previous AS DECIMAL(25,2)) AS previous,
       CASE WHEN done THEN CAST(total - previous AS DECIMAL(25,2)) END AS change,
       CASE WHEN done AND previous <> 0
            THEN CAST(total - previous AS DOUBLE) / CAST(previous AS DOUBLE) END AS change_rate
FROM j
"""

INCOME_STATEMENT_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', m.movement_date) AS DATE) AS month, a.account_type,
       count(*) AS n,
       CAST(coalesce(sum(m.amount) FILTER (WHERE m.movement_type = 'INGRESO'), 0)
            AS DECIMAL(25,2)) AS income,
       CAST(coalesce(sum(m.amount) FILTER (WHERE m.movement_type = 'EGRESO'), 0)
            AS DECIMAL(25,2)) AS expense
FROM ledger_entries m LEFT JOIN account_chart a ON a.account_no = m.account_no
GROUP BY 1, 2
"""

DONOR_GIVING_SUMMARY_SQL = """
SELECT donor_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(25,2)) AS total,
       min(movement_date) AS first_date, max(movement_date) AS last_date,
       CAST(max(movement_date) - min(movement_date) AS INTEGER) AS span_days,
       CASE WHEN count(*) > 1
            THEN CAST(max(movement_date) - min(movement_date) AS DOUBLE) / (count(*) - 1)
       END AS mean_gap_days
FROM ledger_entries WHERE movement_type = 'INGRESO' AND donor_id IS NOT NULL
GROUP BY donor_id
"""

INCOME_BY_COUNTRY_TYPE_SQL = """
SELECT CASE grouping(d.country, d.donor_type) WHEN 0 THEN 'both' WHEN 1 THEN 'country'
            WHEN 2 THEN 'donor_type' ELSE 'total' END AS level,
       d.country, d.donor_type, count(*) AS n, CAST(sum(m.amount) AS DECIMAL(25,2)) AS total
FROM ledger_entries m LEFT JOIN donor_registry d ON d.donor_id = m.donor_id
WHERE m.movement_type = 'INGRESO'
GROUP BY CUBE (d.country, d.donor_type)
"""

RECURRING_DONOR_GAPS_SQL = """
WITH monthly AS (SELECT DISTINCT donor_id FROM donor_status_log
                 WHERE is_current AND active AND frequency = 'Mensual'),
inc AS (SELECT * FROM ledger_entries WHERE movement_type = 'INGRESO' AND donor_id IS NOT NULL),
given AS (SELECT donor_id, count(DISTINCT date_trunc('month', movement_date)) AS months
          FROM inc WHERE movement_date >= DATE '2025-01-01' AND movement_date < DATE '2025-07-01'
          GROUP BY 1),
last AS (SELECT donor_id, max(movement_date) AS last_date FROM inc GROUP BY 1)
SELECT m.donor_id, CAST(6 - coalesce(g.months, 0) AS INTEGER) AS missing_months, l.last_date
FROM monthly m LEFT JOIN given g USING (donor_id) LEFT JOIN last l USING (donor_id)
WHERE 6 - coalesce(g.months, 0) >= 1
"""

DONOR_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT donor_id, CAST(date_trunc('month', movement_date) AS DATE) AS month
           FROM ledger_entries WHERE movement_type = 'INGRESO' AND donor_id IS NOT NULL),
c AS (SELECT donor_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS n_donors, s.cohort_size
FROM a JOIN c USING (donor_id) JOIN s USING (cohort_month)
GROUP BY 1, 2, 4
"""

RUNNING_CASH_BALANCE_SQL = """
WITH d AS (
  SELECT movement_date,
         CAST(coalesce(sum(amount) FILTER (WHERE movement_type = 'INGRESO'), 0)
              AS DECIMAL(25,2)) AS income,
         CAST(coalesce(sum(amount) FILTER (WHERE movement_type = 'EGRESO'), 0)
              AS DECIMAL(25,2)) AS expense
  FROM ledger_entries WHERE movement_type IN ('INGRESO', 'EGRESO') GROUP BY 1)
SELECT movement_date, income, expense, CAST(income - expense AS DECIMAL(25,2)) AS net,
       CAST(sum(income - expense) OVER (ORDER BY movement_date) AS DECIMAL(38,2)) AS balance
FROM d ORDER BY movement_date
"""

MOVEMENT_FINGERPRINT_COLLISIONS_SQL = """
SELECT movement_date, amount, account_no, movement_type, count(*) AS n,
       count(DISTINCT coalesce(donor_id, supplier_id)) AS n_parties
FROM ledger_entries GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

PARTY_TAX_ID_CONFLICTS_SQL = """
WITH ids AS (
  SELECT DISTINCT party, regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_digits FROM (
    SELECT donor_id AS party, tax_id FROM donor_tax_records
    UNION ALL SELECT supplier_id, tax_id FROM supplier_tax_records)
  WHERE tax_id IS NOT NULL AND party IS NOT NULL)
SELECT tax_digits, count(*) AS n_parties, list_sort(list(party)) AS parties
FROM ids WHERE tax_digits <> '' GROUP BY 1 HAVING count(*) > 1
"""

DUPLICATE_PAYMENT_CANDIDATES_SQL = """
WITH p AS (SELECT * FROM ledger_entries WHERE movement_type = 'EGRESO' AND supplier_id IS NOT NULL)
SELECT a.supplier_id, a.amount, a.movement_id AS movement_id_a, b.movement_id AS movement_id_b,
       CAST(abs(a.movement_date - b.movement_date) AS INTEGER) AS days_apart
FROM p a JOIN p b ON a.supplier_id = b.supplier_id AND a.amount = b.amount
 AND a.movement_id < b.movement_id AND abs(a.movement_date - b.movement_date) <= 3
"""

PAYMENT_OUTLIERS_SQL = """
WITH p AS (SELECT * FROM ledger_entries WHERE movement_type = 'EGRESO' AND supplier_id IS NOT NULL),
m AS (SELECT supplier_id, median(CAST(amount AS DOUBLE)) AS median FROM p
      GROUP BY 1 HAVING count(*) >= 5)
SELECT p.movement_id, p.supplier_id, p.amount, m.median,
       CAST(p.amount AS DOUBLE) / m.median AS ratio
FROM p JOIN m USING (supplier_id) WHERE CAST(p.amount AS DOUBLE) >= 10 * m.median
"""


def donor_lybunt_sybunt(ledger: DataFrame, as_of=dt.date(2025, 7, 1)) -> DataFrame:
    """Donors to win back: ``LYBUNT`` gave in the year before ``as_of``'s
    year-long window but not in it ("last year but unfortunately not this
    year"), ``SYBUNT`` gave only earlier ("some year but ..."). Years are the
    365-day windows ending at ``as_of``. One row per such donor with its last
    gift, the total of the previous window and its lifetime total."""
    c = F.lit(as_of).cast("date")
    this_start, last_start = F.date_sub(c, 365), F.date_sub(c, 730)
    rows = _income(ledger).filter(F.col("movement_date") < c)
    per = (rows.groupBy("donor_id").agg(
        F.max("movement_date").alias("last_date"),
        F.sum(F.when(F.col("movement_date") >= this_start, F.col("amount"))).alias("_this"),
        F.sum(F.when((F.col("movement_date") >= last_start)
                     & (F.col("movement_date") < this_start), F.col("amount")))
        .cast(SUM_MONEY).alias("total_last_year"),
        F.count_if(F.col("movement_date") >= last_start).alias("_recent"),
        F.sum("amount").cast(SUM_MONEY).alias("total_lifetime")))
    segment = (F.when(F.col("total_last_year").isNotNull(), F.lit("LYBUNT"))
                .otherwise(F.lit("SYBUNT")))
    return (per.filter(F.col("_this").isNull())
            .select("donor_id", segment.alias("segment"), "last_date",
                    F.coalesce("total_last_year", F.lit(0)).cast(SUM_MONEY)
                    .alias("total_last_year"), "total_lifetime"))


def donor_upgrade_downgrade(ledger: DataFrame,
                            as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Each donor's giving per calendar year that was over at ``as_of`` against
    the year before:
    ``new`` (first year of giving), ``recovered`` (gave before, not the year
    before), ``upgraded``, ``same``, ``downgraded``, and ``lapsed`` for the
    year after a year of giving with none (up to the last such year).
    Year pairs are matched with a join on (donor, year - 1), not a window."""
    last_year = as_of.year - 1
    yearly = (_income(ledger).filter(F.year("movement_date") <= last_year)
              .groupBy("donor_id", F.year("movement_date").alias("year"))
              .agg(F.sum("amount").cast(SUM_MONEY).alias("total")))
    first = yearly.groupBy("donor_id").agg(F.min("year").alias("_first"))
    prev = yearly.select("donor_id", (F.col("year") + 1).alias("year"),
                         F.col("total").alias("prev_total"))
    given = (yearly.join(prev, ["donor_id", "year"], "left").join(first, "donor_id"))
    change = (F.when(F.col("year") == F.col("_first"), F.lit("new"))
               .when(F.col("prev_total").isNull(), F.lit("recovered"))
               .when(F.col("total") > F.col("prev_total"), F.lit("upgraded"))
               .when(F.col("total") == F.col("prev_total"), F.lit("same"))
               .otherwise(F.lit("downgraded")))
    given = given.select("year", "donor_id", "total", "prev_total", change.alias("change"))
    lapsed = (prev.join(yearly.select("donor_id", "year"), ["donor_id", "year"], "left_anti")
              .filter(F.col("year") <= last_year)
              .select("year", "donor_id", F.lit(0).cast(SUM_MONEY).alias("total"),
                      "prev_total", F.lit("lapsed").alias("change")))
    return given.unionByName(lapsed)


DONOR_LYBUNT_SYBUNT_SQL = """
WITH r AS (SELECT * FROM ledger_entries
           WHERE movement_type = 'INGRESO' AND donor_id IS NOT NULL
             AND movement_date < DATE '2025-07-01'),
p AS (
  SELECT donor_id, max(movement_date) AS last_date,
         sum(amount) FILTER (WHERE movement_date >= DATE '2025-07-01' - INTERVAL 365 DAY)
           AS this_total,
         sum(amount) FILTER (WHERE movement_date >= DATE '2025-07-01' - INTERVAL 730 DAY
                               AND movement_date < DATE '2025-07-01' - INTERVAL 365 DAY)
           AS last_total,
         sum(amount) AS lifetime
  FROM r GROUP BY donor_id)
SELECT donor_id, CASE WHEN last_total IS NOT NULL THEN 'LYBUNT' ELSE 'SYBUNT' END AS segment,
       CAST(last_date AS DATE) AS last_date,
       CAST(coalesce(last_total, 0) AS DECIMAL(25,2)) AS total_last_year,
       CAST(lifetime AS DECIMAL(25,2)) AS total_lifetime
FROM p WHERE this_total IS NULL
"""

DONOR_UPGRADE_DOWNGRADE_SQL = """
WITH y AS (
  SELECT donor_id, CAST(year(movement_date) AS INTEGER) AS year, sum(amount) AS total
  FROM ledger_entries WHERE movement_type = 'INGRESO' AND donor_id IS NOT NULL
    AND movement_date < DATE '2025-01-01'
  GROUP BY 1, 2),
f AS (SELECT donor_id, min(year) AS first_year FROM y GROUP BY 1)
SELECT y.year, y.donor_id, CAST(y.total AS DECIMAL(25,2)) AS total,
       CAST(p.total AS DECIMAL(25,2)) AS prev_total,
       CASE WHEN y.year = f.first_year THEN 'new'
            WHEN p.total IS NULL THEN 'recovered'
            WHEN y.total > p.total THEN 'upgraded'
            WHEN y.total = p.total THEN 'same'
            ELSE 'downgraded' END AS change
FROM y JOIN f USING (donor_id) LEFT JOIN y p ON p.donor_id = y.donor_id AND p.year = y.year - 1
UNION ALL
SELECT p.year + 1, p.donor_id, CAST(0 AS DECIMAL(25,2)), CAST(p.total AS DECIMAL(25,2)), 'lapsed'
FROM y p
WHERE NOT EXISTS (SELECT 1 FROM y n WHERE n.donor_id = p.donor_id AND n.year = p.year + 1)
  AND p.year + 1 <= 2024
"""


def budget_vs_actual(budget: DataFrame, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Planned and booked amounts per account and month, and since January of
    the same year. Movements count whatever their type; accounts outside the
    chart are kept without a name. The running sums see one row per month."""
    none = F.lit(0).cast(SUM_MONEY)
    planned = budget.select("account_no", month_start("month").alias("month"),
                            F.col("amount").alias("budget"), none.alias("actual"))
    booked = ledger.select("account_no", month_start("movement_date").alias("month"),
                           none.alias("budget"), F.col("amount").alias("actual"))
    so_far = Window.partitionBy("account_no", F.year("month")).orderBy("month")
    return (planned.unionByName(booked).groupBy("account_no", "month")
            .agg(F.sum("budget").cast(SUM_MONEY).alias("budget"),
                 F.sum("actual").cast(SUM_MONEY).alias("actual"))
            .withColumn("budget_ytd", F.sum("budget").over(so_far).cast(SUM_MONEY))
            .withColumn("actual_ytd", F.sum("actual").over(so_far).cast(SUM_MONEY))
            .join(accounts.select("account_no", "account_name", "account_type"),
                  "account_no", "left")
            .select("account_no", "month", "account_name", "account_type", "budget", "actual",
                    (F.col("actual") - F.col("budget")).cast(SUM_MONEY).alias("variance"),
                    as_double_ratio("actual", "budget").alias("used"),
                    "budget_ytd", "actual_ytd"))


BUDGET_VS_ACTUAL_SQL = """
WITH lines AS (
  SELECT account_no, date_trunc('month', month) AS month, amount AS budget, 0 AS actual
  FROM account_budget
  UNION ALL
  SELECT account_no, date_trunc('month', movement_date), 0, amount FROM ledger_entries),
m AS (SELECT account_no, month, sum(budget) AS budget, sum(actual) AS actual
      FROM lines GROUP BY ALL)
SELECT m.account_no, CAST(m.month AS DATE) AS month, c.account_name, c.account_type,
       CAST(m.budget AS DECIMAL(25,2)) AS budget, CAST(m.actual AS DECIMAL(25,2)) AS actual,
       CAST(m.actual - m.budget AS DECIMAL(25,2)) AS variance,
       CAST(m.actual AS DOUBLE) / nullif(CAST(m.budget AS DOUBLE), 0) AS used,
       CAST((SELECT sum(p.budget) FROM m p WHERE p.account_no = m.account_no
             AND year(p.month) = year(m.month) AND p.month <= m.month) AS DECIMAL(25,2)),
       CAST((SELECT sum(p.actual) FROM m p WHERE p.account_no = m.account_no
             AND year(p.month) = year(m.month) AND p.month <= m.month) AS DECIMAL(25,2))
FROM m LEFT JOIN account_chart c ON c.account_no = m.account_no
"""


def donor_annual_receipts(ledger: DataFrame, tax: DataFrame, donors: DataFrame) -> DataFrame:
    """A receipt per calendar year of giving for each donor with a tax record.
    ``ready`` is false where the legal name or the tax id is missing. Gifts are
    summed per donor and year before the joins."""
    yearly = (_income(ledger).groupBy("donor_id", F.year("movement_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("n_gifts"),
                   F.sum("amount").cast(SUM_MONEY).alias("total"),
                   F.min("movement_date").alias("first_date"),
                   F.max("movement_date").alias("last_date")))
    return (yearly.join(tax, "donor_id").join(donors.select("donor_id", "name"), "donor_id", "left")
            .withColumn("legal_name", F.coalesce("legal_name", "name"))
            .withColumn("tax_id", digits_only("tax_id"))
            .select("donor_id", "year", "legal_name", "taxpayer_type", "tax_id", "n_gifts",
                    "total", "first_date", "last_date",
                    (F.col("legal_name").isNotNull() & F.col("tax_id").isNotNull()).alias("ready")))


DONOR_ANNUAL_RECEIPTS_SQL = """
SELECT l.donor_id, CAST(year(l.movement_date) AS INTEGER) AS year,
       coalesce(t.legal_name, d.name) AS legal_name, t.taxpayer_type,
       nullif(regexp_replace(t.tax_id, '[^0-9]', '', 'g'), '') AS tax_id,
       count(*) AS n_gifts, CAST(sum(l.amount) AS DECIMAL(25,2)) AS total,
       min(l.movement_date) AS first_date, max(l.movement_date) AS last_date,
       coalesce(t.legal_name, d.name) IS NOT NULL
         AND coalesce(regexp_replace(t.tax_id, '[^0-9]', '', 'g'), '') <> '' AS ready
FROM ledger_entries l JOIN donor_tax_records t ON t.donor_id = l.donor_id
LEFT JOIN donor_registry d ON d.donor_id = l.donor_id
WHERE l.movement_type = 'INGRESO'
GROUP BY l.donor_id, year(l.movement_date), t.legal_name, d.name, t.taxpayer_type, t.tax_id
"""


def review_deactivation_requests(requests: DataFrame, donors: DataFrame, status: DataFrame,
                                 ledger: DataFrame) -> DataFrame:
    """The donor's class on the day of each deactivation request, for staff to
    check before the requests are applied. Unregistered donors have none. Only
    requested donors' status and ledger rows are aggregated."""
    asked = requests.filter("request_kind = 'deactivate'").select(
        "request_id", F.col("party_id").alias("donor_id"), F.to_date("requested_at").alias("as_of"))
    wanted = asked.select("donor_id").distinct()
    known = donors.join(wanted, "donor_id", "left_semi").select("donor_id").distinct()
    inactive = (status.filter("is_current AND NOT active").join(wanted, "donor_id", "left_semi")
                .select("donor_id").distinct())
    income = (_income(ledger).join(wanted, "donor_id", "left_semi")
              .groupBy("donor_id").agg(F.max("movement_date").alias("last_income")))
    label = (F.when(F.col("known").isNull(), F.lit(None))
             .when(F.col("inactive"), "Inactivo")
             .when(F.col("last_income").isNull(), "Prospecto")
             .when(F.col("last_income") >= F.date_sub("as_of", 180), "Activo Comprometido")
             .when(F.col("last_income") >= F.date_sub("as_of", 365), "Activo con Seguimiento")
             .otherwise("Activo Dormido"))
    return (asked.join(known.withColumn("known", F.lit(True)), "donor_id", "left")
            .join(inactive.withColumn("inactive", F.lit(True)), "donor_id", "left")
            .join(income, "donor_id", "left")
            .select("request_id", "donor_id", "last_income", label.alias("classification")))


REVIEW_DEACTIVATION_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id, party_id AS donor_id, CAST(requested_at AS DATE) AS as_of,
         (SELECT max(movement_date) FROM ledger_entries l
          WHERE l.donor_id = party_id AND movement_type = 'INGRESO') AS last_income
  FROM admin_requests WHERE request_kind = 'deactivate')
SELECT request_id, donor_id, last_income,
       CASE WHEN donor_id IS NULL OR NOT EXISTS (
              SELECT 1 FROM donor_registry d WHERE d.donor_id = r.donor_id) THEN NULL
            WHEN EXISTS (SELECT 1 FROM donor_status_log s WHERE s.donor_id = r.donor_id
                         AND s.is_current AND NOT s.active) THEN 'Inactivo'
            WHEN last_income IS NULL THEN 'Prospecto'
            WHEN last_income >= as_of - INTERVAL 180 DAY THEN 'Activo Comprometido'
            WHEN last_income >= as_of - INTERVAL 365 DAY THEN 'Activo con Seguimiento'
            ELSE 'Activo Dormido' END AS classification
FROM r
"""


ACCOUNT_BOOK_SQL = """
WITH lines AS (
    SELECT *, CASE WHEN movement_type = 'INGRESO' THEN amount ELSE 0 END AS income,
           CASE WHEN movement_type = 'EGRESO' THEN amount ELSE 0 END AS expense
    FROM ledger_entries)
SELECT l.account_no, row_number() OVER book AS entry_no, account_name, movement_id, movement_date,
       concept, income, expense, sum(income - expense) OVER book AS balance
FROM lines l LEFT JOIN account_chart c ON c.account_no = l.account_no
WINDOW book AS (PARTITION BY l.account_no ORDER BY movement_date, movement_id ROWS UNBOUNDED PRECEDING)
"""
