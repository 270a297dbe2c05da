"""Ledger rules as table-wide validations.

A stored table cannot refuse a bad write the way a database constraint
does, so each rule is a job that reports the rows breaking it. As in SQL, a
check fails only when its condition is false: NULL passes. Every check is a
single scan of its table (filters, or one aggregate by key); references are
anti joins against the parent's key column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.schemas import EXPENSE, INCOME, TABLE_KEYS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _key_text(table: str) -> F.Column:
    return F.col(TABLE_KEYS[table]).cast("string")


# Columns that must be present, per table, besides the key.
REQUIRED = {
    "account_chart": ["account_no", "account_name", "account_type"],
    "donor_registry": ["donor_id", "name"],
    "donor_status_log": ["status_id", "donor_id", "valid_from", "active", "is_current"],
    "donor_tax_records": ["donor_id"],
    "supplier_registry": ["supplier_id", "name"],
    "supplier_tax_records": ["supplier_id"],
    "ledger_entries": ["movement_id", "movement_type", "account_no", "movement_date",
                       "amount"],
    "ledger_audit": ["audit_id", "action", "changed_at"],
}

# Longest text allowed per column name, in characters after trailing spaces.
WIDTHS = {
    "donor_id": 20, "supplier_id": 20, "account_no": 10, "name": 200, "contact": 200,
    "legal_name": 200, "account_name": 200, "email": 150, "phone": 50, "donor_type": 50,
    "frequency": 50, "country": 100, "city": 100, "category": 100, "taxpayer_type": 100,
    "tax_id": 20, "account_type": 50, "movement_type": 10, "action": 10, "user_name": 100,
}

MOVEMENT_TYPES = [INCOME, EXPENSE]
ACCOUNT_TYPES = ["Ingresos", "Gastos", "Activos", "Pasivos", "Patrimonio",
                 "Resultados financieros netos"]

# (child table, column, parent table, parent key)
REFERENCES = [
    ("donor_status_log", "donor_id", "donor_registry", "donor_id"),
    ("donor_tax_records", "donor_id", "donor_registry", "donor_id"),
    ("ledger_entries", "donor_id", "donor_registry", "donor_id"),
    ("supplier_tax_records", "supplier_id", "supplier_registry", "supplier_id"),
    ("ledger_entries", "supplier_id", "supplier_registry", "supplier_id"),
    ("ledger_entries", "account_no", "account_chart", "account_no"),
]


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, and one row per table whose
    key is NULL somewhere (``row_key`` NULL); ``n`` counts the rows."""
    out = []
    for name, df in tables.items():
        key = TABLE_KEYS[name]
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        out.append(counts.filter(F.col(key).isNull() | (F.col("n") > 1))
                   .select(F.lit(name).alias("table_name"),
                           F.col(key).cast("string").alias("row_key"), "n"))
    return _union(out)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, row and required column that is NULL, found in
    one pass over each table."""
    out = []
    for name, df in tables.items():
        cols = REQUIRED[name]
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c))
                                            for c in cols]))
        cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        out.append(df.filter(cond)
                   .select(F.lit(name).alias("table_name"),
                           F.explode(missing).alias("column_name"),
                           _key_text(name).alias("row_key")))
    return _union(out)


def check_widths(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its column's limit (trailing spaces not counted)."""
    out = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c in WIDTHS]
        if not cols:
            continue
        lengths = {c: F.length(F.rtrim(F.col(c))) for c in cols}
        over = F.array_compact(F.array(*[
            F.when(lengths[c] > WIDTHS[c],
                   F.struct(F.lit(c).alias("column_name"), lengths[c].alias("length")))
            for c in cols]))
        cond = reduce(lambda a, b: a | b, [lengths[c] > WIDTHS[c] for c in cols])
        out.append(df.filter(cond)
                   .select(F.lit(name).alias("table_name"), _key_text(name).alias("row_key"),
                           F.explode(over).alias("o"))
                   .select("table_name", "o.column_name", "row_key",
                           F.col("o.length").cast("int").alias("length")))
    return _union(out)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """References to donors, suppliers or accounts that do not exist."""
    out = []
    for child, col, parent, pkey in REFERENCES:
        keys = tables[parent].select(F.col(pkey).alias("_ref")).distinct()
        refs = tables[child].filter(F.col(col).isNotNull())
        orphans = refs.join(keys, refs[col] == keys["_ref"], "left_anti")
        out.append(orphans.select(F.lit(child).alias("table_name"),
                                  F.lit(col).alias("column_name"),
                                  _key_text(child).alias("row_key"),
                                  F.col(col).alias("missing_value")))
    return _union(out)


def check_domains(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Movement types and account types outside their exact allowed values."""
    bad_type = ledger.filter(~F.col("movement_type").isin(MOVEMENT_TYPES)).select(
        F.lit("ledger_entries").alias("table_name"),
        F.col("movement_id").cast("string").alias("row_key"),
        F.col("movement_type").alias("value"))
    bad_account = accounts.filter(~F.col("account_type").isin(ACCOUNT_TYPES)).select(
        F.lit("account_chart").alias("table_name"),
        F.col("account_no").cast("string").alias("row_key"),
        F.col("account_type").alias("value"))
    return bad_type.unionByName(bad_account)


def check_counterparty(ledger: DataFrame) -> DataFrame:
    """Income must name a donor and no supplier; expense the reverse."""
    t, d, s = F.col("movement_type"), F.col("donor_id"), F.col("supplier_id")
    ok = (((t == INCOME) & d.isNotNull() & s.isNull())
          | ((t == EXPENSE) & s.isNotNull() & d.isNull()))
    return (ledger.filter(t.isNotNull() & ~ok)
            .select("movement_id", "movement_type", "donor_id", "supplier_id"))


def check_account_direction(ledger: DataFrame) -> DataFrame:
    """Class 4 accounts take income only, class 5 expense only, classes 1,
    2, 3 and 6 both; any other class fails."""
    cls = F.substring(F.col("account_no"), 1, 1)
    t = F.col("movement_type")
    ok = (cls.isin("1", "2", "3", "6")
          | ((cls == "4") & (t == INCOME))
          | ((cls == "5") & (t == EXPENSE)))
    return (ledger.filter(F.col("account_no").isNotNull() & t.isNotNull() & ~ok)
            .select("movement_id", "movement_type", "account_no"))


def check_positive_amount(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("amount") <= 0).select("movement_id", "amount")


def check_status_dates(status: DataFrame) -> DataFrame:
    return (status.filter(F.col("valid_to") < F.col("valid_from"))
            .select("status_id", "donor_id", "valid_from", "valid_to"))


def check_current_is_open(status: DataFrame) -> DataFrame:
    return (status.filter(F.col("is_current") & F.col("valid_to").isNotNull())
            .select("status_id", "donor_id", "valid_to"))


def check_single_current(status: DataFrame) -> DataFrame:
    """Donors with more than one current row, and the row to keep (the
    smallest status id)."""
    current = status.filter(F.col("is_current"))
    return (current.groupBy("donor_id")
            .agg(F.count(F.lit(1)).alias("n_current"),
                 F.min("status_id").alias("keep_status_id"))
            .filter(F.col("n_current") > 1))


def _row_rules(name: str, df: DataFrame) -> list[tuple[str, F.Column]]:
    """The rules a single row of ``name`` can break, as failure conditions
    (NULL counts as passing)."""
    rules = [("check_not_null", reduce(lambda a, b: a | b,
                                       [F.col(c).isNull() for c in REQUIRED[name]]))]
    widths = [F.length(F.rtrim(F.col(c))) > WIDTHS[c] for c in df.columns if c in WIDTHS]
    if widths:
        rules.append(("check_widths", reduce(lambda a, b: a | b, widths)))
    if name == "account_chart":
        rules.append(("check_domains", ~F.col("account_type").isin(ACCOUNT_TYPES)))
    if name == "ledger_entries":
        t, d, s = F.col("movement_type"), F.col("donor_id"), F.col("supplier_id")
        cls = F.substring(F.col("account_no"), 1, 1)
        rules += [
            ("check_domains", ~t.isin(MOVEMENT_TYPES)),
            ("check_counterparty", t.isNotNull() & ~(((t == INCOME) & d.isNotNull() & s.isNull())
                                                     | ((t == EXPENSE) & s.isNotNull()
                                                        & d.isNull()))),
            ("check_account_direction",
             F.col("account_no").isNotNull() & t.isNotNull()
             & ~(cls.isin("1", "2", "3", "6") | ((cls == "4") & (t == INCOME))
                 | ((cls == "5") & (t == EXPENSE)))),
            ("check_positive_amount", F.col("amount") <= 0),
        ]
    if name == "donor_status_log":
        rules += [("check_status_dates", F.col("valid_to") < F.col("valid_from")),
                  ("check_current_is_open", F.col("is_current") & F.col("valid_to").isNotNull())]
    return rules


def row_rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row-level rule violation, each table scanned once."""
    out = []
    for name, df in tables.items():
        rules = _row_rules(name, df)
        failed = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r))
                                           for r, c in rules]))
        out.append(df.select(F.lit(name).alias("table_name"), F.explode(failed).alias("rule"),
                             _key_text(name).alias("row_key")))
    return _union(out)


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every rule as (table_name, rule, row_key).

    Row-level rules are checked in one scan per table; keys, references and
    the single-current rule each need an aggregate or an anti join.
    """
    status = tables["donor_status_log"]

    def tag(df: DataFrame, rule: str, table=None, key: str = "row_key") -> DataFrame:
        name = F.lit(table) if table else F.col("table_name")
        return df.select(name.alias("table_name"), F.lit(rule).alias("rule"),
                         F.col(key).cast("string").alias("row_key"))

    parts = [
        row_rule_violations(tables),
        tag(check_primary_keys(tables), "check_primary_keys"),
        tag(check_foreign_keys(tables), "check_foreign_keys"),
        tag(check_single_current(status), "check_single_current", "donor_status_log",
            "donor_id"),
    ]
    return _union(parts).distinct()


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(name).alias("table_name"), "n_rows")
                   for name, df in tables.items()])


CHECK_COUNTERPARTY_SQL = """
SELECT movement_id, movement_type, donor_id, supplier_id FROM ledger_entries
WHERE movement_type IS NOT NULL
  AND NOT coalesce((movement_type = 'INGRESO' AND donor_id IS NOT NULL AND supplier_id IS NULL)
                OR (movement_type = 'EGRESO' AND supplier_id IS NOT NULL AND donor_id IS NULL),
                   false)
"""

CHECK_ACCOUNT_DIRECTION_SQL = """
SELECT movement_id, movement_type, account_no FROM ledger_entries
WHERE account_no IS NOT NULL AND movement_type IS NOT NULL
  AND NOT (substr(account_no, 1, 1) IN ('1', '2', '3', '6')
           OR (substr(account_no, 1, 1) = '4' AND movement_type = 'INGRESO')
           OR (substr(account_no, 1, 1) = '5' AND movement_type = 'EGRESO'))
"""

CHECK_POSITIVE_AMOUNT_SQL = """
SELECT movement_id, amount FROM ledger_entries WHERE amount <= 0
"""

CHECK_STATUS_DATES_SQL = """
SELECT status_id, donor_id, valid_from, valid_to FROM donor_status_log
WHERE valid_to < valid_from
"""

CHECK_CURRENT_IS_OPEN_SQL = """
SELECT status_id, donor_id, valid_to FROM donor_status_log
WHERE is_current AND valid_to IS NOT NULL
"""

CHECK_SINGLE_CURRENT_SQL = """
SELECT donor_id, count(*) AS n_current, min(status_id) AS keep_status_id
FROM donor_status_log WHERE is_current GROUP BY donor_id HAVING count(*) > 1
"""

CHECK_DOMAINS_SQL = """
SELECT 'ledger_entries' AS table_name, CAST(movement_id AS VARCHAR) AS row_key,
       movement_type AS value
FROM ledger_entries WHERE movement_type NOT IN ('INGRESO', 'EGRESO')
UNION ALL
SELECT 'account_chart', account_no, account_type FROM account_chart
WHERE account_type NOT IN ('Ingresos', 'Gastos', 'Activos', 'Pasivos', 'Patrimonio',
                           'Resultados financieros netos')
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'donor_status_log' AS table_name, 'donor_id' AS column_name,
       CAST(status_id AS VARCHAR) AS row_key, donor_id AS missing_value
FROM donor_status_log s
WHERE donor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM donor_registry d WHERE d.donor_id = s.donor_id)
UNION ALL
SELECT 'donor_tax_records', 'donor_id', donor_id, donor_id FROM donor_tax_records t
WHERE donor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM donor_registry d WHERE d.donor_id = t.donor_id)
UNION ALL
SELECT 'ledger_entries', 'donor_id', CAST(movement_id AS VARCHAR), donor_id FROM ledger_entries m
WHERE donor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM donor_registry d WHERE d.donor_id = m.donor_id)
UNION ALL
SELECT 'supplier_tax_records', 'supplier_id', supplier_id, supplier_id FROM supplier_tax_records t
WHERE supplier_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM supplier_registry s WHERE s.supplier_id = t.supplier_id)
UNION ALL
SELECT 'ledger_entries', 'supplier_id', CAST(movement_id AS VARCHAR), supplier_id
FROM ledger_entries m
WHERE supplier_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM supplier_registry s WHERE s.supplier_id = m.supplier_id)
UNION ALL
SELECT 'ledger_entries', 'account_no', CAST(movement_id AS VARCHAR), account_no
FROM ledger_entries m
WHERE account_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_chart a WHERE a.account_no = m.account_no)
"""

_KEYED = [("account_chart", "account_no"), ("donor_registry", "donor_id"),
          ("donor_status_log", "status_id"), ("donor_tax_records", "donor_id"),
          ("supplier_registry", "supplier_id"), ("supplier_tax_records", "supplier_id"),
          ("ledger_entries", "movement_id"), ("ledger_audit", "audit_id")]

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS row_key, count(*) AS n "
    f"FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in _KEYED)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS VARCHAR) AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t, k in _KEYED for c in REQUIRED[t])

_TABLE_COLUMNS = {
    "account_chart": ["account_no", "account_name", "account_type"],
    "donor_registry": ["donor_id", "name", "donor_type", "email", "phone", "country"],
    "donor_status_log": ["donor_id", "frequency"],
    "donor_tax_records": ["donor_id", "legal_name", "taxpayer_type", "tax_id"],
    "supplier_registry": ["supplier_id", "name", "category", "contact", "email", "phone",
                          "city", "country"],
    "supplier_tax_records": ["supplier_id", "legal_name", "taxpayer_type", "tax_id"],
    "ledger_entries": ["movement_type", "donor_id", "supplier_id", "account_no"],
    "ledger_audit": ["action", "user_name"],
}

CHECK_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS VARCHAR) AS row_key, "
    f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length FROM {t} "
    f"WHERE length(rtrim({c}, ' ')) > {WIDTHS[c]}"
    for t, k in _KEYED for c in _TABLE_COLUMNS[t])

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {t}"
    for t, _ in _KEYED)

INTEGRITY_REPORT_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT table_name, 'check_primary_keys' AS rule, row_key FROM ({CHECK_PRIMARY_KEYS_SQL})
  UNION ALL SELECT table_name, 'check_not_null', row_key FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT table_name, 'check_widths', row_key FROM ({CHECK_WIDTHS_SQL})
  UNION ALL SELECT table_name, 'check_foreign_keys', row_key FROM ({CHECK_FOREIGN_KEYS_SQL})
  UNION ALL SELECT table_name, 'check_domains', row_key FROM ({CHECK_DOMAINS_SQL})
  UNION ALL SELECT 'ledger_entries', 'check_counterparty', CAST(movement_id AS VARCHAR)
            FROM ({CHECK_COUNTERPARTY_SQL})
  UNION ALL SELECT 'ledger_entries', 'check_account_direction', CAST(movement_id AS VARCHAR)
            FROM ({CHECK_ACCOUNT_DIRECTION_SQL})
  UNION ALL SELECT 'ledger_entries', 'check_positive_amount', CAST(movement_id AS VARCHAR)
            FROM ({CHECK_POSITIVE_AMOUNT_SQL})
  UNION ALL SELECT 'donor_status_log', 'check_status_dates', CAST(status_id AS VARCHAR)
            FROM ({CHECK_STATUS_DATES_SQL})
  UNION ALL SELECT 'donor_status_log', 'check_current_is_open', CAST(status_id AS VARCHAR)
            FROM ({CHECK_CURRENT_IS_OPEN_SQL})
  UNION ALL SELECT 'donor_status_log', 'check_single_current', donor_id
            FROM ({CHECK_SINGLE_CURRENT_SQL})
)
"""
