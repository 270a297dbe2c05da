"""Incremental loads from the raw donation and payment feeds.

Each ``load_*`` function returns the candidate rows a load would append to
one stored table; the load itself (:mod:`fundledger.plans.ingest`) validates
and writes them. Loads only insert: a party or status already stored is
never updated.

"First row in file order" is the smallest ``(src_file, line_no)``; it is an
aggregate (``min`` over a struct), so a donor that fills a large share of
the feed is reduced map-side instead of landing in one task. Where the
order of steps matters (status rows), the steps keep it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.functions.parsing import (clean_account, clean_tax_text, parse_amount,
                                          parse_feed_date, parse_yes_no, repair_mojibake,
                                          trim_unicode)
from fundledger.operators.ordering import first_per_key, positions
from fundledger.operators.relational import anti_join_key, drop_missing, union_ledger
from fundledger.schemas import EXPENSE, INCOME

FILE_ORDER = ["src_file", "line_no"]
FINGERPRINT = ["movement_date", "amount", "account_no", "movement_type"]
INCOME_CONCEPT = "Donación recibida"
EXPENSE_CONCEPT = "Pago a proveedor"
MOVEMENT_OUT = ["src_file", "line_no", "movement_type", "donor_id", "supplier_id",
                "account_no", "movement_date", "amount", "concept"]


def repair_feed_text(feed: DataFrame, keep: tuple[str, ...] = ("src_file",)) -> DataFrame:
    """Repair UTF-8 text read as Latin-1 in every string column but ``keep``."""
    return feed.select(*[
        repair_mojibake(c).alias(c) if t == "string" and c not in keep else F.col(c)
        for c, t in feed.dtypes])


# Movements -----------------------------------------------------------------

def _text_columns(feed: DataFrame) -> list[str]:
    return [c for c in feed.columns if c not in FILE_ORDER]


def _text_map(feed: DataFrame) -> F.Column:
    """The struct ``raw`` of a line's text columns as a map by column name."""
    return F.create_map(*[x for c in _text_columns(feed) for x in (F.lit(c), F.col("raw")[c])]).alias("raw")


def _parsed(feed: DataFrame, raw: bool, date: str, **values) -> DataFrame:
    """A feed's lines as movements. The typed values are generated as one row per line:
    filters then use the parsed values, where else they would parse the text again."""
    typed = F.struct(clean_account("account_no").alias("account_no"),
                     parse_feed_date(date).alias("movement_date"), parse_amount("amount").alias("amount"))
    lines = feed.select(
        *FILE_ORDER, *([F.struct(*_text_columns(feed)).alias("raw")] if raw else []),
        *[v.alias(name) for name, v in values.items()], F.inline(F.array(typed)))
    return lines.select(*FILE_ORDER, *(["raw"] if raw else []), *MOVEMENT_OUT[2:])


def parsed_income(donations: DataFrame, raw: bool = False) -> DataFrame:
    """Donation lines as typed income movements (parse failures are NULL);
    with ``raw``, the line's text columns come along as a struct."""
    return _parsed(donations, raw, "donation_date", movement_type=F.lit(INCOME),
                   donor_id=F.col("donor_no"), supplier_id=F.lit(None).cast("string"),
                   concept=F.lit(INCOME_CONCEPT))


def parsed_expense(payments: DataFrame, raw: bool = False) -> DataFrame:
    """Payment lines as typed expense movements (parse failures are NULL)."""
    return _parsed(payments, raw, "payment_date", movement_type=F.lit(EXPENSE),
                   donor_id=F.lit(None).cast("string"), supplier_id=F.col("supplier_no"),
                   concept=F.lit(EXPENSE_CONCEPT))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines of either feed, as ``feed`` says, as typed movements; other lines have no type."""
    income, expense = F.col("feed") == "donation", F.col("feed") == "payment"
    dated = lines.withColumn("_date", F.when(income, F.col("donation_date")).when(expense, F.col("payment_date")))
    return _parsed(dated, False, "_date",
                   movement_type=F.when(income, F.lit(INCOME)).when(expense, F.lit(EXPENSE)),
                   donor_id=F.when(income, F.col("donor_no")), supplier_id=F.when(expense, F.col("supplier_no")),
                   concept=F.when(income, F.lit(INCOME_CONCEPT)).when(expense, F.lit(EXPENSE_CONCEPT)))


def feed_movements(donations: DataFrame, payments: DataFrame) -> DataFrame:
    """Both feeds as one typed movement stream, income first."""
    return union_ledger(parsed_income(donations).withColumn("feed", F.lit("donation")),
                        parsed_expense(payments).withColumn("feed", F.lit("payment")))


def valid_movements(moves: DataFrame) -> DataFrame:
    """Rows with a date, an amount and an account, and a positive amount
    after rounding to cents."""
    return moves.filter(F.col("movement_date").isNotNull() & F.col("amount").isNotNull()
                        & F.col("account_no").isNotNull() & (F.col("amount") > 0))


def stored_fingerprints(ledger: DataFrame, within: DataFrame | None = None) -> DataFrame:
    """Distinct stored (date, amount, account, type). With ``within``, only
    stored rows dated inside the date range of ``within``'s movements: the
    date is part of the fingerprint, so nothing outside that range can
    match, and a date-partitioned or date-sorted ledger is read only there."""
    if within is not None:
        span = within.agg(F.struct(F.min("movement_date").alias("lo"),
                                   F.max("movement_date").alias("hi")).alias("span")).scalar()
        ledger = ledger.filter(F.col("movement_date").between(span["lo"], span["hi"]))
    return ledger.select(*FINGERPRINT).distinct()


def load_movements(donations: DataFrame, payments: DataFrame,
                   ledger: DataFrame) -> DataFrame:
    """New movements: parsed, filtered, and not matching a stored movement's
    (date, amount, account, type). Repeated lines inside the feeds are kept."""
    return new_movements(valid_movements(feed_movements(donations, payments)), ledger)


def new_movements(moves: DataFrame, ledger: DataFrame) -> DataFrame:
    """The valid movements ``moves`` that match no stored one."""
    new = moves.join(stored_fingerprints(ledger, moves), FINGERPRINT, "left_anti")
    return new.select(*MOVEMENT_OUT, "feed")


def assign_movement_ids(new_moves: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ids above the stored maximum, without gaps, in feed order: donation
    lines before payment lines, then file name, then line number."""
    top = ledger.select(F.coalesce(F.max("movement_id"), F.lit(0))).scalar()
    ordered = new_moves.withColumn(
        "_feed_rank", F.when(F.col("feed") == "donation", 0).otherwise(1))
    ranked = positions(ordered, ["_feed_rank", "src_file", "line_no"], "_k")
    return (ranked.withColumn("movement_id", top + F.col("_k"))
            .drop("_k", "_feed_rank"))


REJECT_REASONS = ["bad_date", "bad_amount", "no_account", "non_positive_amount",
                  "already_stored"]


def feed_rejects(donations: DataFrame, payments: DataFrame, ledger: DataFrame,
                 raw: bool = False) -> DataFrame:
    """Every feed line that would not become a movement, with the first
    failing reason. With ``raw``, the line's text columns come along as a
    map (for a quarantine). Copies of a line are one line."""
    stored = stored_fingerprints(ledger)
    fault = (F.when(F.col("movement_date").isNull(), F.lit("bad_date"))
              .when(F.col("amount").isNull(), F.lit("bad_amount"))
              .when(F.col("account_no").isNull(), F.lit("no_account"))
              .when(F.col("amount") <= 0, F.lit("non_positive_amount")))
    out = []
    for name, feed, parsed in (("donation", donations, parsed_income), ("payment", payments, parsed_expense)):
        lines = parsed(feed, raw).withColumn("reason", fault)
        # Only lines without a fault of their own are compared with the ledger.
        repeated = (lines.filter("reason IS NULL").join(stored, FINGERPRINT, "left_semi")
                    .withColumn("reason", F.lit("already_stored")))
        text = [F.col("raw")] if raw else []
        found = (lines.filter("reason IS NOT NULL").select(*FILE_ORDER, "reason", *text)
                 .unionByName(repeated.select(*FILE_ORDER, "reason", *text)))
        found = found.dropDuplicates(FILE_ORDER) if raw else found.distinct()
        out.append(found.select(F.lit(name).alias("feed"), *FILE_ORDER, "reason",
                                *([_text_map(feed)] if raw else [])))
    return out[0].unionByName(out[1])


# Parties -------------------------------------------------------------------

def _source(with_source: bool) -> list[str]:
    return FILE_ORDER if with_source else []


def load_donors(donations: DataFrame, donors: DataFrame, with_source: bool = False) -> DataFrame:
    """The first feed row of each donor number not yet registered. This and the
    other party loads add the row's file and line ``with_source``."""
    cols = ["name", "donor_type", "email", "phone", "country", *_source(with_source)]
    first = first_per_key(drop_missing(donations, ["donor_no"]), ["donor_no"], FILE_ORDER, cols)
    new = anti_join_key(first, donors, "donor_no", "donor_id")
    return new.select(F.col("donor_no").alias("donor_id"), *cols)


def load_donor_tax(donations: DataFrame, donor_tax: DataFrame,
                   with_source: bool = False) -> DataFrame:
    """For each donor without a tax record, its first feed row that has a
    tax id."""
    cols = ["legal_name", "taxpayer_type", "tax_id", *_source(with_source)]
    rows = drop_missing(donations, ["donor_no", "tax_id"])
    first = first_per_key(rows, ["donor_no"], FILE_ORDER, cols)
    new = anti_join_key(first, donor_tax, "donor_no", "donor_id")
    return new.select(F.col("donor_no").alias("donor_id"), *cols)


def parsed_status(donations: DataFrame) -> DataFrame:
    return donations.filter(F.col("donor_no").isNotNull()).select(
        "src_file", "line_no",
        F.col("donor_no").alias("donor_id"),
        parse_feed_date("start_date").alias("valid_from"),
        parse_feed_date("end_date").alias("valid_to"),
        parse_yes_no("active").alias("active"),
        "frequency",
        parse_feed_date("end_date").isNull().alias("is_current"))


def load_donor_status(donations: DataFrame, status: DataFrame, with_source: bool = False,
                      decided: DataFrame | None = None) -> DataFrame:
    """New status rows, in the loader's step order: open rows of donors that
    already have a current row are dropped, then rows whose (donor, start)
    is stored, then the first row per (donor, start) is kept.

    Rows are first reduced to the first per (donor, start, open) — the two
    filters depend on nothing else, so this keeps the result and turns a
    busy donor's many lines into a few.

    ``decided`` lists (donor, start, file) that an earlier load turned down;
    their lines are left out, so no later line of the same file takes the place
    of the rejected one.
    """
    cols = ["valid_to", "active", "frequency"]
    parsed = parsed_status(donations)
    if decided is not None:
        parsed = parsed.join(decided, ["donor_id", "valid_from", "src_file"], "left_anti")
    rows = first_per_key(parsed, ["donor_id", "valid_from", "is_current"],
                         FILE_ORDER, [*FILE_ORDER, *cols])
    current = status.filter(F.col("is_current")).select("donor_id").distinct()
    rows = rows.join(current, (rows["donor_id"] == current["donor_id"]) & rows["is_current"],
                     "left_anti")
    stored = status.select("donor_id", "valid_from").distinct()
    rows = rows.join(stored, ["donor_id", "valid_from"], "left_anti")
    first = first_per_key(rows, ["donor_id", "valid_from"], FILE_ORDER,
                          [*cols, "is_current", *FILE_ORDER])
    return first.select("donor_id", "valid_from", "valid_to", "active", "frequency",
                        "is_current", *_source(with_source))


SUPPLIER_COLUMNS = ["name", "category", "contact", "email", "phone", "city", "country"]


def load_suppliers(payments: DataFrame, suppliers: DataFrame,
                   with_source: bool = False) -> DataFrame:
    """The repaired first row of each unregistered supplier number, unless
    that row has no name."""
    repaired = repair_feed_text(payments.filter(F.col("supplier_no").isNotNull()))
    cols = [*SUPPLIER_COLUMNS, *_source(with_source)]
    first = first_per_key(repaired, ["supplier_no"], FILE_ORDER, cols)
    named = first.filter(F.col("name").isNotNull())
    new = anti_join_key(named, suppliers, "supplier_no", "supplier_id")
    return new.select(F.col("supplier_no").alias("supplier_id"), *cols)


def load_supplier_tax(payments: DataFrame, supplier_tax: DataFrame,
                      with_source: bool = False) -> DataFrame:
    """For each supplier without a tax record, its first repaired feed row
    with a tax id, legal name and taxpayer type cleaned."""
    repaired = repair_feed_text(payments.filter(F.col("supplier_no").isNotNull()
                                                & F.col("tax_id").isNotNull()))
    cleaned = (repaired.withColumn("legal_name", clean_tax_text("legal_name"))
               .withColumn("taxpayer_type", clean_tax_text("taxpayer_type")))
    cols = ["legal_name", "taxpayer_type", "tax_id", *_source(with_source)]
    first = first_per_key(cleaned, ["supplier_no"], FILE_ORDER, cols)
    new = anti_join_key(first, supplier_tax, "supplier_no", "supplier_id")
    return new.select(F.col("supplier_no").alias("supplier_id"), *cols)


# Feed quality --------------------------------------------------------------

DATE_COLUMNS = {"start_date", "end_date", "donation_date", "payment_date"}


def _bad(col: str) -> F.Column | None:
    """Condition for a present value that fails to parse; None when the
    column is not typed."""
    if col in DATE_COLUMNS:
        return parse_feed_date(col).isNull()
    if col == "amount":
        return parse_amount(col).isNull()
    if col == "account_no":
        return ~F.coalesce(clean_account(col).rlike(r"^\d{6}$"), F.lit(False))
    if col == "active":
        return parse_yes_no(col).isNull()
    return None


def feed_quality_profile(donations: DataFrame, payments: DataFrame) -> DataFrame:
    """Missing and unparseable values per feed column, one scan per feed."""
    out = []
    for name, feed in (("donation", donations), ("payment", payments)):
        cols = [c for c in feed.columns if c not in FILE_ORDER]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            missing = F.coalesce(trim_unicode(c) == "", F.lit(True))
            aggs.append(F.count_if(missing).alias(f"m{i}"))
            bad = _bad(c)
            aggs.append(F.count_if(~missing & bad).alias(f"b{i}") if bad is not None
                        else F.lit(None).cast("long").alias(f"b{i}"))
        stats = feed.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("n_missing"),
                     F.col(f"b{i}").alias("n_bad")) for i, c in enumerate(cols)]))
        out.append(stats.select(F.lit(name).alias("feed"), F.col("_rows").alias("n_rows"),
                                rows.alias("r"))
                   .select("feed", "r.column_name", "n_rows", "r.n_missing", "r.n_bad"))
    return reduce(DataFrame.unionByName, out)


# Plain-SQL statements of the loads ------------------------------------------

_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_date(x: str) -> str:
    t = _sql_trim(x)
    return (f"(CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) "
            f"WHEN regexp_matches({t}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') "
            f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)")


def _sql_amount(x: str) -> str:
    t = _sql_trim(x)
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
            f"THEN TRY_CAST({t} AS DECIMAL(15,2)) END)")


def _sql_account(x: str) -> str:
    return f"nullif(regexp_replace({_sql_trim(x)}, '\\.0$', ''), '')"


def _sql_yes_no(x: str) -> str:
    return f"(CASE upper({_sql_trim(x)}) WHEN 'SI' THEN true WHEN 'NO' THEN false END)"


MOVES_SQL = f"""
  SELECT 'donation' AS feed, 0 AS feed_rank, src_file, line_no, 'INGRESO' AS movement_type,
         donor_no AS donor_id, CAST(NULL AS VARCHAR) AS supplier_id,
         {_sql_account('account_no')} AS account_no,
         {_sql_date('donation_date')} AS movement_date,
         {_sql_amount('amount')} AS amount, 'Donación recibida' AS concept
  FROM donation_feed
  UNION ALL
  SELECT 'payment', 1, src_file, line_no, 'EGRESO', CAST(NULL AS VARCHAR), supplier_no,
         {_sql_account('account_no')}, {_sql_date('payment_date')},
         {_sql_amount('amount')}, 'Pago a proveedor'
  FROM payment_feed
"""

_SQL_NEW_MOVES = f"""
  SELECT m.* FROM ({MOVES_SQL}) m
  WHERE m.movement_date IS NOT NULL AND m.amount IS NOT NULL AND m.account_no IS NOT NULL
    AND m.amount > 0
    AND NOT EXISTS (SELECT 1 FROM ledger_entries l
                    WHERE l.movement_date = m.movement_date AND l.amount = m.amount
                      AND l.account_no = m.account_no AND l.movement_type = m.movement_type)
"""

LOAD_MOVEMENTS_SQL = f"""
SELECT src_file, line_no, movement_type, donor_id, supplier_id, account_no, movement_date,
       amount, concept
FROM ({_SQL_NEW_MOVES})
"""

ASSIGN_MOVEMENT_IDS_SQL = f"""
SELECT (SELECT coalesce(max(movement_id), 0) FROM ledger_entries)
         + row_number() OVER (ORDER BY feed_rank, src_file, line_no) AS movement_id,
       src_file, line_no, movement_type
FROM ({_SQL_NEW_MOVES})
"""

FEED_REJECTS_SQL = f"""
SELECT DISTINCT feed, src_file, line_no,
       CASE WHEN movement_date IS NULL THEN 'bad_date'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN account_no IS NULL THEN 'no_account'
            WHEN amount <= 0 THEN 'non_positive_amount'
            ELSE 'already_stored' END AS reason
FROM ({MOVES_SQL}) m
WHERE movement_date IS NULL OR amount IS NULL OR account_no IS NULL OR amount <= 0
   OR EXISTS (SELECT 1 FROM ledger_entries l
              WHERE l.movement_date = m.movement_date AND l.amount = m.amount
                AND l.account_no = m.account_no AND l.movement_type = m.movement_type)
"""

LOAD_DONORS_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY donor_no ORDER BY src_file, line_no) AS rn
  FROM donation_feed WHERE donor_no IS NOT NULL)
SELECT donor_no AS donor_id, name, donor_type, email, phone, country FROM f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM donor_registry d WHERE d.donor_id = f.donor_no)
"""

LOAD_DONOR_TAX_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY donor_no ORDER BY src_file, line_no) AS rn
  FROM donation_feed WHERE donor_no IS NOT NULL AND tax_id IS NOT NULL)
SELECT donor_no AS donor_id, legal_name, taxpayer_type, tax_id FROM f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM donor_tax_records t WHERE t.donor_id = f.donor_no)
"""

LOAD_DONOR_STATUS_SQL = f"""
WITH p AS (
  SELECT src_file, line_no, donor_no AS donor_id, {_sql_date('start_date')} AS valid_from,
         {_sql_date('end_date')} AS valid_to, {_sql_yes_no('active')} AS active, frequency,
         {_sql_date('end_date')} IS NULL AS is_current
  FROM donation_feed WHERE donor_no IS NOT NULL),
s1 AS (
  SELECT * FROM p WHERE NOT (is_current AND EXISTS (
    SELECT 1 FROM donor_status_log s WHERE s.is_current AND s.donor_id = p.donor_id))),
s2 AS (
  SELECT * FROM s1 WHERE NOT EXISTS (
    SELECT 1 FROM donor_status_log s
    WHERE s.donor_id = s1.donor_id AND s.valid_from = s1.valid_from)),
s3 AS (
  SELECT *, row_number() OVER (PARTITION BY donor_id, valid_from
                               ORDER BY src_file, line_no) AS rn FROM s2)
SELECT donor_id, valid_from, valid_to, active, frequency, is_current FROM s3 WHERE rn = 1
"""


def _profile_sql(feed: str, table: str, cols: tuple[str, ...]) -> str:
    parts = []
    for c in cols:
        missing = f"({c} IS NULL OR {_sql_trim(c)} = '')"
        if c in DATE_COLUMNS:
            bad = f"{_sql_date(c)} IS NULL"
        elif c == "amount":
            bad = f"{_sql_amount(c)} IS NULL"
        elif c == "account_no":
            bad = f"NOT coalesce(regexp_matches({_sql_account(c)}, '^\\d{{6}}$'), false)"
        elif c == "active":
            bad = f"{_sql_yes_no(c)} IS NULL"
        else:
            bad = None
        n_bad = (f"count(*) FILTER (WHERE NOT {missing} AND {bad})" if bad
                 else "CAST(NULL AS BIGINT)")
        parts.append(f"SELECT '{feed}' AS feed, '{c}' AS column_name, count(*) AS n_rows, "
                     f"count(*) FILTER (WHERE {missing}) AS n_missing, {n_bad} AS n_bad "
                     f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _feed_profile_sql() -> str:
    from fundledger.schemas import DONATION_FEED_COLUMNS, PAYMENT_FEED_COLUMNS
    return (_profile_sql("donation", "donation_feed", DONATION_FEED_COLUMNS) + "\nUNION ALL\n"
            + _profile_sql("payment", "payment_feed", PAYMENT_FEED_COLUMNS))


FEED_QUALITY_PROFILE_SQL = _feed_profile_sql()
