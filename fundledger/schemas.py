"""Schemas of the stored tables, the raw feeds and the request queues."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DateType()
B = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(15, 2)
SUM_MONEY = T.DecimalType(25, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNT_CHART = _schema(("account_no", S), ("account_name", S), ("account_type", S),
                        ("description", S))
DONOR_REGISTRY = _schema(("donor_id", S), ("name", S), ("donor_type", S), ("email", S),
                         ("phone", S), ("country", S))
DONOR_STATUS_LOG = _schema(("status_id", L), ("donor_id", S), ("valid_from", D),
                           ("valid_to", D), ("active", B), ("frequency", S),
                           ("is_current", B))
TAX_RECORD_FIELDS = (("legal_name", S), ("taxpayer_type", S), ("tax_id", S))
DONOR_TAX_RECORDS = _schema(("donor_id", S), *TAX_RECORD_FIELDS)
SUPPLIER_REGISTRY = _schema(("supplier_id", S), ("name", S), ("category", S),
                            ("contact", S), ("email", S), ("phone", S), ("city", S),
                            ("country", S))
SUPPLIER_TAX_RECORDS = _schema(("supplier_id", S), *TAX_RECORD_FIELDS)
LEDGER_ENTRIES = _schema(("movement_id", L), ("movement_type", S), ("donor_id", S),
                         ("supplier_id", S), ("account_no", S), ("movement_date", D),
                         ("amount", MONEY), ("concept", S))
LEDGER_AUDIT = _schema(("audit_id", L), ("action", S), ("user_name", S),
                       ("changed_at", TS), ("movement_id", L), ("old_row", S),
                       ("new_row", S))

DONATION_FEED_COLUMNS = ("donor_no", "name", "donor_type", "email", "phone", "country",
                         "legal_name", "taxpayer_type", "tax_id", "start_date",
                         "end_date", "active", "frequency", "donation_date", "amount",
                         "account_no")
PAYMENT_FEED_COLUMNS = ("supplier_no", "name", "category", "contact", "email", "phone",
                        "city", "country", "legal_name", "taxpayer_type", "tax_id",
                        "payment_date", "amount", "account_no")
DONATION_FEED = _schema(("src_file", S), ("line_no", L),
                        *[(c, S) for c in DONATION_FEED_COLUMNS])
PAYMENT_FEED = _schema(("src_file", S), ("line_no", L),
                       *[(c, S) for c in PAYMENT_FEED_COLUMNS])

ADMIN_REQUESTS = _schema(("request_id", L), ("request_kind", S), ("party_id", S),
                         ("effective_date", D), ("frequency", S), ("requested_by", S),
                         ("requested_at", TS))
LEDGER_EDITS = _schema(("edit_id", L), ("edit_kind", S), ("movement_id", L),
                       ("movement_type", S), ("donor_id", S), ("supplier_id", S),
                       ("account_no", S), ("movement_date", D), ("amount", MONEY),
                       ("concept", S), ("user_name", S), ("requested_at", TS))
ACCOUNT_BUDGET = _schema(("budget_id", L), ("account_no", S), ("month", D), ("amount", MONEY))

STORED_TABLES = {
    "account_chart": ACCOUNT_CHART,
    "donor_registry": DONOR_REGISTRY,
    "donor_status_log": DONOR_STATUS_LOG,
    "donor_tax_records": DONOR_TAX_RECORDS,
    "supplier_registry": SUPPLIER_REGISTRY,
    "supplier_tax_records": SUPPLIER_TAX_RECORDS,
    "ledger_entries": LEDGER_ENTRIES,
    "ledger_audit": LEDGER_AUDIT,
}
ALL_TABLES = {
    **STORED_TABLES,
    "donation_feed": DONATION_FEED,
    "payment_feed": PAYMENT_FEED,
    "admin_requests": ADMIN_REQUESTS,
    "ledger_edits": LEDGER_EDITS,
    "account_budget": ACCOUNT_BUDGET,
}

# The first column of each stored table is its key.
TABLE_KEYS = {name: schema.fieldNames()[0] for name, schema in STORED_TABLES.items()}

MOVEMENT_COLUMNS = tuple(LEDGER_ENTRIES.fieldNames())
INCOME = "INGRESO"
EXPENSE = "EGRESO"


# Values a column takes when a writer leaves it out (an explicit NULL stays
# NULL): a status row is not current, an audit row is stamped now.
OMITTED_DEFAULTS = {
    "donor_status_log": {"is_current": "false"},
    "ledger_audit": {"changed_at": "localtimestamp()"},
}


def apply_defaults(df, table: str):
    """Add the table's absent columns (defaults where it has one, else
    NULL) and order and type the columns as the table stores them."""
    from pyspark.sql import functions as F
    schema = STORED_TABLES[table]
    defaults = OMITTED_DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.expr(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
