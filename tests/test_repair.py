"""Text repair and the payment-feed loads, against a pandas brute force."""

import pandas as pd
import pytest

from ledger_checks import data_dir, rows_of
from fundledger import jobs
from fundledger.schemas import PAYMENT_FEED_COLUMNS


def repair(v):
    if v is None or any(ord(ch) > 0xFF for ch in v):
        return v
    try:
        return v.encode("latin-1").decode("utf-8")
    except UnicodeDecodeError:
        return v


def clean_tax(v):
    return None if v is None else v.replace("Ã³", "ó").strip()


def feed(folder):
    df = pd.read_parquet(f"{data_dir(folder)}/payment_feed.parquet")
    return df.astype(object).where(df.notna(), None)


def first_rows(df, key):
    return (df.sort_values(["src_file", "line_no"], kind="stable")
              .groupby(key, dropna=True, sort=False).head(1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_feed_text(spark, folder):
    raw = feed(folder)
    want = raw.copy()
    for c in PAYMENT_FEED_COLUMNS:
        want[c] = [repair(v) for v in raw[c]]
    got = jobs.repair_feed_text(spark, data_dir(folder)).select(*want.columns).collect()
    assert rows_of(got) == rows_of(want.itertuples(index=False))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_suppliers(spark, folder):
    raw = feed(folder)
    for c in PAYMENT_FEED_COLUMNS:
        raw[c] = [repair(v) for v in raw[c]]
    stored = set(pd.read_parquet(f"{data_dir(folder)}/supplier_registry.parquet").supplier_id)
    first = first_rows(raw[raw.supplier_no.notna()], "supplier_no")
    first = first[first.name.notna() & ~first.supplier_no.isin(stored)]
    cols = ["supplier_no", "name", "category", "contact", "email", "phone", "city", "country"]
    got = jobs.load_suppliers(spark, data_dir(folder)).collect()
    assert rows_of(got) == rows_of(first[cols].itertuples(index=False))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_supplier_tax(spark, folder):
    raw = feed(folder)
    for c in PAYMENT_FEED_COLUMNS:
        raw[c] = [repair(v) for v in raw[c]]
    raw["legal_name"] = [clean_tax(v) for v in raw.legal_name]
    raw["taxpayer_type"] = [clean_tax(v) for v in raw.taxpayer_type]
    stored = set(pd.read_parquet(f"{data_dir(folder)}/supplier_tax_records.parquet").supplier_id)
    rows = raw[raw.supplier_no.notna() & raw.tax_id.notna()]
    first = first_rows(rows, "supplier_no")
    first = first[~first.supplier_no.isin(stored)]
    cols = ["supplier_no", "legal_name", "taxpayer_type", "tax_id"]
    got = jobs.load_supplier_tax(spark, data_dir(folder)).collect()
    assert rows_of(got) == rows_of(first[cols].itertuples(index=False))
