"""Details brought up to date from the feeds, and movements skipped by the load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundledger.plans import feed_updates
from fundledger.schemas import (DONATION_FEED, DONOR_REGISTRY, PAYMENT_FEED,
                                SUPPLIER_REGISTRY)
from fundledger.session import new_work_dir
from fundledger.sources.tables import open_tables
from ledger_checks import assert_same_rows, data_dir


def rows(spark, schema, *values):
    return spark.createDataFrame([tuple(v.get(f) for f in schema.fieldNames()) for v in values], schema)


def test_last_usable_value_of_each_column_wins(spark):
    # All parties and details are made up for this test.
    feed = rows(
        spark, DONATION_FEED,
        dict(src_file="b.csv", line_no=1, donor_no="D1", name=" Ana Ruiz　", phone="", country="Perú"),
        dict(src_file="a.csv", line_no=9, donor_no="D1", name="Old Name", phone="12", email="a@b.org"),
        dict(src_file="b.csv", line_no=2, donor_no="D1", name="x" * 201, country="PerÃ\u0083 €"),
        dict(src_file="b.csv", line_no=3, donor_no="D2", name="JosÃ©", country="CHILE "),
        dict(src_file="b.csv", line_no=3, donor_no="D2", name="JosÃ©", country="CHILE "),
        dict(src_file="b.csv", line_no=4, donor_no="new", name="Nobody"),
        dict(src_file="b.csv", line_no=5, name="No id"))
    donors = rows(spark, DONOR_REGISTRY,
                  dict(donor_id="D1", name="Ana", phone="12", country="Chile"),
                  dict(donor_id="D2", name="Jose", email="kept@b.org", country="Chile"),
                  dict(donor_id="D3", name="Quiet"))
    none = rows(spark, PAYMENT_FEED), rows(spark, SUPPLIER_REGISTRY)
    updates = feed_updates.update_party_details(feed, none[0], donors, none[1])
    assert sorted(map(tuple, updates.changes.collect()), key=str) == [
        ("donor", "D1", "country", "Chile", "Perú"), ("donor", "D1", "email", None, "a@b.org"),
        ("donor", "D1", "name", "Ana", "Ana Ruiz"), ("donor", "D2", "name", "Jose", "José")]
    assert sorted(map(tuple, updates.donor_registry.collect())) == [
        ("D1", "Ana Ruiz", None, "a@b.org", "12", "Perú"),
        ("D2", "José", None, "kept@b.org", None, "Chile"), ("D3", "Quiet", None, None, None, None)]
    again = feed_updates.update_party_details(feed, none[0], updates.donor_registry, none[1])
    assert again.changes.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_updates_of_whole_tables_settle(spark, folder):
    t = open_tables(spark, data_dir(folder))
    feeds = t.donation_feed, t.payment_feed
    first = feed_updates.update_party_details(*feeds, t.donor_registry, t.supplier_registry)
    assert first.changes.count() > 0
    assert first.donor_registry.count() == t.donor_registry.count()
    second = feed_updates.update_party_details(*feeds, first.donor_registry, first.supplier_registry)
    assert second.changes.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_skipped_movements_match_sql(spark, folder):
    """Stored movements get other parties, so that many lines are skipped wrongly."""
    t, root = open_tables(spark, data_dir(folder)), new_work_dir(spark, "skipped_sql")
    other = F.when(F.col("movement_id") % 3 == 0, F.lit("someone else"))
    ledger = t.ledger_entries.withColumn("donor_id", F.coalesce(other, "donor_id"))
    found = feed_updates.skipped_movements(t.donation_feed, t.payment_feed, ledger, t.donor_registry,
                                           t.supplier_registry)
    ledger.coalesce(1).write.parquet(f"{root}/ledger")
    sql = feed_updates.RECOVER_SKIPPED_MOVEMENTS_SQL.replace(
        "JOIN ledger_entries l", f"JOIN read_parquet('{root.removeprefix('file:')}/ledger/*.parquet') l")
    result = found.select("movement_type", "src_file", "line_no", "party_id", "account_no",
                          "movement_date", "amount", "registered")
    assert result.count() > 0
    assert_same_rows(result, sql, data_dir(folder))
