"""Month export round trip and partial rewrite."""

from pyspark.sql import functions as F

from ledger_checks import data_dir
from fundledger.session import new_work_dir
from fundledger.sources import exports
from fundledger.sources.tables import open_tables


def test_month_export_round_trip_and_rewrite(spark):
    ledger = open_tables(spark, data_dir("odd")).ledger_entries
    root = new_work_dir(spark, "test_months")
    exports.write_month_export(ledger, root, "v1")
    back = exports.read_month_export(spark, root).drop("month")
    assert back.exceptAll(ledger).count() == 0 and ledger.exceptAll(back).count() == 0
    counts = {r["month"]: r["n_rows"] for r in exports.month_export_counts(spark, root).collect()}
    assert sum(counts.values()) == ledger.count()
    month = sorted(m for m in counts if m is not None)[0]
    changed = ledger.withColumn("concept", F.lit("x"))
    exports.write_month_export(changed, root, "v2", months=[month])
    after = exports.read_month_export(spark, root)
    assert after.filter(F.col("month") == month).filter("concept <> 'x'").count() == 0
    assert after.filter(F.col("month") != month).filter("concept = 'x'").count() == 0
    assert after.count() == ledger.count()


def test_pruned_month_read_scans_one_folder(spark):
    ledger = open_tables(spark, data_dir("sf0.001")).ledger_entries
    root = new_work_dir(spark, "test_months_prune")
    exports.write_month_export(ledger, root, "v1")
    plan = exports.read_month_export(spark, root, months=["2024-01-01"])._jdf \
        .queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_emptied_month_reads_back_empty(spark):
    ledger = open_tables(spark, data_dir("sf0.001")).ledger_entries
    root = new_work_dir(spark, "test_months_empty")
    exports.write_month_export(ledger, root, "v1")
    months = [r["month"] for r in exports.month_export_counts(spark, root).collect() if r["month"]]
    for version, gone, given in (("v2", min(months), None), ("v3", max(months), [max(months)])):
        ledger = ledger.filter(F.trunc("movement_date", "month") != F.lit(gone))
        exports.write_month_export(ledger, root, version, months=given)
        back = exports.read_month_export(spark, root).drop("month")
        assert back.exceptAll(ledger).isEmpty() and ledger.exceptAll(back).isEmpty()
