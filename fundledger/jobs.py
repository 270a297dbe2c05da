"""Runnable jobs: each takes a session and a table folder and returns a
DataFrame.

A table folder holds one ``<name>.parquet`` per stored table, feed and
request queue. Parameters take their documented defaults; the functions in
``fundledger.plans`` accept them explicitly. Jobs that write (loads,
changes, exports) write under the session's shared checkpoint folder, each
run in a folder of its own, and return what they wrote read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.plans import (analytics, approx, audit, changes, chart, dashboard, feed_updates,
                              history, ingest, integrity, loads, merging, models, period_counts,
                              reports)
from fundledger.operators.materialize import materialize
from fundledger.schemas import STORED_TABLES
from fundledger.session import checkpoint_root, new_work_dir
from fundledger.sources import exports
from fundledger.sources.store import LedgerStore
from fundledger.sources.tables import open_tables
from fundledger.streaming import feeds
from fundledger.streaming.awaiting import AwaitingStream


# Reports -----------------------------------------------------------------

def general_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.general_balance(t.ledger_entries)


def donor_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.donor_current_status(t.donor_registry, t.donor_status_log)


def donor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.donor_summary(t.donor_registry, t.donor_status_log, t.ledger_entries)


def classify_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.classify_donors(t.donor_registry, t.donor_status_log, t.ledger_entries)


def movements_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.movements_enriched(t.ledger_entries, t.donor_registry,
                                      t.supplier_registry, t.account_chart)


def top_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.top_donors(t.donor_registry, t.ledger_entries)


def top_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.top_suppliers(t.supplier_registry, t.ledger_entries)


def account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.account_summary(t.account_chart, t.ledger_entries)


def monthly_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.monthly_movements(t.ledger_entries)


def financial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.financial_summary(t.ledger_entries)


# Integrity rules -----------------------------------------------------------

def _stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = open_tables(spark, tables_dir)
    return {name: getattr(t, name) for name in STORED_TABLES}


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_primary_keys(_stored(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_not_null(_stored(spark, tables_dir))


def check_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_widths(_stored(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(_stored(spark, tables_dir))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return integrity.check_domains(t.ledger_entries, t.account_chart)


def check_counterparty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_counterparty(open_tables(spark, tables_dir).ledger_entries)


def check_account_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_account_direction(open_tables(spark, tables_dir).ledger_entries)


def check_positive_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_positive_amount(open_tables(spark, tables_dir).ledger_entries)


def check_status_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_status_dates(open_tables(spark, tables_dir).donor_status_log)


def check_current_is_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_current_is_open(open_tables(spark, tables_dir).donor_status_log)


def check_single_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_single_current(open_tables(spark, tables_dir).donor_status_log)


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.integrity_report(_stored(spark, tables_dir))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.table_row_counts(_stored(spark, tables_dir))


# Loads ---------------------------------------------------------------------

def load_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return loads.load_movements(t.donation_feed, t.payment_feed, t.ledger_entries).drop("feed")


def assign_movement_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    new = loads.load_movements(t.donation_feed, t.payment_feed, t.ledger_entries)
    return loads.assign_movement_ids(new, t.ledger_entries).select(
        "movement_id", "src_file", "line_no", "movement_type")


def load_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return loads.load_donors(t.donation_feed, t.donor_registry)


def load_donor_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return loads.load_donor_tax(t.donation_feed, t.donor_tax_records)


def load_donor_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return loads.load_donor_status(t.donation_feed, t.donor_status_log)


def load_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return loads.load_suppliers(t.payment_feed, t.supplier_registry)


def load_supplier_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return loads.load_supplier_tax(t.payment_feed, t.supplier_tax_records)


def repair_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.repair_feed_text(open_tables(spark, tables_dir).payment_feed)


def feed_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return loads.feed_quality_profile(t.donation_feed, t.payment_feed)


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines; the lines with their raw text and reason are
    also written to a quarantine folder of this run."""
    t = open_tables(spark, tables_dir)
    quarantine = new_work_dir(spark, "feed_rejects")
    (loads.feed_rejects(t.donation_feed, t.payment_feed, t.ledger_entries, raw=True)
     .write.partitionBy("feed").parquet(quarantine))
    return spark.read.parquet(quarantine).select("feed", "src_file", "line_no", "reason")


# Status requests, deletions and ledger edits -------------------------------

def _status_job(spark: SparkSession, tables_dir: str, kinds, purpose: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    next_status, rejected = changes.apply_status_requests(
        t.admin_requests, t.donor_status_log, t.donor_registry, kinds)
    out = new_work_dir(spark, purpose)
    next_status.write.parquet(f"{out}/donor_status_log")
    rejected.write.parquet(f"{out}/rejected_requests")
    return spark.read.parquet(f"{out}/donor_status_log")


def apply_status_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next status table after all deactivations and reactivations; the
    rejected requests and their reasons are written beside it."""
    return _status_job(spark, tables_dir, changes.STATUS_KINDS, "status_requests")


def deactivate_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _status_job(spark, tables_dir, ("deactivate",), "deactivations")


def reactivate_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _status_job(spark, tables_dir, ("reactivate",), "reactivations")


def delete_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome per deletion request; the next registries, status and tax
    tables (with deleted parties' rows removed) are written to a new folder."""
    t = open_tables(spark, tables_dir)
    out = new_work_dir(spark, "party_deletions")
    outcomes = changes.delete_parties(t.admin_requests, t.donor_registry,
                                      t.supplier_registry, t.ledger_entries)
    outcomes.write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    for kind, table, key in (("delete_donor", "donor_registry", "donor_id"),
                             ("delete_donor", "donor_status_log", "donor_id"),
                             ("delete_donor", "donor_tax_records", "donor_id"),
                             ("delete_supplier", "supplier_registry", "supplier_id"),
                             ("delete_supplier", "supplier_tax_records", "supplier_id")):
        changes.without_deleted(outcomes, kind, getattr(t, table), key) \
            .write.parquet(f"{out}/{table}")
    return outcomes.select("request_id", "party_id", "outcome")


def apply_ledger_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next ledger after the queued edits, written to a new folder, with the
    edits' audit rows appended to the run's audit table."""
    t = open_tables(spark, tables_dir)
    out = new_work_dir(spark, "ledger_edits")
    changes.apply_ledger_edits(t.ledger_entries, t.ledger_edits) \
        .write.parquet(f"{out}/ledger_entries")
    changes.audit_ledger_edits(t.ledger_entries, t.ledger_edits, t.ledger_audit) \
        .drop("edit_id").write.mode("append").parquet(f"{out}/ledger_audit")
    return spark.read.parquet(f"{out}/ledger_entries")


def audit_ledger_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return changes.audit_ledger_edits(t.ledger_entries, t.ledger_edits, t.ledger_audit)


# Audit trail ---------------------------------------------------------------

def audit_replay_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_replay_ledger(open_tables(spark, tables_dir).ledger_audit)


def audit_ledger_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return audit.audit_ledger_reconcile(t.ledger_entries, t.ledger_audit)


def movement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.movement_history(open_tables(spark, tables_dir).ledger_audit)


def changes_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.changes_on_day(open_tables(spark, tables_dir).ledger_audit)


def recent_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.recent_audit(open_tables(spark, tables_dir).ledger_audit)


def ledger_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return audit.ledger_restatement(t.ledger_entries, t.ledger_audit)


RECOVERY_USER = "recuperacion_carga"


def load_restart_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing INSERT audit rows, appended to the run's copy of the log.
    The run's user is fixed and its time is the latest logged change, so
    a rerun of the same data gives the same rows."""
    t = open_tables(spark, tables_dir)
    at = t.ledger_audit.select(F.max("changed_at")).scalar()
    rows = audit.load_restart_recovery(t.ledger_entries, t.ledger_audit, RECOVERY_USER, at)
    out = new_work_dir(spark, "restart_recovery")
    rows.write.mode("append").parquet(f"{out}/ledger_audit")
    return spark.read.parquet(f"{out}/ledger_audit").select(
        "movement_id", "audit_id", "action", "user_name", "changed_at", "old_row", "new_row")


def merge_duplicate_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the donor map, the next tables and the audit rows of a merge; returns the
    merged donors with their totals."""
    t = open_tables(spark, tables_dir)
    merged = merging.merge_duplicate_donors(t.donor_registry, t.donor_tax_records, t.donor_status_log,
                                            t.ledger_entries, t.ledger_audit)
    out = new_work_dir(spark, "merged_donors")
    for name, table in vars(merged).items():
        table.write.parquet(f"{out}/{name}")
    return merging.merged_donor_totals(spark.read.parquet(f"{out}/donor_registry"),
                                       spark.read.parquet(f"{out}/ledger_entries"))


def load_account_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the incoming chart into a new ledger; returns every account with its faults."""
    store = LedgerStore(spark, new_work_dir(spark, "new_ledger"))
    return chart.load_account_chart(store, open_tables(spark, tables_dir).account_chart)


# Dashboard -----------------------------------------------------------------

def _filtered(spark: SparkSession, tables_dir: str):
    t = open_tables(spark, tables_dir)
    return t, dashboard.ledger_filter(t.ledger_entries)


def ledger_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filtered(spark, tables_dir)[1]


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.kpi_summary(_filtered(spark, tables_dir)[1])


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.monthly_trend(_filtered(spark, tables_dir)[1])


def party_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, f = _filtered(spark, tables_dir)
    return dashboard.party_ranking(f, t.donor_registry, t.supplier_registry)


def donor_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.donor_concentration(_filtered(spark, tables_dir)[1])


def expense_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, f = _filtered(spark, tables_dir)
    return dashboard.expense_by_category(f, t.supplier_registry)


def ledger_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, f = _filtered(spark, tables_dir)
    return dashboard.ledger_drilldown(f, t.donor_registry, t.supplier_registry, t.account_chart)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every dashboard dataset for the default filter; returns the
    rows written per dataset."""
    t = open_tables(spark, tables_dir)
    filtered = materialize(dashboard.ledger_filter(t.ledger_entries), "dashboard_ledger")
    datasets = dashboard.dashboard_datasets(filtered, t.donor_registry,
                                            t.supplier_registry, t.account_chart)
    root = f"{checkpoint_root(spark)}/dashboard"
    return dashboard.publish_datasets(datasets, root, _version())


# Status history ------------------------------------------------------------

def donor_status_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return history.donor_status_asof(t.donor_registry, t.donor_status_log)


def donation_status_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return history.donation_status_at_time(t.ledger_entries, t.donor_status_log)


def status_overlap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.status_overlap_check(open_tables(spark, tables_dir).donor_status_log)


# Analyses ------------------------------------------------------------------

def income_statement_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return analytics.income_statement_monthly(t.ledger_entries, t.account_chart)


def donor_giving_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.donor_giving_summary(open_tables(spark, tables_dir).ledger_entries)


def income_by_country_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return analytics.income_by_country_type(t.ledger_entries, t.donor_registry)


def recurring_donor_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return analytics.recurring_donor_gaps(t.donor_status_log, t.ledger_entries)


def donor_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.donor_retention_cohorts(open_tables(spark, tables_dir).ledger_entries)


def running_cash_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.running_cash_balance(open_tables(spark, tables_dir).ledger_entries)


def account_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return analytics.account_book(t.ledger_entries, t.account_chart)


def movement_fingerprint_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.movement_fingerprint_collisions(
        open_tables(spark, tables_dir).ledger_entries)


def party_tax_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return analytics.party_tax_id_conflicts(t.donor_tax_records, t.supplier_tax_records)


def donor_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return analytics.donor_entity_resolution(t.donor_registry, t.donor_tax_records)


def donor_lybunt_sybunt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.donor_lybunt_sybunt(open_tables(spark, tables_dir).ledger_entries)


def donor_upgrade_downgrade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.donor_upgrade_downgrade(open_tables(spark, tables_dir).ledger_entries)


def duplicate_payment_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.duplicate_payment_candidates(open_tables(spark, tables_dir).ledger_entries)


def supplier_spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return analytics.supplier_spend_trend(t.ledger_entries, t.supplier_registry)


def budget_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return analytics.budget_vs_actual(t.account_budget, t.ledger_entries, t.account_chart)


def donor_annual_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return analytics.donor_annual_receipts(t.ledger_entries, t.donor_tax_records, t.donor_registry)


def review_deactivation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return analytics.review_deactivation_requests(t.admin_requests, t.donor_registry,
                                                  t.donor_status_log, t.ledger_entries)


def payment_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.payment_outliers(open_tables(spark, tables_dir).ledger_entries)


# Approximate aggregates ----------------------------------------------------

def approx_distinct_donors_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_donors_monthly(open_tables(spark, tables_dir).ledger_entries)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(open_tables(spark, tables_dir).ledger_entries)


def approx_heavy_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_donors(open_tables(spark, tables_dir).donation_feed)


def party_counts_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary per day with movements and answer every span of months from them."""
    ledger = open_tables(spark, tables_dir).ledger_entries
    daily = materialize(period_counts.daily_parties(ledger), "daily_parties")
    blocks = materialize(period_counts.day_blocks(daily), "party_blocks")
    counts = period_counts.parties_in_periods(blocks, period_counts.month_periods(daily))
    return counts.select("first_month", "last_month", "donors", "suppliers")


# The incremental load ------------------------------------------------------

def ledger_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both feeds into a store seeded with the folder's stored tables;
    returns rows added and quarantined per table."""
    t = open_tables(spark, tables_dir)
    store = LedgerStore(spark, new_work_dir(spark, "ledger_store"), snapshot_dir=tables_dir)
    return ingest.IncrementalLoad(spark, store, t.donation_feed, t.payment_feed).run()


def recover_skipped_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    store = LedgerStore(spark, new_work_dir(spark, "ledger_store"), snapshot_dir=tables_dir)
    return feed_updates.recover_skipped_movements(store, t.donation_feed, t.payment_feed)


def update_party_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the next party registries; returns every value that changed."""
    t = open_tables(spark, tables_dir)
    updates = feed_updates.update_party_details(t.donation_feed, t.payment_feed, t.donor_registry,
                                                t.supplier_registry)
    out = new_work_dir(spark, "party_details")
    for name, table in vars(updates).items():
        table.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/changes")


def _version() -> str:
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def ledger_month_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the ledger as one folder per month; returns rows per folder."""
    root = new_work_dir(spark, "ledger_months")
    exports.write_month_export(open_tables(spark, tables_dir).ledger_entries, root, _version())
    return exports.month_export_counts(spark, root)


# Streams -------------------------------------------------------------------

def audit_activity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly change counts per action, reading the audit table as a file
    stream (the glob names exactly the table's file)."""
    root = new_work_dir(spark, "audit_activity")
    return feeds.audit_activity_windows(spark, f"{tables_dir}/ledger_audit.parque[t]",
                                        f"{root}/partials", f"{root}/checkpoint")


def stream_await_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feeds' movements as streams, each once its donor or supplier is registered;
    returns every movement and whether it is still held back."""
    root = new_work_dir(spark, "await_parties")

    def stream(name: str) -> DataFrame:
        schema = spark.read.parquet(f"{tables_dir}/{name}.parquet").schema
        return (spark.readStream.schema(schema).option("maxFileAge", feeds.ANY_AGE)
                .parquet(f"{tables_dir}/{name}.parque[t]"))

    loader = AwaitingStream(spark, LedgerStore(spark, f"{root}/store", snapshot_dir=tables_dir),
                            stream("donation_feed"), stream("payment_feed"),
                            stream("donor_registry"), stream("supplier_registry"),
                            f"{root}/checkpoint")
    loader.run()
    return loader.movements()


# Models --------------------------------------------------------------------

def donor_lapse_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return models.donor_lapse_model(t.ledger_entries, t.donor_registry, t.donor_status_log)


def income_account_suggestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return models.income_account_suggestion(t.ledger_entries, t.donor_registry,
                                            t.donor_status_log, t.account_chart)


def monthly_income_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_income_forecast(open_tables(spark, tables_dir).ledger_entries)
