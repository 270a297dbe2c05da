"""Merge donor records that belong to one person or body.

Donors are linked by a shared email or tax id, also over several steps (see
:func:`fundledger.plans.analytics.donor_entity_resolution`). Each linked group lives
on under its smallest donor id. The map from old to kept ids is computed first
and every table is re-keyed through it, so all tables agree on who was merged.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.functions.images import movement_image
from fundledger.operators.materialize import materialize
from fundledger.plans.analytics import donor_entity_resolution
from fundledger.schemas import (DONOR_REGISTRY, DONOR_STATUS_LOG, DONOR_TAX_RECORDS, LEDGER_AUDIT,
                                MOVEMENT_COLUMNS, SUM_MONEY)


@dataclass
class MergedDonors:
    """The next version of each table. ``donor_map`` has every registered ``donor_id``
    with its ``kept_id``; ``ledger_audit`` only the rows to append."""
    donor_map: DataFrame
    donor_registry: DataFrame
    donor_status_log: DataFrame
    donor_tax_records: DataFrame
    ledger_entries: DataFrame
    ledger_audit: DataFrame


def donor_map(donors: DataFrame, donor_tax: DataFrame) -> DataFrame:
    """``donor_id`` and ``kept_id`` of every registered donor."""
    return donor_entity_resolution(donors, donor_tax).select(
        "donor_id", F.col("cluster_id").alias("kept_id"))


def merged_registry(donors: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per kept donor: its own name, and of each other column the value of the
    first member, by id, that has one. ``n_donors`` counts the records merged."""
    def first_known(column: str) -> F.Column:
        known = F.when(F.col(column).isNotNull(), F.struct("donor_id", column))
        return F.min(known)[column].alias(column)

    others = [first_known(c) for c in DONOR_REGISTRY.fieldNames() if c not in ("donor_id", "name")]
    return (donors.join(ids, "donor_id", "left").groupBy(F.coalesce("kept_id", "donor_id").alias("_kept"))
            .agg(F.min(F.struct("donor_id", "name"))["name"].alias("name"), *others,
                 F.count(F.lit(1)).alias("n_donors"))
            .withColumnRenamed("_kept", "donor_id"))


def merged_status(status: DataFrame, moved: DataFrame) -> DataFrame:
    """The status rows of merged donors under the kept id. Of several current rows the
    latest stays current; the others end on the day it starts. Histories of donors that
    were not merged stay as stored. ``moved`` maps all members of merged groups."""
    rows = (status.join(moved, "donor_id", "left")
            .withColumn("donor_id", F.coalesce("kept_id", "donor_id")))
    latest = (rows.filter(F.col("kept_id").isNotNull() & F.col("is_current")).groupBy("kept_id")
              .agg(F.max(F.struct("valid_from", "status_id")).alias("_last")))
    rows = rows.join(latest, "kept_id", "left")
    superseded = F.coalesce(F.col("is_current") & (F.col("status_id") != F.col("_last.status_id")), F.lit(False))
    return (rows.withColumn("valid_to", F.when(superseded, F.coalesce("valid_to", "_last.valid_from"))
                                         .otherwise(F.col("valid_to")))
            .withColumn("is_current", F.when(superseded, F.lit(False)).otherwise(F.col("is_current")))
            .select(*DONOR_STATUS_LOG.fieldNames()))


def merged_tax(tax: DataFrame, moved: DataFrame) -> DataFrame:
    """One tax record per kept donor: the first member's, by id, that has a tax id, else the first."""
    values = [c for c in DONOR_TAX_RECORDS.fieldNames() if c != "donor_id"]
    return (tax.join(moved, "donor_id", "left").groupBy(F.coalesce("kept_id", "donor_id").alias("_kept"))
            .agg(F.min(F.struct(F.col("tax_id").isNull(), "donor_id", *values)).alias("_record"))
            .select(F.col("_kept").alias("donor_id"), *[F.col(f"_record.{c}") for c in values]))


def merge_duplicate_donors(donors: DataFrame, tax: DataFrame, status: DataFrame, ledger: DataFrame,
                           audit: DataFrame, user: str = "merge_donors",
                           at: datetime.datetime | None = None) -> MergedDonors:
    """The next version of all tables that name donors. Every movement whose donor id changes
    gets one ``UPDATE`` audit row with both images; ids continue above the stored maximum.
    Movements, statuses and tax records of unregistered donors keep their ids."""
    at = at or datetime.datetime.now(datetime.UTC).replace(tzinfo=None, microsecond=0)
    ids = materialize(donor_map(donors, tax), "donor_map")
    renamed = ids.filter("donor_id != kept_id")
    moved = ids.join(renamed.select("kept_id").distinct(), "kept_id", "left_semi").select("donor_id", "kept_id")

    changed = (ledger.join(renamed, "donor_id")
               .select(*MOVEMENT_COLUMNS, "kept_id", movement_image().alias("old_row"))
               .withColumn("donor_id", F.col("kept_id")))
    top = audit.select(F.coalesce(F.max("audit_id"), F.lit(0))).scalar()
    base = ledger.select(F.min("movement_id")).scalar()
    log = changed.select(
        (top + F.col("movement_id") - base + 1).alias("audit_id"), F.lit("UPDATE").alias("action"),
        F.lit(user).alias("user_name"), F.lit(at).cast("timestamp_ntz").alias("changed_at"), "movement_id",
        "old_row", movement_image().alias("new_row")).select(*LEDGER_AUDIT.fieldNames())
    next_ledger = (ledger.join(renamed, "donor_id", "left")
                   .withColumn("donor_id", F.coalesce("kept_id", "donor_id")).select(*MOVEMENT_COLUMNS))
    return MergedDonors(ids, merged_registry(donors, ids), merged_status(status, moved), merged_tax(tax, moved),
                        next_ledger, log)


def merged_donor_totals(registry: DataFrame, ledger: DataFrame) -> DataFrame:
    """The merged registry with the number and sum of each donor's movements."""
    totals = ledger.groupBy("donor_id").agg(F.count(F.lit(1)).alias("n_movements"), F.sum("amount").alias("total"))
    return (registry.join(totals, "donor_id", "left")
            .select(*DONOR_REGISTRY.fieldNames(), "n_donors", F.coalesce("n_movements", F.lit(0)).alias("n_movements"),
                    F.coalesce(F.col("total").cast(SUM_MONEY), F.lit(0).cast(SUM_MONEY)).alias("total")))


MERGE_DUPLICATE_DONORS_SQL = r"""
WITH RECURSIVE keys AS (
  SELECT donor_id, 'e' || lower(trim(email)) AS k FROM donor_registry WHERE trim(email) <> ''
  UNION
  SELECT donor_id, 't' || regexp_replace(tax_id, '[^0-9]', '', 'g') FROM donor_tax_records
  WHERE regexp_replace(tax_id, '[^0-9]', '', 'g') <> '' AND donor_id IN (SELECT donor_id FROM donor_registry)),
links AS (SELECT DISTINCT a.donor_id AS a, b.donor_id AS b FROM keys a JOIN keys b USING (k)),
reach AS (
  SELECT donor_id AS a, donor_id AS b FROM donor_registry
  UNION
  SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
kept AS (SELECT a AS donor_id, min(b) AS kept_id FROM reach GROUP BY a),
totals AS (
  SELECT kept_id, count(*) AS n, sum(amount) AS total FROM ledger_entries JOIN kept USING (donor_id) GROUP BY kept_id)
SELECT kept_id AS donor_id, arg_min(struct_pack(v := name), donor_id).v AS name,
       arg_min(donor_type, donor_id) FILTER (donor_type IS NOT NULL) AS donor_type,
       arg_min(email, donor_id) FILTER (email IS NOT NULL) AS email,
       arg_min(phone, donor_id) FILTER (phone IS NOT NULL) AS phone,
       arg_min(country, donor_id) FILTER (country IS NOT NULL) AS country,
       count(*) AS n_donors, coalesce(any_value(n), 0) AS n_movements,
       coalesce(any_value(total), 0)::DECIMAL(25,2) AS total
FROM donor_registry JOIN kept USING (donor_id) LEFT JOIN totals USING (kept_id)
GROUP BY kept_id"""
