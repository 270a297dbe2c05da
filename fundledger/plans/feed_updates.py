"""What the incremental load leaves behind in the feeds.

The load only adds parties and skips a movement that looks like a stored one. These jobs bring
stored details up to date with the feeds, and book movements that were skipped although
they are another party's.
"""

from __future__ import annotations

import dataclasses
import datetime
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundledger.operators.materialize import materialize
from fundledger.plans import audit, loads
from fundledger.plans.integrity import WIDTHS
from fundledger.schemas import DONOR_REGISTRY, LEDGER_ENTRIES, SUPPLIER_REGISTRY
from fundledger.sources.store import LedgerStore

#: ``Ã`` before one of these is UTF-8 text read as Latin-1 that could not be repaired.
GARBLED = "Ã[\u0080-¿]"
OUTER_SPACE = r"(?U)^\s+|\s+$"


@dataclasses.dataclass
class PartyUpdates:
    """The next registries, and one row per value that changes."""

    donor_registry: DataFrame
    supplier_registry: DataFrame
    changes: DataFrame


def _stripped(column: str) -> Column:
    return F.regexp_replace(column, OUTER_SPACE, "")


def _latest_details(feed: DataFrame, party: str, columns: list[str]) -> DataFrame:
    """Per party, the last usable value of each column in file order: not empty, not
    over-long, not garbled. Values of one party may come from different lines."""
    repaired = loads.repair_feed_text(feed.filter(F.col(party).isNotNull()), keep=("src_file", party))
    text = repaired.select(party, "src_file", "line_no", *[_stripped(c).alias(c) for c in columns])

    def last(column: str) -> Column:
        usable = ((F.col(column) != "") & (F.length(column) <= WIDTHS[column])
                  & ~F.col(column).rlike(GARBLED))
        return F.max(F.when(usable, F.struct("src_file", "line_no", column)))[column]

    return text.groupBy(F.col(party).alias("_party")).agg(*[last(c).alias(f"_new_{c}") for c in columns])


def _updated(kind: str, registry: DataFrame, feed: DataFrame, party: str,
             fields: list[str]) -> tuple[DataFrame, DataFrame]:
    key, *columns = fields
    latest = _latest_details(feed, party, columns)
    joined = materialize(registry.join(latest, registry[key] == latest["_party"], "left"),
                         "party_details")

    def differs(column: str) -> Column:
        """A new value that is more than the old one in other case or outer white space."""
        same = F.lower(_stripped(column)) == F.lower(f"_new_{column}")
        return F.col(f"_new_{column}").isNotNull() & ~F.coalesce(same, F.lit(False))

    updated = joined.select(*[
        F.when(differs(c), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in registry.columns])
    changed = F.array_compact(F.array(*[
        F.when(differs(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"),
                                    F.col(f"_new_{c}").alias("new_value"))) for c in columns]))
    return updated, joined.select(F.lit(kind).alias("party_kind"), F.col(key).alias("party_id"),
                                  F.inline(changed))


def update_party_details(donations: DataFrame, payments: DataFrame, donors: DataFrame,
                         suppliers: DataFrame) -> PartyUpdates:
    """Registered parties with the newest details that the feeds give.

    Nothing stored is emptied, parties that aren't registered are left out, and an update
    of the updated registries changes nothing.
    """
    next_donors, donor_changes = _updated("donor", donors, donations, "donor_no",
                                          DONOR_REGISTRY.fieldNames())
    next_suppliers, supplier_changes = _updated("supplier", suppliers, payments, "supplier_no",
                                                SUPPLIER_REGISTRY.fieldNames())
    return PartyUpdates(next_donors, next_suppliers, donor_changes.unionByName(supplier_changes))


def skipped_movements(donations: DataFrame, payments: DataFrame, ledger: DataFrame,
                      donors: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Feed movements that equal a stored one in date, amount, account and type, but none
    of the same party. Copies of a line count once; lines without a party are left out.
    ``registered`` tells whether the party is known."""
    party = F.coalesce("donor_id", "supplier_id")
    moves = (loads.valid_movements(loads.feed_movements(donations, payments))
             .withColumn("party_id", party).filter(F.col("party_id").isNotNull())
             .dropDuplicates(["movement_type", "src_file", "line_no"]))
    own = F.when(F.col("movement_type") == loads.INCOME, F.col("donor_id")).otherwise(F.col("supplier_id"))
    booked = ledger.select(*loads.FINGERPRINT, own.alias("party_id")).distinct()
    skipped = (moves.join(loads.stored_fingerprints(ledger), loads.FINGERPRINT, "left_semi")
               .join(booked, [*loads.FINGERPRINT, "party_id"], "left_anti"))
    known = (donors.select(F.lit(loads.INCOME).alias("movement_type"), F.col("donor_id").alias("party_id"))
             .unionByName(suppliers.select(F.lit(loads.EXPENSE).alias("movement_type"),
                                           F.col("supplier_id").alias("party_id")))
             .distinct().withColumn("registered", F.lit(True)))
    return (skipped.join(known, ["movement_type", "party_id"], "left")
            .withColumn("registered", F.coalesce("registered", F.lit(False))))


def recover_skipped_movements(store: LedgerStore, donations: DataFrame, payments: DataFrame,
                              user: str = "recuperacion_carga",
                              at: datetime.datetime | None = None) -> DataFrame:
    """Book the skipped movements of registered parties under new ids, with one ``INSERT``
    audit row each; returns all skipped movements. Those booked are not found again."""
    run_id = f"recovered-{uuid.uuid4().hex[:12]}"
    ledger = store.read("ledger_entries")
    found = materialize(skipped_movements(donations, payments, ledger, store.read("donor_registry"),
                                          store.read("supplier_registry")), "skipped_movements")
    new = loads.assign_movement_ids(found.filter("registered"), ledger)
    store.append("ledger_entries", new.select(*LEDGER_ENTRIES.fieldNames()), run_id)
    at = at or datetime.datetime.now(datetime.UTC).replace(tzinfo=None, microsecond=0)
    booked = store.read_batch("ledger_entries", run_id)
    store.append("ledger_audit", audit.audit_insert(booked, store.read("ledger_audit"), user, at), run_id)
    return found.select("movement_type", "src_file", "line_no", "party_id", "account_no",
                        "movement_date", "amount", "registered")


RECOVER_SKIPPED_MOVEMENTS_SQL = f"""
WITH moves AS (SELECT DISTINCT ON (movement_type, src_file, line_no) *,
                      coalesce(donor_id, supplier_id) AS party_id
               FROM ({loads.MOVES_SQL}) WHERE amount > 0 AND coalesce(donor_id, supplier_id) IS NOT NULL),
     same AS (SELECT m.movement_type, m.src_file, m.line_no,
                     CASE m.movement_type WHEN 'INGRESO' THEN l.donor_id ELSE l.supplier_id END AS booked
              FROM moves m JOIN ledger_entries l USING (movement_date, amount, account_no, movement_type))
SELECT movement_type, src_file, line_no, party_id, account_no, movement_date, amount,
       CASE movement_type WHEN 'INGRESO' THEN party_id IN (SELECT donor_id FROM donor_registry)
            ELSE party_id IN (SELECT supplier_id FROM supplier_registry) END AS registered
FROM moves m
WHERE EXISTS (FROM same s WHERE (s.movement_type, s.src_file, s.line_no) = (m.movement_type, m.src_file, m.line_no))
  AND NOT EXISTS (FROM same s WHERE (s.movement_type, s.src_file, s.line_no)
                                    = (m.movement_type, m.src_file, m.line_no) AND s.booked = m.party_id)"""
