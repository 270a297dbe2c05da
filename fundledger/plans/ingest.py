"""The incremental load: raw feeds into the stored tables.

One run reads both feeds, builds the candidate rows of every table (see
:mod:`fundledger.plans.loads`), validates them against the ledger's rules,
appends the accepted rows and quarantines the rest with the rule they
broke and their source line. Parents are decided and written before their
children, so a child's reference check reads the parents that were
actually appended. New status, movement and audit ids continue above the
stored maxima.

Re-running over the same feeds appends nothing: every candidate is an anti
join against what is stored, and a status line that was turned down is
remembered with its file, so another line can't take its place later. If a run stopped after appending movements but
before logging them, the next run first writes the missing ``INSERT`` audit
rows.
"""

from __future__ import annotations

import datetime
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.plans import audit, loads
from fundledger.plans.integrity import WIDTHS
from fundledger.operators.materialize import materialize
from fundledger.operators.ordering import positions
from fundledger.schemas import EXPENSE, INCOME, STORED_TABLES
from fundledger.sources.store import LedgerStore, read_committed

LOAD_TABLES = ["donor_registry", "donor_tax_records", "donor_status_log", "supplier_registry",
               "supplier_tax_records", "ledger_entries", "ledger_audit"]
TURNED_DOWN = T.StructType([T.StructField("donor_id", T.StringType()),
                            T.StructField("valid_from", T.DateType()),
                            T.StructField("src_file", T.StringType())])


def _first_failure(rules: list[tuple[str, F.Column]]) -> F.Column:
    """Name of the first rule whose failure condition is true, else NULL."""
    out = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _width_rules(cols: list[str]) -> list[tuple[str, F.Column]]:
    return [("check_widths", reduce(lambda a, b: a | b,
                                    [F.coalesce(F.length(F.rtrim(F.col(c))) > WIDTHS[c],
                                                F.lit(False)) for c in cols if c in WIDTHS]))]


def _not_null(cols: list[str]) -> list[tuple[str, F.Column]]:
    return [("check_not_null", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))]


def _missing_parent(df: DataFrame, col: str, parents: DataFrame, key: str) -> DataFrame:
    """Flag ``_orphan`` rows whose non-NULL ``col`` matches no parent key."""
    keys = parents.select(F.col(key).alias("_pk")).distinct().withColumn("_found", F.lit(True))
    return (df.join(keys, df[col] == keys["_pk"], "left")
            .withColumn("_orphan", F.col(col).isNotNull() & F.col("_found").isNull())
            .drop("_pk", "_found"))


def _apply_rules(df: DataFrame, rules: list[tuple[str, F.Column]]) -> DataFrame:
    return df.withColumn("rule", _first_failure(rules))


class IncrementalLoad:
    """One load run over a store; ``run`` returns per-table counts."""

    def __init__(self, spark: SparkSession, store: LedgerStore, donations: DataFrame,
                 payments: DataFrame, user: str = "carga_incremental",
                 at: datetime.datetime | None = None):
        self.spark = spark
        self.store = store
        self.donations = donations
        self.payments = payments
        self.user = user
        self.at = at or datetime.datetime.now(datetime.UTC).replace(tzinfo=None,
                                                                        microsecond=0)
        self.run_id = uuid.uuid4().hex[:12]

    def _quarantine(self, table: str, checked: DataFrame, key: str) -> None:
        rejects = checked.filter(F.col("rule").isNotNull())
        rejects.select(F.lit(table).alias("table_name"), "rule",
                       F.col(key).cast("string").alias("row_key"), "src_file", "line_no",
                       F.to_json(F.struct(*[c for c in checked.columns if c != "rule"]))
                       .alias("row")) \
            .write.mode("append").parquet(self.store.quarantine_path(self.run_id))

    def _append(self, table: str, checked: DataFrame) -> None:
        accepted = checked.filter(F.col("rule").isNull()).select(*STORED_TABLES[table].fieldNames())
        self.store.append(table, accepted, self.run_id)

    def _decide(self, table: str, checked: DataFrame, key: str) -> None:
        checked = materialize(checked, "load_candidates")
        self._quarantine(table, checked, key)
        self._append(table, checked)

    def recover_log(self) -> None:
        """Write INSERT audit rows missing after an interrupted run (for
        movements this store appended; gaps in an imported snapshot are
        the separate recovery job's)."""
        missing = audit.load_restart_recovery(self.store.read_appended("ledger_entries"),
                                              self.store.read("ledger_audit"), self.user, self.at)
        self.store.append("ledger_audit", missing, f"{self.run_id}-recovery")

    def run(self) -> DataFrame:
        s = self.store
        self.recover_log()

        donors = loads.load_donors(self.donations, s.read("donor_registry"), with_source=True)
        self._decide("donor_registry", _apply_rules(donors, _not_null(["donor_id", "name"])
                                              + _width_rules(donors.columns)), "donor_id")
        suppliers = loads.load_suppliers(self.payments, s.read("supplier_registry"),
                                         with_source=True)
        self._decide("supplier_registry",
                     _apply_rules(suppliers, _not_null(["supplier_id", "name"])
                            + _width_rules(suppliers.columns)), "supplier_id")

        donor_reg, supplier_reg = s.read("donor_registry"), s.read("supplier_registry")
        for table, cands, key, parents, pkey in (
                ("donor_tax_records",
                 loads.load_donor_tax(self.donations, s.read("donor_tax_records"),
                                      with_source=True),
                 "donor_id", donor_reg, "donor_id"),
                ("supplier_tax_records",
                 loads.load_supplier_tax(self.payments, s.read("supplier_tax_records"),
                                         with_source=True),
                 "supplier_id", supplier_reg, "supplier_id")):
            flagged = _missing_parent(cands, key, parents, pkey)
            rules = (_not_null([key]) + _width_rules(cands.columns)
                     + [("check_foreign_keys", F.col("_orphan"))])
            self._decide(table, _apply_rules(flagged, rules).drop("_orphan"), key)

        self._load_status(donor_reg)
        self._load_movements(donor_reg, supplier_reg)
        return self.counts()

    def _load_status(self, donor_reg: DataFrame) -> None:
        stored = self.store.read("donor_status_log")
        decided_path = f"{self.store.root}/_status_turned_down"
        decided = read_committed(self.spark, decided_path, TURNED_DOWN).drop("batch")
        cands = loads.load_donor_status(self.donations, stored, with_source=True, decided=decided)
        flagged = _missing_parent(cands, "donor_id", donor_reg, "donor_id")
        row_rules = (_not_null(["donor_id", "valid_from", "active", "is_current"])
                     + _width_rules(["donor_id", "frequency"])
                     + [("check_status_dates", F.col("valid_to") < F.col("valid_from")),
                        ("check_current_is_open",
                         F.col("is_current") & F.col("valid_to").isNotNull()),
                        ("check_foreign_keys", F.col("_orphan"))])
        checked = _apply_rules(flagged, row_rules).drop("_orphan")
        # Among open candidates that pass every other rule, the first in
        # file order per donor wins; the others would be a second current row.
        open_ok = checked.filter(F.col("rule").isNull() & F.col("is_current"))
        winners = (open_ok.groupBy("donor_id")
                   .agg(F.min(F.struct("src_file", "line_no")).alias("_w"))
                   .select("donor_id", F.col("_w.src_file").alias("_wf"),
                           F.col("_w.line_no").alias("_wl")))
        checked = (checked.join(winners, "donor_id", "left")
                  .withColumn("rule", F.when(
                      F.col("rule").isNull() & F.col("is_current")
                      & ~((F.col("src_file") == F.col("_wf")) & (F.col("line_no") == F.col("_wl"))),
                      F.lit("check_single_current")).otherwise(F.col("rule")))
                  .drop("_wf", "_wl"))
        top = stored.select(F.coalesce(F.max("status_id"), F.lit(0))).scalar()
        checked = materialize(checked, "load_candidates")
        # A donor that is unknown today may come with a later file, so its rows stay open.
        # Written before the accepted rows: a run that stops in between decides alike again.
        turned_down = checked.filter("rule <> 'check_foreign_keys'").select("donor_id", "valid_from")
        (loads.parsed_status(self.donations)
         .join(turned_down, ["donor_id", "valid_from"], "left_semi")
         .select(*TURNED_DOWN.fieldNames()).distinct()
         .write.parquet(f"{decided_path}/batch={self.run_id}"))
        ok = positions(checked.filter(F.col("rule").isNull()), ["src_file", "line_no"], "_k")
        ok = ok.withColumn("status_id", top + F.col("_k")).drop("_k")
        self._quarantine("donor_status_log", checked.withColumn("status_id", F.lit(None)),
                         "donor_id")
        self.store.append("donor_status_log",
                          ok.select(*STORED_TABLES["donor_status_log"].fieldNames()),
                          self.run_id)

    def _load_movements(self, donor_reg: DataFrame, supplier_reg: DataFrame) -> None:
        ledger = self.store.read("ledger_entries")
        cands = loads.load_movements(self.donations, self.payments, ledger)
        chart = self.store.read("account_chart")
        flagged = _missing_parent(cands, "donor_id", donor_reg, "donor_id") \
            .withColumnRenamed("_orphan", "_no_donor")
        flagged = _missing_parent(flagged, "supplier_id", supplier_reg, "supplier_id") \
            .withColumnRenamed("_orphan", "_no_supplier")
        flagged = _missing_parent(flagged, "account_no", chart, "account_no") \
            .withColumnRenamed("_orphan", "_no_account")
        t, cls = F.col("movement_type"), F.substring(F.col("account_no"), 1, 1)
        rules = (_not_null(["movement_type", "account_no", "movement_date", "amount"])
                 + _width_rules(["movement_type", "donor_id", "supplier_id", "account_no"])
                 + [("check_counterparty",
                     ~(((t == INCOME) & F.col("donor_id").isNotNull()
                        & F.col("supplier_id").isNull())
                       | ((t == EXPENSE) & F.col("supplier_id").isNotNull()
                          & F.col("donor_id").isNull()))),
                    ("check_account_direction",
                     ~(cls.isin("1", "2", "3", "6") | ((cls == "4") & (t == INCOME))
                       | ((cls == "5") & (t == EXPENSE)))),
                    ("check_positive_amount", F.col("amount") <= 0),
                    ("check_foreign_keys", F.col("_no_donor") | F.col("_no_supplier")
                     | F.col("_no_account"))])
        checked = materialize(_apply_rules(flagged, rules)
                             .drop("_no_donor", "_no_supplier", "_no_account"),
                             "load_candidates")
        unassigned = checked.withColumn("movement_id", F.lit(None).cast("long"))
        self._quarantine("ledger_entries", unassigned, "src_file")
        accepted = loads.assign_movement_ids(checked.filter(F.col("rule").isNull()), ledger)
        self.store.append("ledger_entries",
                          accepted.select(*STORED_TABLES["ledger_entries"].fieldNames()),
                          self.run_id)
        moves = self.store.read_batch("ledger_entries", self.run_id)
        log = audit.audit_insert(moves, self.store.read("ledger_audit"), self.user, self.at)
        self.store.append("ledger_audit", log, self.run_id)

    def counts(self) -> DataFrame:
        spark = self.spark
        added = reduce(DataFrame.unionByName, [
            self.store.read_batch(t, self.run_id)
            .agg(F.count(F.lit(1)).alias("added"))
            .select(F.lit(t).alias("table_name"), "added") for t in LOAD_TABLES])
        recovered = (self.store.read_batch("ledger_audit", f"{self.run_id}-recovery")
                     .select(F.count(F.lit(1))).scalar())
        added = added.withColumn("added", F.col("added") + F.when(
            F.col("table_name") == "ledger_audit", recovered).otherwise(0))
        quarantine = self.store.quarantine_path(self.run_id)
        if self.store.exists(quarantine):
            rejected = (spark.read.parquet(quarantine).groupBy("table_name")
                        .agg(F.count(F.lit(1)).alias("rejected")))
        else:
            rejected = spark.createDataFrame([], "table_name string, rejected long")
        return (added.join(rejected, "table_name", "left")
                .select("table_name", "added",
                        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected")))
