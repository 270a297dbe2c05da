"""Changes to stored tables: donor status requests, party deletions and
ledger edits.

Stored Parquet tables are not updated in place: each function returns the
next version of a table, which the caller writes to a new location. Queued
requests are applied "one at a time in arrival order", but the result of
that sequence is computed set-wise:

* status requests: a request is valid when its date is not before the
  running maximum of the donor's stored current start and the dates of the
  donor's earlier requests; each accepted row then ends where the donor's
  next accepted one starts. Both steps use range-partitioned operators, so a
  donor with a long queue is spread over several tasks;
* ledger edits: only edits before a movement's first delete take effect,
  and the last of them wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.functions.images import movement_image
from fundledger.operators.ordering import positions, running_total
from fundledger.schemas import MOVEMENT_COLUMNS

STATUS_COLUMNS = ["status_id", "donor_id", "valid_from", "valid_to", "active", "frequency",
                  "is_current"]
STATUS_KINDS = ("deactivate", "reactivate")


def status_requests(requests: DataFrame, status: DataFrame, donors: DataFrame,
                    kinds=STATUS_KINDS) -> tuple[DataFrame, DataFrame]:
    """Check queued status requests of the given kinds.

    Returns ``(accepted, rejected)``. Rejection reasons, first match:
    ``null_party``, ``null_date``, ``unknown_donor``, ``date_before_current``
    (earlier than the latest start among the donor's current rows at that
    point of the queue).
    """
    reqs = requests.filter(F.col("request_kind").isin(list(kinds)))
    registered = donors.select(F.col("donor_id").alias("party_id")).distinct() \
        .withColumn("_known", F.lit(True))
    stored_start = (status.filter(F.col("is_current")).groupBy("donor_id")
                    .agg(F.max("valid_from").alias("_stored_start"))
                    .withColumnRenamed("donor_id", "party_id"))
    checked = (reqs.join(registered, "party_id", "left")
               .join(stored_start, "party_id", "left"))
    valid_so_far = (F.col("party_id").isNotNull() & F.col("effective_date").isNotNull()
                    & F.col("_known").isNotNull())
    checked = running_total(
        checked.withColumn("_valid_date", F.when(valid_so_far, F.col("effective_date"))),
        ["request_id"], "_valid_date", "_prior", groups=["party_id"], how="max",
        include_current=False)
    floor = F.greatest(F.col("_stored_start"), F.col("_prior"))
    reason = (F.when(F.col("party_id").isNull(), F.lit("null_party"))
               .when(F.col("effective_date").isNull(), F.lit("null_date"))
               .when(F.col("_known").isNull(), F.lit("unknown_donor"))
               .when(F.col("effective_date") < floor, F.lit("date_before_current")))
    decided = checked.withColumn("reason", reason)
    base = requests.columns
    accepted = decided.filter(F.col("reason").isNull()).select(*base)
    rejected = decided.filter(F.col("reason").isNotNull()).select(*base, "reason")
    return accepted, rejected


def apply_status_requests(requests: DataFrame, status: DataFrame, donors: DataFrame,
                          kinds=STATUS_KINDS) -> tuple[DataFrame, DataFrame]:
    """The next status table after the accepted requests, and the rejects.

    Each accepted request on date d ends the donor's current rows at d and
    opens a current row from d: inactive with no frequency for a
    deactivation, active with the request's frequency for a reactivation.
    New ids are the stored maximum plus the request id, so they are
    distinct and above every stored id without a global sort.
    """
    accepted, rejected = status_requests(requests, status, donors, kinds)
    top = status.select(F.coalesce(F.max("status_id"), F.lit(0))).scalar()
    # Each accepted request ends where the donor's next accepted one starts:
    # the next one is found by position, not by a window over the donor.
    ranked = positions(accepted, ["request_id"], "_k", groups=["party_id"])
    following = ranked.select("party_id", (F.col("_k") - 1).alias("_k"),
                              F.col("effective_date").alias("_next_date"),
                              F.lit(True).alias("_has_next"))
    chained = ranked.join(following, ["party_id", "_k"], "left")
    new_rows = (chained.select(
        (top + F.col("request_id")).alias("status_id"),
        F.col("party_id").alias("donor_id"),
        F.col("effective_date").alias("valid_from"),
        F.col("_next_date").alias("valid_to"),
        (F.col("request_kind") == "reactivate").alias("active"),
        F.when(F.col("request_kind") == "reactivate", F.col("frequency"))
         .alias("frequency"),
        F.col("_has_next").isNull().alias("is_current")))
    first_change = (accepted.groupBy(F.col("party_id").alias("donor_id"))
                    .agg(F.min_by("effective_date", "request_id").alias("_closed_at")))
    touched = status.join(first_change, "donor_id", "left")
    closes = F.col("is_current") & F.col("_closed_at").isNotNull()
    kept = touched.select(
        "status_id", "donor_id", "valid_from",
        F.when(closes, F.col("_closed_at")).otherwise(F.col("valid_to")).alias("valid_to"),
        "active", "frequency",
        F.when(closes, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"))
    return kept.unionByName(new_rows).select(*STATUS_COLUMNS), rejected


def delete_parties(requests: DataFrame, donors: DataFrame, suppliers: DataFrame,
                   ledger: DataFrame) -> DataFrame:
    """Outcome of each deletion request, in queue order.

    ``unknown`` when the party is NULL, not registered, or already deleted
    by an earlier request; ``blocked`` when the ledger names it as donor or supplier;
    ``deleted`` otherwise (only the first such request of a party).
    """
    reqs = requests.filter(F.col("request_kind").isin("delete_donor", "delete_supplier"))
    registered = (donors.select(F.lit("delete_donor").alias("request_kind"),
                                F.col("donor_id").alias("party_id"))
                  .unionByName(suppliers.select(F.lit("delete_supplier").alias("request_kind"),
                                                F.col("supplier_id").alias("party_id")))
                  .distinct().withColumn("_known", F.lit(True)))
    referenced = (ledger.select(F.col("donor_id").alias("party_id"))
                  .unionByName(ledger.select(F.col("supplier_id").alias("party_id")))
                  .filter(F.col("party_id").isNotNull()).distinct()
                  .withColumn("_used", F.lit(True)))
    keys = ["request_kind", "party_id"]
    decided = reqs.join(registered, keys, "left").join(referenced, "party_id", "left")
    deletable = F.col("_known").isNotNull() & F.col("_used").isNull()
    first = (decided.filter(deletable).groupBy(*keys)
             .agg(F.min("request_id").alias("_first")))
    out = decided.join(first, keys, "left")
    outcome = (F.when(F.col("_known").isNull(), F.lit("unknown"))
                .when(F.col("_used").isNotNull(), F.lit("blocked"))
                .when(F.col("request_id") == F.col("_first"), F.lit("deleted"))
                .otherwise(F.lit("unknown")))
    return out.select("request_id", "party_id", "request_kind", outcome.alias("outcome"))


def without_deleted(outcomes: DataFrame, kind: str, table: DataFrame, key: str) -> DataFrame:
    """``table`` without the rows of parties deleted by ``kind`` requests
    (the cascade to status and tax rows uses the same anti join)."""
    gone = (outcomes.filter((F.col("outcome") == "deleted") & (F.col("request_kind") == kind))
            .select(F.col("party_id").alias(key)))
    return table.join(gone, key, "left_anti")


# Ledger edits --------------------------------------------------------------

def effective_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits that take effect, with the movement's state before each.

    An edit takes effect when its movement exists (edits cannot create
    movements) and no earlier edit deleted it. ``_old_*`` columns hold the
    state before the edit: the previous effective update's values, or the
    stored row for the first one. The previous edit is found by its
    position among the movement's edits (range-partitioned, so a movement
    with a long queue of edits is not one task's work).
    """
    stored = ledger.select(*[F.col(c).alias(f"_s_{c}") for c in MOVEMENT_COLUMNS])
    on_known = edits.join(stored, edits["movement_id"] == stored["_s_movement_id"])
    first_delete = (edits.filter(F.col("edit_kind") == "delete").groupBy("movement_id")
                    .agg(F.min("edit_id").alias("_deleted_by")))
    live = (on_known.join(first_delete, "movement_id", "left")
            .filter(F.col("_deleted_by").isNull() | (F.col("edit_id") <= F.col("_deleted_by"))))
    values = [c for c in MOVEMENT_COLUMNS if c != "movement_id"]
    ranked = positions(live, ["edit_id"], "_k", groups=["movement_id"])
    previous = ranked.select("movement_id", (F.col("_k") + 1).alias("_k"),
                             F.struct(*values).alias("_prev"))
    out = ranked.join(previous, ["movement_id", "_k"], "left")
    for c in values:
        out = out.withColumn(f"_old_{c}", F.when(F.col("_prev").isNotNull(), F.col("_prev")[c])
                             .otherwise(F.col(f"_s_{c}")))
    return out.drop(*[f"_s_{c}" for c in MOVEMENT_COLUMNS], "_deleted_by", "_prev", "_k")


def apply_ledger_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """The ledger after every queued edit: deleted movements removed, and
    updated ones holding their last effective update's values."""
    live = effective_edits(ledger, edits)
    deleted = live.filter(F.col("edit_kind") == "delete").select("movement_id")
    last = (live.filter(F.col("edit_kind") == "update").groupBy("movement_id")
            .agg(F.max_by(F.struct(*[c for c in MOVEMENT_COLUMNS if c != "movement_id"]),
                          "edit_id").alias("_v")))
    updated = last.select("movement_id", *[F.col("_v")[c].alias(c) for c in MOVEMENT_COLUMNS
                                           if c != "movement_id"])
    untouched = ledger.join(last.select("movement_id"), "movement_id", "left_anti")
    return (untouched.unionByName(updated)
            .join(deleted, "movement_id", "left_anti")
            .select(*MOVEMENT_COLUMNS))


def audit_ledger_edits(ledger: DataFrame, edits: DataFrame, audit: DataFrame) -> DataFrame:
    """The audit rows applying the edits writes: ``UPDATE`` with both images
    (even when nothing changed) and ``DELETE`` with the old image. Ids are
    the stored maximum plus the edit id: distinct, above every stored id and
    rising with the edit order."""
    live = effective_edits(ledger, edits)
    top = audit.select(F.coalesce(F.max("audit_id"), F.lit(0))).scalar()
    old = _old_image()
    is_update = F.col("edit_kind") == "update"
    return (live.select(
        "edit_id",
        (top + F.col("edit_id")).alias("audit_id"),
        F.when(is_update, F.lit("UPDATE")).otherwise(F.lit("DELETE")).alias("action"),
        "user_name",
        F.col("requested_at").alias("changed_at"),
        "movement_id",
        old.alias("old_row"),
        F.when(is_update, movement_image()).alias("new_row")))


def _old_image() -> F.Column:
    return movement_image_from({c: (F.col("movement_id") if c == "movement_id"
                                    else F.col(f"_old_{c}")) for c in MOVEMENT_COLUMNS})


def movement_image_from(cols: dict) -> F.Column:
    """JSON image of a movement given its column expressions."""
    frame = F.struct(*[cols[c].alias(c) for c in MOVEMENT_COLUMNS])
    return F.to_json(F.struct(
        frame["movement_id"].cast("long").alias("movement_id"),
        frame["movement_type"].alias("movement_type"),
        frame["donor_id"].alias("donor_id"),
        frame["supplier_id"].alias("supplier_id"),
        frame["account_no"].alias("account_no"),
        F.date_format(frame["movement_date"], "yyyy-MM-dd").alias("movement_date"),
        frame["amount"].cast("decimal(15,2)").alias("amount"),
        frame["concept"].alias("concept")), {"ignoreNullFields": "false"})
