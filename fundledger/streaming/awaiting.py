"""Movements that wait for their donor or supplier, with Structured Streaming.

Both feeds and both party registries are read as one stream, in any order of arrival. A
movement whose party is registered goes to the ledger at once. Any other waits until its
party arrives, however late that is, and then goes to the ledger too.

What has arrived is kept in the store as committed batches: the parties, each once, and
the movements, marked if they had to wait. A micro-batch joins its movements with all
parties, and the waiting ones only with parties that are new in it, so the work is done
by joins of whole tables and not party by party. A movement is held while its party is
missing. All steps of a micro-batch are known by its number, so one that runs again after a
stop takes up at the first step that is missing and appends nothing twice.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.plans import loads
from fundledger.schemas import EXPENSE, INCOME, LEDGER_ENTRIES
from fundledger.sources.store import LedgerStore, read_committed
from fundledger.streaming.feeds import FeedStream, raw_lines

PARTY = ["movement_type", "party_id"]
PARTY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PARTY])
MOVEMENT_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("line_no", T.LongType()),
     *[f for f in LEDGER_ENTRIES.fields if f.name != "movement_id"],
     T.StructField("party_id", T.StringType()), T.StructField("waits", T.BooleanType())])


class AwaitingStream(FeedStream):
    """Loads movements into a ledger store as their parties become known.

    ``donations``, ``payments``, ``donors`` and ``suppliers`` are streaming DataFrames with
    the columns of the feeds and registries. Movements are compared with the ledger without
    this store's streamed batches, so that repeated lines are all kept and a restart
    decides as the first start did. Keep one ``checkpoint`` for the life of the store.
    """

    def __init__(self, spark: SparkSession, store: LedgerStore, donations: DataFrame,
                 payments: DataFrame, donors: DataFrame, suppliers: DataFrame, checkpoint: str,
                 user: str = "carga_continua"):
        super().__init__(spark, store, incoming="", user=user)
        self.donations, self.payments = donations, payments
        self.donors, self.suppliers = donors, suppliers
        self.checkpoint = checkpoint
        self._parties = f"{store.root}/arrived_parties"
        self._movements = f"{store.root}/arrived_movements"

    def _arrivals(self) -> DataFrame:
        """All four streams as one, in the layout of feed files; a party is a row that has
        only its number."""
        parties = [df.select(F.lit(kind).alias("feed"), F.col(key).alias(column))
                   for df, key, kind, column in ((self.donors, "donor_id", "donor", "donor_no"),
                                                 (self.suppliers, "supplier_id", "supplier", "supplier_no"))]
        lines = raw_lines(self.donations, self.payments)
        return (lines.unionByName(parties[0], allowMissingColumns=True)
                .unionByName(parties[1], allowMissingColumns=True))

    def _keep(self, folder: str, rows: DataFrame, key: str) -> None:
        """Write one micro-batch's rows, unless that was done before a stop."""
        if not self._committed(folder, f"{key}-"):
            rows.write.parquet(f"{folder}/batch={key}-{uuid.uuid4().hex[:8]}")

    def _arrived(self, folder: str, schema: T.StructType) -> DataFrame:
        return read_committed(self.spark, folder, schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the movements that one micro-batch releases, unless that was done before a stop."""
        done = self._complete_pending()
        key = hashlib.sha256(f"{self.checkpoint}\n{batch_id}".encode()).hexdigest()[:16]
        if any(batch.split("-")[2] == key for batch in done):
            return
        this = F.col("batch").startswith(f"{key}-")
        kinds = {k: batch_df.filter(F.col("feed") == k) for k in ("donation", "payment", "donor", "supplier")}
        parties = (kinds["donor"].select(F.lit(INCOME).alias("movement_type"), F.col("donor_no").alias("party_id"))
                   .unionByName(kinds["supplier"].select(F.lit(EXPENSE).alias("movement_type"),
                                                         F.col("supplier_no").alias("party_id")))
                   .filter("party_id IS NOT NULL").distinct())
        known = self._arrived(self._parties, PARTY_SCHEMA)
        self._keep(self._parties, parties.join(known, PARTY, "left_anti"), key)

        known = self._arrived(self._parties, PARTY_SCHEMA)
        moves = loads.valid_movements(loads.feed_movements(kinds["donation"], kinds["payment"]))
        stored = loads.stored_fingerprints(self.store.read_without("ledger_entries", "stream-"))
        moves = (moves.join(stored, loads.FINGERPRINT, "left_anti")
                 .withColumn("party_id", F.coalesce("donor_id", "supplier_id"))
                 .join(known.select(*PARTY, F.lit(False).alias("waits")), PARTY, "left")
                 .withColumn("waits", F.coalesce("waits", F.lit(True))))
        self._keep(self._movements, moves.select(*MOVEMENT_SCHEMA.fieldNames()), key)

        arrived = self._arrived(self._movements, MOVEMENT_SCHEMA)
        waited = (arrived.filter(~this & F.col("waits"))
                  .join(known.filter(this).select(*PARTY), PARTY, "left_semi"))
        released = arrived.filter(this & ~F.col("waits")).unionByName(waited.select(*arrived.columns))
        self._append_lines(released.drop("party_id", "waits", "batch"), key, done)

    def run(self) -> None:
        """Process all that has arrived by now, then stop."""
        query = (self._arrivals().writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def _held(self) -> DataFrame:
        waiting = self._arrived(self._movements, MOVEMENT_SCHEMA).filter("waits")
        return waiting.join(self._arrived(self._parties, PARTY_SCHEMA), PARTY, "left_anti")

    def read_held(self) -> DataFrame:
        """The movements that still wait for their party."""
        return self._held().select(*[f.name for f in MOVEMENT_SCHEMA.fields[:-2]])

    def movements(self) -> DataFrame:
        """All movements that arrived, with ``party_id`` and whether they are ``held``."""
        appended = self.read_lines().drop("movement_id").withColumn("held", F.lit(False))
        every = appended.unionByName(self.read_held().withColumn("held", F.lit(True)))
        return every.select("src_file", "line_no", "movement_type",
                            F.coalesce("donor_id", "supplier_id").alias("party_id"), "account_no",
                            "movement_date", "amount", "held")
