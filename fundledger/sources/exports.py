"""The ledger exported as one folder per month.

Rows are written under ``<root>/month=<first day>/version=<run id>/``; rows
without a date go to the NULL month folder. Reports that filter on the month
read only its folders (partition pruning). Rewriting a month writes a new
version folder inside that month only; readers take each month's latest
version, so the rewrite replaces the month for them while earlier files
stay untouched until someone removes them on purpose. ``_versions`` records the
months that each version covers, so a month that lost all its rows reads back
empty and an unfinished export is not seen.

Before writing, rows are range-partitioned and sorted by date: each task
holds a contiguous date range, so a month gets a few files (a busy month
is split across tasks) and each file's date statistics are narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.functions.parsing import month_start
from fundledger.schemas import LEDGER_ENTRIES
from fundledger.session import shuffle_partitions
from fundledger.sources.store import read_committed

EXPORT_SCHEMA = T.StructType(LEDGER_ENTRIES.fields + [
    T.StructField("month", T.DateType()), T.StructField("version", T.StringType())])
COVERED = T.StructType([T.StructField("month", T.DateType()),
                        T.StructField("whole", T.BooleanType())])


def write_month_export(ledger: DataFrame, root: str, version: str,
                       months: list | None = None) -> None:
    """Write the ledger (or only the given months) as a new version."""
    spark = ledger.sparkSession
    rows = ledger.withColumn("month", month_start("movement_date"))
    if months is not None:
        rows = rows.filter(F.col("month").isin([F.lit(m).cast("date") for m in months]))
    (rows.withColumn("version", F.lit(version))
     .repartitionByRange(shuffle_partitions(spark), "movement_date", "movement_id")
     .sortWithinPartitions("movement_date", "movement_id")
     .write.mode("append").partitionBy("month", "version").parquet(root))
    covered = F.array(*[F.lit(m).cast("date") for m in ([None] if months is None else months)])
    (spark.range(1, numPartitions=1)
     .select(F.explode(covered.cast("array<date>")).alias("month"), F.lit(months is None).alias("whole"))
     .write.parquet(f"{root}/_versions/version={version}"))


def read_month_export(spark: SparkSession, root: str, months: list | None = None) -> DataFrame:
    """The exported ledger: every month's latest version (or only the given
    months), with the month column."""
    df = spark.read.schema(EXPORT_SCHEMA).parquet(root)
    if months is not None:
        df = df.filter(F.col("month").isin([F.lit(m).cast("date") for m in months]))
    covered = read_committed(spark, f"{root}/_versions", COVERED, key="version")
    whole = covered.filter("whole").select(F.max("version")).scalar()
    own = (covered.filter("NOT whole").groupBy("month").agg(F.max("version").alias("_own")))
    return (df.join(own, "month", "left")
            .filter(F.col("version") == F.greatest("_own", whole))
            .select(*LEDGER_ENTRIES.fieldNames(), "month"))


def month_export_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per month folder, as read back."""
    return (read_month_export(spark, root).groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_rows")))
