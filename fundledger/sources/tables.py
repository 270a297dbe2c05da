"""Access to the stored tables, feeds and queues kept as Parquet.

A folder holds one ``<name>.parquet`` per table. Reads are lazy, so each
job's filters and column choices reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundledger.schemas import ALL_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class TableFolder:
    """Lazy accessor: ``TableFolder(spark, root).ledger_entries``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"


def open_tables(spark: SparkSession, root: str) -> TableFolder:
    return TableFolder(spark, root)


def seed_accounts(spark: SparkSession, rows: list[tuple]) -> tuple[DataFrame, DataFrame]:
    """A chart of accounts from the caller's rows ``(account_no,
    account_name, account_type, description)``, with the key, presence and
    domain findings for it (empty when the chart is sound)."""
    from fundledger.plans import integrity
    from fundledger.schemas import ACCOUNT_CHART
    chart = spark.createDataFrame(rows, ACCOUNT_CHART)
    only = {"account_chart": chart}
    keys = integrity.check_primary_keys(only).selectExpr(
        "table_name", "'check_primary_keys' AS rule", "row_key")
    findings = (keys.unionByName(integrity.row_rule_violations(only)))
    return chart, findings
