"""Cut a plan's lineage by writing it to the shared work folder.

Writing a DataFrame once and reading it back computes its plan a single
time (``checkpoint()`` computes it once to count and again to save), fixes
any nondeterministic part of it (sampling, generated ids), and lets a job
that lost an executor re-read files instead of recomputing from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundledger.session import new_work_dir


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
