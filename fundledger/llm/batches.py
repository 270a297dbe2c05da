"""Size of the batches in which Spark hands texts to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(df: DataFrame, size: str = "4m") -> DataFrame:
    """``df``, after setting its session to send rows to Python in batches of
    about ``size``, unless the session names a size of its own.

    Each task holds its batch several times, in the JVM and in Python. Spark's
    default of 64 MB suits narrow rows of numbers; with texts it costs an
    executor hundreds of megabytes for each core. Results don't depend on it.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, size)
    return df
