"""Feed value parsing on hand-made dirty values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fundledger.functions import parsing as P


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_repair_mojibake(spark):
    got = one_col(spark, ["PerÃº", "Perú x", "€ 5", None, "plain"], P.repair_mojibake)
    assert got == ["Perú", "Perú x", "€ 5", None, "plain"]
    lossy = one_col(spark, ["Perú x"], P.repair_mojibake_lossy)
    assert lossy == ["Per x"]


def test_yes_no(spark):
    got = one_col(spark, ["  si ", "NO", "Sí", "", None, "no\t"], P.parse_yes_no)
    assert got == [True, False, None, None, None, False]


def test_dates(spark):
    got = one_col(spark, ["2024-02-03", "2024-02-03 10:00:00", "2024-02-30", "zz",
                          " 02/03/2024 ", "13/01/2024", "2024-2-3", None], P.parse_feed_date)
    d = dt.date(2024, 2, 3)
    assert got == [d, d, None, None, d, None, None, None]


def test_amounts(spark):
    got = one_col(spark, ["1e3", "0.005", "0.004", "-5", "$5", "1.234,50", " 12.5\t",
                          "1.5e3", "", None], P.parse_amount)
    assert got == [Decimal("1000.00"), Decimal("0.01"), Decimal("0.00"), Decimal("-5.00"),
                   None, None, Decimal("12.50"), Decimal("1500.00"), None, None]


def test_accounts(spark):
    got = one_col(spark, ["410100", "410100.0", " 410100 ", "", None, "abc"],
                  P.clean_account)
    assert got == ["410100", "410100", "410100", None, None, "abc"]


def test_tax_text(spark):
    # A no-break space and a tab around the value.
    got = one_col(spark, [" RazÃ³n\t", None], P.clean_tax_text)
    assert got == ["Razón", None]
