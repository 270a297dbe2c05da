"""Parsing expressions against plain-Python versions of the same rules, on
generated strings (each generated batch is parsed in one Spark job)."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundledger.functions import parsing as P

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.select(expr(F.col("v"))).orderBy("i").collect()] if values else []


def amount_ref(s):
    if s is None:
        return None
    t = s.strip(" \t ")
    if not NUMBER.fullmatch(t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 13 else None


amount_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-+eE $,\t a", max_size=12),
    st.builds(lambda i, f, e: f"{i}.{f}" + (f"e{e}" if e is not None else ""),
              st.integers(-10**6, 10**6), st.integers(0, 9999),
              st.one_of(st.none(), st.integers(-3, 3))))


@SETTINGS
@given(st.lists(amount_text, min_size=1, max_size=60))
def test_amounts_match_reference(spark, values):
    got = spark_values(spark, values, P.parse_amount)
    assert got == [amount_ref(v) for v in values]


def date_ref(s):
    if s is None:
        return None
    t = s.strip(" \t ")
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
                         (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
                         (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y")):
        if re.fullmatch(pattern, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


two = st.integers(0, 39).map(lambda n: f"{n:02d}")
year = st.integers(1900, 2100).map(str)
date_text = st.one_of(
    st.none(),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", year, two, two),
    st.builds(lambda y, m, d, h: f"{y}-{m}-{d} {h}:{h}:{h}", year, two, two,
              st.integers(0, 23).map(lambda n: f"{n:02d}")),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", two, two, year),
    st.builds(lambda s, pad: f"{pad}{s}{pad}", st.builds(lambda y, m, d: f"{y}-{m}-{d}",
                                                          year, two, two),
              st.sampled_from(["", " ", "\t", "  "])),
    st.text(alphabet="0123456789-/: ", max_size=12))


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=60))
def test_dates_match_reference(spark, values):
    got = spark_values(spark, values, P.parse_feed_date)
    assert got == [date_ref(v) for v in values]


def repair_ref(s):
    if s is None or any(ord(ch) > 0xFF for ch in s):
        return s
    try:
        return s.encode("latin-1").decode("utf-8")
    except UnicodeDecodeError:
        return s


# Made-up text: plain, accented, and accented text garbled by a Latin-1 read.
words = st.sampled_from(["Perú", "Bahía", "año", "€ 5", "plain", "Ñandú", "x", ""])
garbled = words.map(lambda w: w.encode("utf-8").decode("latin-1") if "€" not in w else w)
repair_text = st.one_of(st.none(), words, garbled,
                        st.text(alphabet="aéÃ©³Â ", max_size=6))


@SETTINGS
@given(st.lists(repair_text, min_size=1, max_size=60))
def test_repair_matches_reference(spark, values):
    got = spark_values(spark, values, P.repair_mojibake)
    assert got == [repair_ref(v) for v in values]
