"""Distributed ordering operators against pandas on data with a hot key."""

import random

import pandas as pd

from fundledger.operators.ordering import first_per_key, positions, running_sum, running_total


def sample(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    # A third of the rows share one key; some keys are NULL.
    rows = [("hot" if rnd.random() < 0.34 else (None if rnd.random() < 0.05
                                                 else f"k{rnd.randrange(50)}"),
             i, rnd.choice([None, rnd.randrange(1000)]))
            for i in range(n)]
    return spark.createDataFrame(rows, "g string, seq long, v long"), pd.DataFrame(
        rows, columns=["g", "seq", "v"])


def test_positions_within_groups(spark):
    df, pdf = sample(spark)
    got = {r["seq"]: r["pos"] for r in positions(df, ["seq"], "pos", groups=["g"]).collect()}
    pdf["key"] = pdf["g"].fillna("<null>")
    want = pdf.sort_values("seq").groupby("key").cumcount() + 1
    assert got == dict(zip(pdf.loc[want.index, "seq"], want))


def test_running_max_before_and_sum(spark):
    df, pdf = sample(spark)
    pdf["key"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values("seq")
    mx = running_total(df, ["seq"], "v", "m", groups=["g"], how="max", include_current=False)
    got = {r["seq"]: r["m"] for r in mx.collect()}
    prev = pdf.groupby("key")["v"].transform(lambda s: s.shift(1).cummax().ffill())
    for seq, want in zip(pdf["seq"], prev):
        assert got[seq] == (None if pd.isna(want) else int(want))
    total = {r["seq"]: r["t"] for r in running_sum(df.fillna(0, ["v"]), ["seq"], "v", "t").collect()}
    cum = pdf["v"].fillna(0).cumsum()
    assert all(total[s] == c for s, c in zip(pdf["seq"], cum))


def test_first_per_key_keeps_smallest_order(spark):
    df, pdf = sample(spark)
    got = {r["g"]: r["seq"] for r in first_per_key(df, ["g"], ["seq"], ["seq"]).collect()}
    want = pdf.groupby(pdf["g"].fillna("<null>"))["seq"].min()
    assert {("<null>" if k is None else k): v for k, v in got.items()} == want.to_dict()
