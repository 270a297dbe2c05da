"""Model quality on held-out data."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledger_checks import data_dir
from fundledger import jobs
from fundledger.plans import models
from fundledger.sources.tables import open_tables


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_lapse_scores_rank_true_lapses(spark, folder):
    d = data_dir(folder)
    t = open_tables(spark, d)
    cut = dt.date(2024, 7, 1)
    scores = jobs.donor_lapse_model(spark, d)
    recent = models.lapse_features(t.ledger_entries, t.donor_registry, t.donor_status_log, cut)
    assert scores.count() == recent.count()
    assert scores.join(recent, "donor_id", "left_anti").count() == 0
    truth = (scores.join(models.lapse_labels(t.ledger_entries, cut), "donor_id", "left")
             .withColumn("label", F.when(F.col("_gave").isNull(), 1.0).otherwise(0.0)))
    assert scores.filter((F.col("lapse_probability") < 0)
                         | (F.col("lapse_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability",
                                        labelCol="label").evaluate(truth)
    assert auc >= 0.65, auc


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_account_suggestion_beats_majority_on_held_out_rows(spark, folder):
    d = data_dir(folder)
    t = open_tables(spark, d)
    accounts = models.income_accounts(t.account_chart)
    labelled = models.labelled_donations(t.ledger_entries, t.account_chart)
    # Held-out split of the labelled rows by id, used only to measure accuracy.
    train = labelled.filter(F.col("movement_id") % 5 != 0)
    test = labelled.filter(F.col("movement_id") % 5 == 0)
    model = models.train_account_model(train, t.donor_registry, t.donor_status_log, accounts)
    pred = models.predict_accounts(model, test, t.donor_registry, t.donor_status_log,
                                   accounts)
    scored = pred.join(test.select("movement_id", "account_no"), "movement_id")
    acc = scored.agg(F.avg((F.col("suggested_account") == F.col("account_no")).cast("double")))
    acc = acc.first()[0]
    top = train.groupBy("account_no").count().orderBy(F.desc("count")).first()[0]
    majority = test.agg(F.avg((F.col("account_no") == top).cast("double"))).first()[0]
    assert acc >= 0.45 and acc > majority, (acc, majority)
    out = jobs.income_account_suggestion(spark, d)
    targets = t.ledger_entries.filter("movement_type = 'INGRESO' AND account_no = '419900'")
    assert out.count() == targets.count()
    assert out.filter(~F.col("suggested_account").isin(accounts)).count() == 0


def test_forecast_has_six_future_months(spark):
    d = data_dir("sf0.01")
    rows = jobs.monthly_income_forecast(spark, d).collect()
    assert len(rows) == 6
    assert all(r["lower"] <= r["forecast_income"] <= r["upper"] for r in rows)
    months = [r["month"] for r in rows]
    assert months == sorted(months) and len(set(months)) == 6


def test_models_run_after_a_dashboard_refresh(spark):
    d = data_dir("odd")
    jobs.dashboard_refresh(spark, d).collect()
    assert jobs.donor_lapse_model(spark, d).count() >= 0


def test_models_run_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    d = data_dir("sf0.001")
    assert jobs.donor_lapse_model(spark, d).agg(F.sum("lapse_probability")).first()[0] > 0
    assert jobs.income_account_suggestion(spark, d).agg(F.sum("confidence")).first()[0] > 0


def test_lapse_model_takes_donors_with_more_refunds_than_gifts(spark):
    t = open_tables(spark, data_dir("sf0.001"))
    refunded = F.pmod(F.xxhash64("donor_id"), F.lit(4)) == 0
    ledger = t.ledger_entries.withColumn("amount", F.when(refunded, -F.col("amount")).otherwise(F.col("amount")))
    scores = models.donor_lapse_model(ledger, t.donor_registry, t.donor_status_log)
    assert scores.filter(refunded).count() > 0
    assert scores.filter("lapse_probability BETWEEN 0 AND 1").count() == scores.count()


def test_forecast_backtest_beats_last_year_mean(spark):
    from fundledger.plans.models import monthly_income, monthly_income_forecast
    t = open_tables(spark, data_dir("sf0.1"))
    actual = {r["month"]: r["income"] for r in monthly_income(t.ledger_entries).collect()}
    ours, naive = [], []
    for origin in (dt.date(2023, 7, 1), dt.date(2024, 1, 1), dt.date(2024, 7, 1),
                   dt.date(2025, 1, 1)):
        hist = t.ledger_entries.filter(F.col("movement_date") < F.lit(origin))
        rows = monthly_income_forecast(hist).collect()
        base = [actual[m] for m in sorted(actual) if m < origin][-12:]
        mean12 = sum(base) / len(base)
        for r in rows:
            if r["month"] in actual:
                ours.append(abs(r["forecast_income"] - actual[r["month"]]) / actual[r["month"]])
                naive.append(abs(mean12 - actual[r["month"]]) / actual[r["month"]])
    assert len(ours) == 24
    assert sum(ours) / len(ours) <= 1.05 * sum(naive) / len(naive)
