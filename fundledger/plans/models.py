"""Predictive jobs on the ledger, trained with Spark ML.

Features are built with DataFrame aggregates per donor (so a donor with a
third of the rows is one feature row) and the models are Spark ML
estimators, trained where the data lives.

* :func:`donor_lapse_model`: probability that a recent donor gives nothing
  in the next year (logistic regression on recency, frequency, amounts,
  tenure and status).
* :func:`income_account_suggestion`: the income account for donations
  booked to the unidentified-income account (multinomial logistic
  regression on the donor's own account history, type, status, amount and
  season).
* :func:`monthly_income_forecast`: monthly income for the next months
  (the last year's level times a seasonal index per calendar month).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.functions.parsing import month_start
from fundledger.operators.materialize import materialize
from fundledger.schemas import INCOME
from fundledger.session import new_work_dir

UNIDENTIFIED_INCOME = "419900"


def _income(ledger: DataFrame) -> DataFrame:
    return ledger.filter((F.col("movement_type") == INCOME) & F.col("donor_id").isNotNull())


def _status_on(status: DataFrame, day) -> DataFrame:
    """Each donor's status row holding on ``day`` (latest start wins)."""
    d = F.lit(day).cast("date")
    holds = (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))
    return (status.filter(holds).groupBy("donor_id")
            .agg(F.max_by(F.struct("active", "frequency"),
                          F.struct("valid_from", "status_id")).alias("_s"))
            .select("donor_id", F.col("_s.active").alias("active"),
                    F.col("_s.frequency").alias("frequency")))


def _categorical(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col).cast("string"), F.lit("(none)")))


# Lapse -------------------------------------------------------------------------

LAPSE_NUMERIC = ["recency_days", "n_year", "n_all", "log_total_year", "log_mean_amount",
                 "tenure_days", "months_year"]
LAPSE_CATEGORICAL = ["donor_type", "active", "frequency"]


def lapse_features(ledger: DataFrame, donors: DataFrame, status: DataFrame,
                   cut: dt.date) -> DataFrame:
    """Features at cut-off ``cut`` for donors with income in the year before
    it, using only rows dated before ``cut``."""
    c = F.lit(cut).cast("date")
    before = _income(ledger).filter(F.col("movement_date") < c)
    year = F.col("movement_date") >= F.date_sub(c, 365)
    g = (before.groupBy("donor_id").agg(
        F.max("movement_date").alias("_last"), F.min("movement_date").alias("_first"),
        F.count_if(year).alias("n_year"), F.count(F.lit(1)).alias("n_all"),
        F.sum(F.when(year, F.col("amount"))).alias("_total_year"),
        F.avg(F.col("amount").cast("double")).alias("_mean"),
        F.count_distinct(F.when(year, month_start("movement_date"))).alias("months_year"))
        .filter(F.col("n_year") > 0))
    feats = (g.select(
        "donor_id", "n_year", "n_all", "months_year",
        F.datediff(c, "_last").cast("double").alias("recency_days"),
        F.datediff(c, "_first").cast("double").alias("tenure_days"),
        F.log1p(F.greatest(F.col("_total_year").cast("double"), F.lit(0.0))).alias("log_total_year"),
        F.log1p(F.greatest(F.col("_mean"), F.lit(0.0))).alias("log_mean_amount"))
        .join(donors.select("donor_id", "donor_type"), "donor_id", "left")
        .join(_status_on(status, cut), "donor_id", "left"))
    for col in LAPSE_CATEGORICAL:
        feats = _categorical(feats, col)
    return feats


def lapse_labels(ledger: DataFrame, cut: dt.date) -> DataFrame:
    """1 for donors with no income in the year from ``cut``; joined to the
    recent donors it gives each its label."""
    c = F.lit(cut).cast("date")
    gave = (_income(ledger).filter((F.col("movement_date") >= c)
                                   & (F.col("movement_date") < F.date_add(c, 365)))
            .select("donor_id").distinct().withColumn("_gave", F.lit(1)))
    return gave


def _classifier_pipeline(numeric: list[str], categorical: list[str], label: str,
                         family: str = "binomial", max_iter: int = 100) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical],
                                outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=label, family=family,
                               maxIter=max_iter, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, model])


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a classifier pipeline. The classifier is stored and read back without its training
    summary, which holds the session and can't always be sent to the tasks."""
    *before, classifier = pipeline.fit(train).stages
    path = new_work_dir(train.sparkSession, "classifier")
    classifier.save(path)
    return PipelineModel([*before, LogisticRegressionModel.load(path)])


def donor_lapse_model(ledger: DataFrame, donors: DataFrame, status: DataFrame,
                      train_cut: dt.date = dt.date(2023, 7, 1),
                      score_cut: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Lapse probability for each donor recent at ``score_cut``, from a
    model trained on the donors recent at ``train_cut`` and what they did
    in the following year."""
    train = (lapse_features(ledger, donors, status, train_cut)
             .join(lapse_labels(ledger, train_cut), "donor_id", "left")
             .withColumn("label", F.when(F.col("_gave").isNull(), 1.0).otherwise(0.0)))
    train = materialize(train, "lapse_training")  # read again by every fitting step
    model = _fit(_classifier_pipeline(LAPSE_NUMERIC, LAPSE_CATEGORICAL, "label"), train)
    scored = model.transform(lapse_features(ledger, donors, status, score_cut))
    return scored.select("donor_id",
                         vector_to_array("probability")[1].alias("lapse_probability"))


# Income account ----------------------------------------------------------------

ACCOUNT_CATEGORICAL = ["donor_type", "country", "frequency", "active", "concept_kind"]


def income_accounts(accounts: DataFrame) -> list[str]:
    """Class-4 accounts of the chart that a donation can be assigned to."""
    rows = (accounts.filter(F.col("account_no").startswith("4")
                            & (F.col("account_no") != UNIDENTIFIED_INCOME))
            .select("account_no").distinct().collect())
    return sorted(r[0] for r in rows)


def labelled_donations(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    chart = accounts.filter(F.col("account_no").startswith("4")
                            & (F.col("account_no") != UNIDENTIFIED_INCOME)).select("account_no")
    return (ledger.filter(F.col("movement_type") == INCOME)
            .join(chart, "account_no", "left_semi"))


def account_features(rows: DataFrame, donors: DataFrame, status: DataFrame) -> DataFrame:
    """Features of donation ``rows``: the donor's registry and current status
    attributes, the amount, the month of year and the concept."""
    current = (status.filter(F.col("is_current")).groupBy("donor_id")
               .agg(F.max_by(F.struct("active", "frequency"), "valid_from").alias("_s"))
               .select("donor_id", F.col("_s.active").alias("active"),
                       F.col("_s.frequency").alias("frequency")))
    out = (rows.withColumn("log_amount", F.log1p(F.greatest(F.col("amount").cast("double"),
                                                        F.lit(0.0))))
           .withColumn("month_of_year", F.month("movement_date").cast("double"))
           .withColumn("concept_kind", F.col("concept"))
           .join(donors.select("donor_id", "donor_type", "country"), "donor_id", "left")
           .join(current, "donor_id", "left"))
    for col in ACCOUNT_CATEGORICAL:
        out = _categorical(out, col)
    return out


def train_account_model(labelled: DataFrame, donors: DataFrame, status: DataFrame,
                        account_list: list[str]):
    """Fit the account model on labelled donations. The training rows are
    written once, as every fitting step and optimizer iteration reads them."""
    feats = account_features(labelled, donors, status)
    index = {a: float(i) for i, a in enumerate(account_list)}
    label = F.create_map(*[x for a, i in index.items() for x in (F.lit(a), F.lit(i))])
    numeric = ["log_amount", "month_of_year"]
    train = materialize(feats.withColumn("label", label[F.col("account_no")])
                        .select("label", *numeric, *ACCOUNT_CATEGORICAL), "account_training")
    return _fit(_classifier_pipeline(numeric, ACCOUNT_CATEGORICAL, "label", family="multinomial"),
                train)


def predict_accounts(model, rows: DataFrame, donors: DataFrame, status: DataFrame,
                     account_list: list[str]) -> DataFrame:
    feats = account_features(rows, donors, status)
    names = F.array(*[F.lit(a) for a in account_list])
    scored = model.transform(feats)
    return scored.select(
        "movement_id",
        names[F.col("prediction").cast("int")].alias("suggested_account"),
        F.array_max(vector_to_array("probability")).alias("confidence"))


def income_account_suggestion(ledger: DataFrame, donors: DataFrame, status: DataFrame,
                              accounts: DataFrame) -> DataFrame:
    """A class-4 account and a confidence for each donation booked to the
    unidentified-income account."""
    account_list = income_accounts(accounts)
    labelled = labelled_donations(ledger, accounts)
    model = train_account_model(labelled, donors, status, account_list)
    targets = ledger.filter((F.col("movement_type") == INCOME)
                            & (F.col("account_no") == UNIDENTIFIED_INCOME))
    return predict_accounts(model, targets, donors, status, account_list)


# Forecast ------------------------------------------------------------------------

def monthly_income(ledger: DataFrame) -> DataFrame:
    return (ledger.filter(F.col("movement_type") == INCOME)
            .groupBy(month_start("movement_date").alias("month"))
            .agg(F.sum("amount").cast("double").alias("income")))


def monthly_income_forecast(ledger: DataFrame, horizon: int = 6) -> DataFrame:
    """Income forecast for the ``horizon`` months after the last complete
    month: the mean of the last twelve months times a seasonal index for
    the month of the year, with a band of two standard deviations of that
    index.

    A month's seasonal ratio is its income over the mean of the thirteen
    months centred on it; the index is the mean ratio of that calendar
    month over the history. The centred means come from an equi-join on
    month offsets, not a window over the whole series. Only complete months
    are used: the month of the latest donation counts only if it falls on
    the month's last day.
    """
    income = ledger.filter(F.col("movement_type") == INCOME)
    last = income.agg(F.max("movement_date").alias("d"))
    cutoff = last.select(F.when(F.col("d") == F.last_day("d"), F.add_months(month_start("d"), 1))
                         .otherwise(month_start("d"))).scalar()
    history = monthly_income(ledger).filter(F.col("month") < cutoff)
    index = F.months_between("month", F.lit("1900-01-01").cast("date")).cast("int")
    hist = history.withColumn("t", index)
    centred = (hist.select("t", F.col("income").alias("_near"),
                           F.explode(F.sequence(F.lit(-6), F.lit(6))).alias("_off"))
               .select((F.col("t") + F.col("_off")).alias("t"), "_near")
               .join(hist.select("t"), "t")
               .groupBy("t").agg(F.avg("_near").alias("_centred")))
    ratios = (hist.join(centred, "t")
              .select(F.month("month").alias("moy"), (F.col("income") / F.col("_centred"))
                      .alias("_ratio")))
    seasonal = ratios.groupBy("moy").agg(F.avg("_ratio").alias("_idx"),
                                         F.coalesce(F.stddev("_ratio"), F.lit(0.0)).alias("_sd"))
    t_max = hist.select(F.max("t")).scalar()
    level = (hist.filter(F.col("t") > t_max - 12)
             .agg(F.avg("income").alias("_level"), F.max("month").alias("_latest")))
    future = level.select("_level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"),
                          "_latest").select("_level",
                                            F.add_months("_latest", F.col("k")).alias("month"))
    out = (future.withColumn("moy", F.month("month"))
           .join(F.broadcast(seasonal), "moy", "left")
           .withColumn("_idx", F.coalesce("_idx", F.lit(1.0)))
           .withColumn("_sd", F.coalesce("_sd", F.lit(0.0))))
    return out.select("month",
                      (F.col("_level") * F.col("_idx")).alias("forecast_income"),
                      (F.col("_level") * (F.col("_idx") - 2 * F.col("_sd"))).alias("lower"),
                      (F.col("_level") * (F.col("_idx") + 2 * F.col("_sd"))).alias("upper")) \
        .orderBy("month")
