"""Payment propensity: each account's chance of paying this month.

A logistic regression (Spark ML, trained with distributed tree aggregation)
over the account table: opening bucket, balance, risk band, contact counts and
the latest outcome. Labels are this month's final status. Accounts are dealt
over folds, and each fold is scored by a model fitted on the others, so no
account's own payment reaches its score. The scores order officers' worklists
and forecast how many accounts will roll into a worse bucket.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.session import run_folder

NUMERIC_FEATURES = ("opening_bucket", "opening_pos", "call_intensity", "visit_intensity", "dialer_contact",
                    "dialer_intensity")
CATEGORICAL_FEATURES = ("risk_segment_1", "disposition")


def _prepared(accounts: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES]
    cols += [F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL_FEATURES]
    label = F.when(F.col("status") == "Paid", 1.0).otherwise(0.0).alias("label")
    extra = [c for c in ("zone", "officer_emp_id") if c in accounts.columns]
    return accounts.select("application_no", *extra, *cols, label,
                           F.log1p(F.greatest(F.coalesce(F.col("opening_pos"), F.lit(0.0)), F.lit(0.0)))
                           .alias("log_pos"))


def fit_propensity(accounts: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit the model on account rows that carry `status`."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[c for c in NUMERIC_FEATURES if c != "opening_pos"] + ["log_pos"]
        + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                            standardization=True)
    fitted = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(_prepared(accounts))
    return PipelineModel([*fitted.stages[:-1], _detached(accounts.sparkSession, fitted.stages[-1])])


def _detached(spark: SparkSession, model: LogisticRegressionModel) -> LogisticRegressionModel:
    """`model` as written and read back, without its training summary.

    The summary holds the session, which can't be sent to executors once any
    write of the session has been observed (`pyspark.sql.Observation`).
    """
    path = run_folder(spark, "propensity-model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def score(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """Probability of paying for each account row."""
    scored = model.transform(_prepared(accounts))
    keep = [c for c in ("application_no", "zone", "officer_emp_id") if c in scored.columns]
    return scored.select(*keep, vector_to_array("probability")[1].alias("paid_probability"))


def payment_scores(accounts: DataFrame, folds: int = 3) -> DataFrame:
    """(application_no, paid_probability) of every row of the account table.

    `accounts` is read several times, so pass a written table. Where the
    accounts outside a fold are all paid, all unpaid or absent, nothing tells
    them apart, and the fold's score is their paid share, (paid + 1) /
    (accounts + 2). An empty table gives no rows.
    """
    dealt = accounts.withColumn("_fold", F.pmod(F.xxhash64("application_no"), F.lit(folds)))
    # At most two rows per fold.
    counts = [(r["_fold"], r["paid"], r["count"]) for r in dealt.groupBy(
        "_fold", F.coalesce(F.col("status") == "Paid", F.lit(False)).alias("paid")).count().collect()]
    out = accounts.select("application_no", F.lit(0.5).alias("paid_probability")).limit(0)
    for fold in sorted({fold for fold, _, _ in counts}):
        own, others = dealt.where(F.col("_fold") == fold), dealt.where(F.col("_fold") != fold)
        paid, unpaid = (sum(n for f, is_paid, n in counts if f != fold and is_paid == side) for side in (True, False))
        if paid and unpaid:
            scored = score(fit_propensity(others), own).select("application_no", "paid_probability")
        else:
            scored = own.select("application_no", F.lit((paid + 1) / (paid + unpaid + 2)).alias("paid_probability"))
        out = out.unionByName(scored)
    return out


def payment_propensity(account_table: DataFrame, pool: DataFrame) -> DataFrame:
    """Each pool account's chance of paying, learned from the other accounts."""
    return pool.select("application_no", "zone", "officer_emp_id").join(
        payment_scores(account_table), "application_no")


def roll_forecast(snapshot: DataFrame, scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per zone and opening bucket (null a group in either): accounts without a
    payment this month, and those of them whose chance of paying is below
    `threshold`, so that they will roll into a worse bucket."""
    unpaid = snapshot.where(F.col("paid_emi_count") == 0).select("application_no", "zone", "opening_bucket")
    return unpaid.join(scores, "application_no", "left").groupBy("zone", "opening_bucket").agg(
        F.count(F.lit(1)).alias("unpaid_accounts"),
        F.count_if(F.coalesce(F.col("paid_probability") < threshold, F.lit(False))).alias("roll_accounts"))
