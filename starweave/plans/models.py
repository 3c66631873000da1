"""Predictive jobs on the claim extracts, built with Spark ML pipelines.

Features are aggregated per claim (or claim coverage) with ordinary grouping, so
training data is built by the cluster; the pipeline (indexing, encoding,
assembling, gradient-boosted trees) is fitted on executors and saved, so scoring
can run later without refitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.plans.common import amount, day, text
from starweave.plans.reports import doubtful_flag
from starweave.session import new_work_dir
from starweave.sources.tables import read_table

MISSING_NUMBER = -1.0e6
SEED = 17


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(MISSING_NUMBER))


def _first(c: str) -> Column:
    return F.min_by(F.col(c), F.struct("src_file", "src_line")).alias(c)


def _pipeline(categorical, numeric, estimator) -> Pipeline:
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                                outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + list(numeric),
                                  outputCol="features"))
    stages.append(estimator)
    return Pipeline(stages=stages)


def _fill_categories(df: DataFrame, categorical) -> DataFrame:
    return df.fillna({c: "(missing)" for c in categorical})


# ---------------------------------------------------------------- doubtful claims

DOUBTFUL_CATEGORICAL = ("NATURE_SIN", "CANAL", "PRODUIT", "USAGE", "FAIT_GENERATEUR", "TYPE_RECOURS")
DOUBTFUL_NUMERIC = ("policy_age_days", "declaration_delay_days", "victims", "initial_reserve",
                    "coverages", "deductible")


def doubtful_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per opened claim: the doubtful label and features known at
    opening.  The investigation outcome is never a feature."""
    o = read_table(spark, tables_dir, "claim_openings")
    rows = o.select(
        "src_file", "src_line", text("SINISTRE").alias("claim_no"), doubtful_flag().alias("flag"),
        *[text(c).alias(c) for c in DOUBTFUL_CATEGORICAL],
        F.datediff(day("DATE_SURVENANCE"), day("DATE_EFFET_POLICE")).alias("policy_age"),
        F.datediff(day("DATEDECL"), day("DATE_SURVENANCE")).alias("delay"),
        text("NBR_VICTIME").try_cast("double").alias("victims"),
        (F.coalesce(amount("MONTANT_RESERVE_DEBUT_P"), F.lit(0))
         + F.coalesce(amount("MONTANT_RESERVE_DEBUT_H"), F.lit(0))).alias("reserve"),
        text("FRANCHISE").try_cast("double").alias("deductible"),
        text("CODEGARA").alias("coverage"))
    per_claim = rows.where(F.col("claim_no").isNotNull()).groupBy("claim_no").agg(
        F.max(F.col("flag").cast("int")).cast("double").alias("label"),
        *[_first(c) for c in DOUBTFUL_CATEGORICAL],
        _num(F.min("policy_age")).alias("policy_age_days"),
        _num(F.max("delay")).alias("declaration_delay_days"),
        _num(F.max("victims")).alias("victims"),
        _num(F.sum("reserve")).alias("initial_reserve"),
        F.countDistinct("coverage").cast("double").alias("coverages"),
        _num(F.max("deductible")).alias("deductible"))
    held_out = F.substring(F.col("claim_no"), -1, 1).isin("0", "5")
    return _fill_categories(per_claim, DOUBTFUL_CATEGORICAL).withColumn("held_out", held_out)


def train_doubtful_claim_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit a doubtful-claim score on claims whose number does not end in 0 or 5,
    save the fitted pipeline, and score every claim."""
    data = doubtful_features(spark, tables_dir)
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=SEED)
    model = _pipeline(DOUBTFUL_CATEGORICAL, DOUBTFUL_NUMERIC, gbt).fit(data.where(~F.col("held_out")))
    model_dir = model_dir or new_work_dir(spark, "doubtful-model")
    model.write().overwrite().save(model_dir)
    return score_doubtful_claims(PipelineModel.load(model_dir), data)


def score_doubtful_claims(model: PipelineModel, data: DataFrame) -> DataFrame:
    scored = model.transform(data)
    return scored.select("claim_no", vector_to_array("probability")[1].alias("score"), "held_out")


# ---------------------------------------------------------------- reopening

REOPEN_CATEGORICAL = ("CODEGARA", "CODNATSI", "MOTIF", "LIEUSINI")
REOPEN_NUMERIC = ("reserve", "closure_paid", "closing_days", "payments", "payments_paid")


def _split(claim: Column) -> Column:
    return F.substring(claim, -1, 1).isin("0", "5")


def reopening_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per closed claim coverage with what was known when it first closed:
    that closure row and the payments up to its day.  What came later could tell of
    a reopening.  The label says whether it was reopened."""
    c = read_table(spark, tables_dir, "claim_closures")
    r = read_table(spark, tables_dir, "claim_reopenings")
    p = read_table(spark, tables_dir, "claim_payments")
    closed = (c.select("src_file", "src_line", text("NUMESINI").alias("claim_no"),
                       *[text(x).alias(x) for x in REOPEN_CATEGORICAL],
                       amount("MNT_RESERVE").alias("res"), amount("MNT_REGLEMENT").alias("paid"),
                       day("DATE_CLOTURE").alias("closed_on"),
                       F.datediff(day("DATE_CLOTURE"), day("DATE_OUVERTURE")).alias("lag"))
               .where(F.col("claim_no").isNotNull() & F.col("CODEGARA").isNotNull())
               .groupBy("claim_no", "CODEGARA")
               .agg(F.min_by(F.struct(*[x for x in REOPEN_CATEGORICAL if x != "CODEGARA"], _num(F.col("res")).alias("reserve"),
                                      _num(F.col("paid")).alias("closure_paid"), _num(F.col("lag")).alias("closing_days"),
                                      "closed_on"),
                             F.struct(F.col("closed_on").isNull(), "closed_on", "src_file", "src_line")).alias("first"))
               .select("claim_no", "CODEGARA", "first.*"))
    pays = (p.select(text("SINISTRE").alias("claim_no"), text("CODEGARA").alias("CODEGARA"),
                     amount("MNT_REGLEMENT").alias("amt"), day("DATESAIS").alias("pay_date"))
             .where(F.col("claim_no").isNotNull() & F.col("CODEGARA").isNotNull()))
    history = (closed.select("claim_no", "CODEGARA", "closed_on").join(pays, ["claim_no", "CODEGARA"])
                     .where("pay_date <= closed_on").groupBy("claim_no", "CODEGARA")
                     .agg(F.count(F.lit(1)).cast("double").alias("payments"),
                          _num(F.sum("amt")).alias("payments_paid")))
    reopened = (r.select(text("NUMESINI").alias("claim_no"), text("CODEGARA").alias("CODEGARA"))
                 .na.drop().distinct().withColumn("label", F.lit(1.0)))
    data = (closed.join(history, ["claim_no", "CODEGARA"], "left")
                  .join(reopened, ["claim_no", "CODEGARA"], "left")
                  .fillna({"payments": 0.0, "payments_paid": 0.0, "label": 0.0}))
    return _fill_categories(data, REOPEN_CATEGORICAL).withColumn("held_out", _split(F.col("claim_no")))


def predict_reopening(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every closed claim coverage by its chance of being reopened."""
    data = reopening_features(spark, tables_dir)
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, seed=SEED)
    model = _pipeline(REOPEN_CATEGORICAL, REOPEN_NUMERIC, gbt).fit(data.where(~F.col("held_out")))
    model.write().overwrite().save(model_dir or new_work_dir(spark, "reopening-model"))
    return model.transform(data).select("claim_no", "CODEGARA",
                                        vector_to_array("probability")[1].alias("reopen_score"),
                                        F.col("label").cast("int").alias("reopened"), "held_out")


# ---------------------------------------------------------------- settlement

SETTLE_CATEGORICAL = ("CODEGARA", "NATURE_SIN", "PRODUIT", "CANAL")
SETTLE_NUMERIC = ("initial_reserve", "current_reserve", "paid_so_far", "payments_so_far", "victims")


def settlement_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per opened claim coverage: opening attributes, payments so far
    and, for closed coverages, the settled amount of the last closure row.  A
    coverage reopened after its last closure is open again.

    Open coverages have only some of their payments yet.  So that closed ones look
    alike, their payments count up to a day between opening and closing, which
    follows from the claim and coverage."""
    o = read_table(spark, tables_dir, "claim_openings")
    p = read_table(spark, tables_dir, "claim_payments")
    c = read_table(spark, tables_dir, "claim_closures")
    r = read_table(spark, tables_dir, "claim_reopenings")
    zero = F.lit(0)
    opened = (o.select("src_file", "src_line", text("SINISTRE").alias("claim_no"),
                       *[text(x).alias(x) for x in SETTLE_CATEGORICAL],
                       (F.coalesce(amount("MONTANT_RESERVE_DEBUT_P"), zero)
                        + F.coalesce(amount("MONTANT_RESERVE_DEBUT_H"), zero)).alias("ir"),
                       (F.coalesce(amount("MONTANT_RESERVE_P"), zero)
                        + F.coalesce(amount("MONTANT_RESERVE_H"), zero)).alias("cr"),
                       text("NBR_VICTIME").try_cast("double").alias("v"), day("DATE_CREATION_OUVERTURE").alias("d"))
               .where(F.col("claim_no").isNotNull() & F.col("CODEGARA").isNotNull())
               .groupBy("claim_no", "CODEGARA")
               .agg(*[_first(x) for x in SETTLE_CATEGORICAL if x != "CODEGARA"],
                    _num(F.sum("ir")).alias("initial_reserve"), _num(F.sum("cr")).alias("current_reserve"),
                    _num(F.max("v")).alias("victims"), F.min("d").alias("opened_on")))
    payments = (p.select(text("SINISTRE").alias("claim_no"), text("CODEGARA").alias("CODEGARA"),
                         amount("MNT_REGLEMENT").alias("amt"), day("DATESAIS").alias("pay_date"))
                 .where(F.col("claim_no").isNotNull() & F.col("CODEGARA").isNotNull()))
    settled = (c.select(text("NUMESINI").alias("claim_no"), text("CODEGARA").alias("CODEGARA"),
                        amount("MNT_REGLEMENT").alias("amt"),
                        F.struct(day("DATE_CLOTURE").alias("d"), "src_file", "src_line").alias("o"))
                .where(F.col("claim_no").isNotNull() & F.col("CODEGARA").isNotNull())
                .groupBy("claim_no", "CODEGARA")
                .agg(F.max_by("amt", "o").cast("double").alias("settled"), F.max("o.d").alias("last_closed")))
    reopened = (r.select(text("NUMESINI").alias("claim_no"), text("CODEGARA").alias("CODEGARA"),
                         day("DATE_REOUVERTURE").alias("d"))
                 .na.drop().groupBy("claim_no", "CODEGARA").agg(F.max("d").alias("last_reopened")))
    open_again = F.coalesce(F.col("last_reopened") > F.col("last_closed"), F.lit(False))
    share = F.pmod(F.xxhash64("claim_no", "CODEGARA"), F.lit(1000)) / 1000
    seen_until = F.date_add("opened_on", F.floor(F.datediff("last_closed", "opened_on") * share).cast("int"))
    known = (opened.join(settled.withColumn("closed", F.lit(True)), ["claim_no", "CODEGARA"], "left")
                   .join(reopened, ["claim_no", "CODEGARA"], "left")
                   .withColumn("closed", F.coalesce(F.col("closed") & ~open_again, F.lit(False)))
                   .withColumn("seen_until", F.when(F.col("closed"), seen_until)))
    paid = (known.select("claim_no", "CODEGARA", "closed", "seen_until").join(payments, ["claim_no", "CODEGARA"])
                 .where("not closed or pay_date <= seen_until").groupBy("claim_no", "CODEGARA")
                 .agg(F.coalesce(F.sum("amt"), zero).cast("double").alias("paid_so_far"),
                      F.count(F.lit(1)).cast("double").alias("payments_so_far")))
    data = (known.drop("opened_on", "last_closed", "last_reopened", "seen_until")
                 .join(paid, ["claim_no", "CODEGARA"], "left").fillna({"paid_so_far": 0.0, "payments_so_far": 0.0}))
    return _fill_categories(data, SETTLE_CATEGORICAL)


def predict_settlement_amount(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict the final settlement of every open claim coverage, learning from
    coverages already closed with a readable settled amount."""
    data = settlement_features(spark, tables_dir)
    train = data.where(F.col("closed") & F.col("settled").isNotNull())
    gbt = GBTRegressor(labelCol="settled", featuresCol="features", maxIter=30, maxDepth=4, seed=SEED)
    model = _pipeline(SETTLE_CATEGORICAL, SETTLE_NUMERIC, gbt).fit(train)
    model.write().overwrite().save(model_dir or new_work_dir(spark, "settlement-model"))
    open_cov = data.where(~F.col("closed"))
    return model.transform(open_cov).select("claim_no", "CODEGARA", "paid_so_far",
                                            F.col("prediction").alias("predicted_settlement"))
