"""Learned risk scores: how likely is a token's liquidity drained within the next days?"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.exactagg import exact_sum
from ledgerscope.functions.timewin import as_date, trailing

HORIZON_DAYS = 7
AMOUNTS = ["vol_7d", "vol_avg", "vol_std", "lp_added_7d", "lp_removed_7d"]


def drained_tokens(lp_events: DataFrame, cutoff: dt.date | str, as_of: dt.date | str) -> DataFrame:
    """token_address: tokens whose burned liquidity exceeds the minted after `cutoff`, up to `as_of`.

    An event counts for each of its two tokens, once if they are the same. Event names match exactly.
    """
    days = (as_date(as_of) - as_date(cutoff)).days - 1
    sides = F.array_distinct(F.filter(F.array(F.lower("token0"), F.lower("token1")), lambda t: t.isNotNull()))
    liq = F.coalesce("liq", F.lit(0.0))
    side = lambda name: exact_sum(F.when(F.col("event_name") == name, liq).otherwise(0.0))
    return (trailing(lp_events, as_of, days).select(F.explode(sides).alias("token_address"), "event_name", "liq")
            .groupBy("token_address").agg(side("Burn").alias("burned"), side("Mint").alias("minted"))
            .where("burned > minted").select("token_address"))


def training_rows(features: DataFrame, lp_events: DataFrame, cutoff: dt.date | str, as_of: dt.date | str) -> DataFrame:
    """Token features as of `cutoff` with what happened since then: `drained`."""
    drained = drained_tokens(lp_events, cutoff, as_of).withColumn("drained", F.lit(True))
    return features.join(drained, "token_address", "left").withColumn("drained", F.coalesce("drained", F.lit(False)))


def model_inputs(features: DataFrame) -> DataFrame:
    """`features` with the numbers that the model sees: amounts on a log scale, missing ones as zero."""
    zero = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return features.withColumns({f"in_{c}": F.log1p(zero(c)) for c in AMOUNTS} | {
        "in_vol_z": zero("vol_z"), "in_no_vol_z": F.col("vol_z").isNull().cast("double"), "in_top100_share": zero("top100_share")})


def fit_risk_model(training: DataFrame) -> PipelineModel:
    """A logistic regression on the feature values alone."""
    rows = model_inputs(training).withColumn("label", F.col("drained").cast("double"))
    inputs = VectorAssembler(inputCols=[c for c in rows.columns if c.startswith("in_")], outputCol="inputs")
    return Pipeline(stages=[inputs, LogisticRegression(featuresCol="inputs", labelCol="label", regParam=0.01)]).fit(rows)


def token_risk_scores(features: DataFrame, training: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per token of `features`: its label, if it was a training row, and the estimated risk of a drain.

    The fitted model is stored at `model_path`. Without training rows the risk is NULL; if all labels are
    equal there is nothing to fit, and every risk is that label.
    """
    seen = training.agg(F.count("*").alias("n"), F.count_if("drained").alias("drained")).first()
    labels = training.select("token_address", "drained")
    if 0 < seen.drained < seen.n:
        model = fit_risk_model(training)
        if model_path:
            model.write().overwrite().save(model_path)
        risk = vector_to_array("probability")[1]
        scored = model.transform(model_inputs(features)).select("token_address", risk.alias("risk"))
    else:
        scored = features.select("token_address", F.lit(float(seen.drained > 0) if seen.n else None).cast("double").alias("risk"))
    return scored.join(labels, "token_address", "left").select("token_address", "drained", "risk")
