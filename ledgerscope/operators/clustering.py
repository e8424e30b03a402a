"""Address clustering: model inputs, hash sampling, scaling, k-means and outlier scores.

Training runs on a repeatable one-in-ten hash sample of addresses; the fitted scaling
statistics and centroids (a few dozen numbers) are then applied to every address with
plain column expressions, so scoring is a single narrow pass over the features.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.ranking import distinct_at_least
from ledgerscope.functions.sampling import in_hash_bucket

MODEL_INPUTS = ["tx_count", "unique_peers", "mean_value_log1p", "pct_internal_calls",
                "reuse_ratio"]
N_CLUSTERS = 12
MAX_ITER = 20
SEED = 42
Z_LIMIT = 3.0


def address_model_inputs(features: DataFrame) -> DataFrame:
    """Five doubles per address; the value mean is log-scaled and missing ratios are 0."""
    return features.select(
        "address",
        F.col("tx_count").cast("double").alias("tx_count"),
        F.col("unique_peers").cast("double").alias("unique_peers"),
        F.log1p(F.coalesce(F.col("mean_value"), F.lit(0.0))).alias("mean_value_log1p"),
        F.coalesce(F.col("pct_internal_calls").cast("double"), F.lit(0.0)).alias("pct_internal_calls"),
        F.coalesce(F.col("reuse_ratio").cast("double"), F.lit(0.0)).alias("reuse_ratio"))


def hash_sample(df: DataFrame, key: str = "address", mod: int = 10, bucket: int = 0) -> DataFrame:
    """Rows whose lower-cased key hashes (MD5 prefix) into ``bucket`` of ``mod``."""
    return df.where(in_hash_bucket(F.lower(F.col(key)), mod, bucket))


def training_rows(inputs: DataFrame, mod: int = 10, bucket: int = 0,
                  min_distinct: int = N_CLUSTERS) -> DataFrame:
    """The hash sample, or every row when the sample has fewer than ``min_distinct``
    distinct input vectors (too few to place the clusters)."""
    sample = hash_sample(inputs, "address", mod, bucket)
    enough = distinct_at_least(sample.select(*MODEL_INPUTS), min_distinct) >= min_distinct
    return sample if enough else inputs


def fit_scaler(fit_rows: DataFrame) -> list[tuple[float | None, float | None]]:
    """Mean and sample deviation of each model input over the fit rows (driver-sized)."""
    aggs = []
    for c in MODEL_INPUTS:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_samp(c).alias(f"{c}__s")]
    row = fit_rows.agg(*aggs).first()
    return [(row[f"{c}__m"], row[f"{c}__s"]) for c in MODEL_INPUTS]


def scaled_column(stats: list[tuple[float | None, float | None]]) -> Column:
    """``(x - mean) / sd`` per input as an array; 0 where sd is 0 or NULL."""
    parts = []
    for c, (m, s) in zip(MODEL_INPUTS, stats):
        if s is None or s == 0 or m is None or math.isnan(s):
            parts.append(F.lit(0.0))
        else:
            parts.append((F.col(c) - F.lit(float(m))) / F.lit(float(s)))
    return F.array(*parts)


def standardize_features(inputs: DataFrame, stats, keep: tuple[str, ...] = ()) -> DataFrame:
    """address plus ``scaled``: the five inputs centred and scaled with ``stats``.

    ``keep`` names input columns to carry along, so later steps need no join back.
    """
    return inputs.select("address", *keep, scaled_column(stats).alias("scaled"))


def kmeans_fit(scaled_train: DataFrame, k: int = N_CLUSTERS, max_iter: int = MAX_ITER,
               seed: int = SEED):
    """Centroids (list of lists) from k-means with k-means|| seeding on the scaled rows.

    ``k`` is reduced to the number of distinct training vectors; with a single distinct
    vector it is the only centroid. Returns ``(centroids, model)``; model is None when
    MLlib was not needed.
    """
    distinct = distinct_at_least(scaled_train.select("scaled"), k)
    if distinct == 0:
        return [], None
    if distinct == 1:
        only = scaled_train.select("scaled").first()["scaled"]
        return [list(only)], None
    km = KMeans(k=distinct, maxIter=max_iter, seed=seed, initMode="k-means||",
                featuresCol="features", predictionCol="cluster_id")
    model = km.fit(scaled_train.select(array_to_vector("scaled").alias("features")))
    return [[float(v) for v in c] for c in model.clusterCenters()], model


def nearest_centroid(scaled: Column, centroids: list[list[float]]) -> Column:
    """struct(dist, cluster_id) of the nearest centroid; ties go to the smaller id."""
    options = []
    for cid, c in enumerate(centroids):
        sq = None
        for j, v in enumerate(c):
            term = F.pow(scaled[j] - F.lit(float(v)), 2)
            sq = term if sq is None else sq + term
        options.append(F.struct(F.sqrt(sq).alias("dist"), F.lit(cid).cast("long").alias("cluster_id")))
    return F.array_min(F.array(*options))


def kmeans_assign(scaled: DataFrame, centroids: list[list[float]],
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """address, cluster_id and Euclidean dist to the nearest centroid, for every row
    (plus the ``keep`` columns, carried through unchanged)."""
    if not centroids:
        return scaled.select("address", *keep, F.lit(None).cast("long").alias("cluster_id"),
                             F.lit(None).cast("double").alias("dist")).limit(0)
    best = nearest_centroid(F.col("scaled"), centroids)
    return (scaled.select("address", *keep, best.alias("b"))
            .select("address", *keep, F.col("b.cluster_id").alias("cluster_id"),
                    F.col("b.dist").alias("dist")))


def centroid_table(spark, centroids: list[list[float]], assigned_train: DataFrame) -> DataFrame:
    """cluster_id, centroid and size (training rows nearest to it)."""
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(centroids)]
    table = spark.createDataFrame(rows, "cluster_id long, centroid array<double>")
    sizes = assigned_train.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return (table.join(sizes, "cluster_id", "left")
            .select("cluster_id", "centroid", F.coalesce(F.col("size"), F.lit(0)).alias("size")))


def distance_stats(assigned: DataFrame) -> tuple[float | None, float | None]:
    """Global mean and sample deviation of dist (one row to the driver)."""
    row = assigned.agg(F.avg("dist").alias("m"), F.stddev_samp("dist").alias("s")).first()
    return row["m"], row["s"]


def distance_zscores(assigned: DataFrame, stats: tuple[float | None, float | None],
                     threshold: float = Z_LIMIT) -> DataFrame:
    """dist_z against the global mean and deviation; is_anomaly when dist_z > threshold.

    Both are NULL when the deviation is NULL or 0.
    """
    m, s = stats
    if s is None or s == 0 or m is None or (isinstance(s, float) and math.isnan(s)):
        z = F.lit(None).cast("double")
    else:
        z = (F.col("dist") - F.lit(float(m))) / F.lit(float(s))
    return (assigned.withColumn("dist_z", z)
            .withColumn("is_anomaly", F.col("dist_z") > F.lit(threshold)))
