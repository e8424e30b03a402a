"""Address jobs: behaviour features, the clustering model, anomaly scores and alerts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import addresses, alerts, clustering
from ledgerscope.plans.context import JobContext, job_context
from ledgerscope.sources.sinks import overwrite_snapshot


def stored_features(ctx: JobContext) -> DataFrame:
    """Build address features and replace the stored snapshot (partitioned by day)."""
    feats = addresses.address_features(ctx.inputs.transactions, ctx.inputs.traces, ctx.as_of)
    return overwrite_snapshot(feats, ctx.path("address_features"), date_of="updated_at",
                              cluster_by="address")


@dataclass
class AddressModel:
    inputs: DataFrame
    train: DataFrame
    stats: list
    centroids: list
    scaled: DataFrame


def fit_address_model(ctx: JobContext, features: DataFrame, save: bool = True) -> AddressModel:
    """Scale on the training sample, fit k-means, and store the model and statistics."""
    spark = ctx.spark
    inputs = clustering.address_model_inputs(features)
    train = clustering.training_rows(inputs)
    stats = clustering.fit_scaler(train)
    scaled = clustering.standardize_features(inputs, stats)
    scaled_train = clustering.standardize_features(train, stats)
    centroids, model = clustering.kmeans_fit(scaled_train)
    if save:
        base = ctx.path("models", "kmeans_addresses")
        scaler = spark.createDataFrame(
            [(c, m, s) for c, (m, s) in zip(clustering.MODEL_INPUTS, stats)],
            "input string, mean double, sd double")
        scaler.coalesce(1).write.mode("overwrite").parquet(f"{base}/scaler")
        clustering.centroid_table(spark, centroids, clustering.kmeans_assign(scaled_train, centroids)) \
            .coalesce(1).write.mode("overwrite").parquet(f"{base}/centroids")
        if model is not None:
            model.write().overwrite().save(f"{base}/mllib")
    return AddressModel(inputs, train, stats, centroids, scaled)


COPIED_INPUTS = ("tx_count", "unique_peers", "pct_internal_calls", "reuse_ratio")


def anomalies(ctx: JobContext, features: DataFrame) -> DataFrame:
    """Score every address and replace the stored address_anomalies table.

    The copied input columns travel with each row through scaling and assignment, so the
    scores need no join back to the features.
    """
    m = fit_address_model(ctx, features)
    scaled = clustering.standardize_features(m.inputs, m.stats, keep=COPIED_INPUTS)
    assigned = clustering.kmeans_assign(scaled, m.centroids, keep=COPIED_INPUTS).checkpoint(eager=True)
    scored = clustering.distance_zscores(assigned, clustering.distance_stats(assigned))
    out = scored.select("address", *COPIED_INPUTS, "cluster_id", "dist", "dist_z", "is_anomaly")
    return overwrite_snapshot(out, ctx.path("address_anomalies"), cluster_by="address")


def run_address_tx_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender over the week: transactions, peers, mean value, self-send ratio, last day."""
    ctx = job_context(spark, data_dir)
    return addresses.address_tx_stats(ctx.inputs.transactions, ctx.as_of)


def run_internal_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace sender over the week: share of plain internal calls."""
    ctx = job_context(spark, data_dir)
    return addresses.internal_call_ratio(ctx.inputs.traces, ctx.as_of)


def run_behavior_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-number behaviour vector per sender."""
    ctx = job_context(spark, data_dir)
    return addresses.behavior_vector(addresses.address_tx_stats(ctx.inputs.transactions, ctx.as_of),
                                     addresses.internal_call_ratio(ctx.inputs.traces, ctx.as_of))


def run_address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-sender features and replace the stored snapshot (partitioned by day)."""
    return stored_features(job_context(spark, data_dir))


def run_wash_trade_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address pairs that sent each other transactions during the week."""
    ctx = job_context(spark, data_dir)
    return addresses.wash_trade_pairs(ctx.inputs.transactions, ctx.as_of)


def run_address_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five numeric clustering inputs per address."""
    return clustering.address_model_inputs(stored_features(job_context(spark, data_dir)))


def run_hash_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable one-in-ten MD5 sample of addresses used for training."""
    feats = stored_features(job_context(spark, data_dir))
    return clustering.hash_sample(feats).select("address")


def run_standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five inputs scaled with statistics fitted on the training rows."""
    ctx = job_context(spark, data_dir)
    inputs = clustering.address_model_inputs(stored_features(ctx))
    stats = clustering.fit_scaler(clustering.training_rows(inputs))
    return clustering.standardize_features(inputs, stats)


def run_kmeans_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the model; return one row per centroid with its training size."""
    ctx = job_context(spark, data_dir)
    fit_address_model(ctx, stored_features(ctx))
    return spark.read.parquet(ctx.path("models", "kmeans_addresses", "centroids"))


def run_kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest centroid and its distance for every address."""
    ctx = job_context(spark, data_dir)
    m = fit_address_model(ctx, stored_features(ctx))
    return clustering.kmeans_assign(m.scaled, m.centroids)


def run_distance_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global z-score of centroid distances and the flag above 3."""
    ctx = job_context(spark, data_dir)
    m = fit_address_model(ctx, stored_features(ctx))
    assigned = clustering.kmeans_assign(m.scaled, m.centroids).checkpoint(eager=True)
    return clustering.distance_zscores(assigned, clustering.distance_stats(assigned))


def run_address_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every address against the fitted clusters and store address_anomalies."""
    ctx = job_context(spark, data_dir)
    return anomalies(ctx, stored_features(ctx))


def address_alert_rows(ctx: JobContext) -> DataFrame:
    feats = stored_features(ctx)
    return alerts.address_alerts(feats, anomalies(ctx, feats))


def run_address_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address features joined to their anomaly scores."""
    return address_alert_rows(job_context(spark, data_dir))


def run_flagged_address_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged addresses ranked by distance z-score."""
    return alerts.flagged_address_alerts(address_alert_rows(job_context(spark, data_dir)))


def run_filter_address_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard default view of address alerts: the 30 days ending at now, flagged or not."""
    ctx = job_context(spark, data_dir)
    return alerts.filter_address_alerts(address_alert_rows(ctx), ctx.now)
