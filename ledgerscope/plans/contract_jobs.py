"""Contract similarity jobs: fingerprints, embeddings, the vector index and searches."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import alerts, contracts, vectorsearch
from ledgerscope.operators.boundedsearch import nearest_others
from ledgerscope.plans.context import JobContext, job_context
from ledgerscope.sources.sinks import overwrite_snapshot

DEFAULT_PROBES = 4


def fingerprints(ctx: JobContext) -> DataFrame:
    counts = contracts.contract_event_counts(ctx.inputs.logs, ctx.as_of)
    return overwrite_snapshot(contracts.contract_fingerprint(counts),
                              ctx.path("contract_fingerprint"), cluster_by="address")


def base(ctx: JobContext) -> DataFrame:
    return vectorsearch.base_vectors(ctx.inputs.embeddings)


def index(ctx: JobContext, vectors: DataFrame | None = None) -> vectorsearch.IvfIndex:
    """Build the cell index and write its centroid table and cell-partitioned vectors.

    ``vectors`` are the base vectors to index; those of the input tables by default.
    """
    spark = ctx.spark
    idx = vectorsearch.vector_index(base(ctx) if vectors is None else vectors)
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(idx.centroids)]
    spark.createDataFrame(rows, "cell long, centroid array<double>").coalesce(1) \
        .write.mode("overwrite").parquet(ctx.path("vector_index", "centroids"))
    path = ctx.path("vector_index", "vectors")
    # Rows of a cell go to one task, or to a few for a large cell, so files follow the data's size.
    idx.vectors.hint("rebalance", "cell").write.mode("overwrite").partitionBy("cell").parquet(path)
    return stored_index(spark, ctx.path("vector_index"))


def stored_index(spark: SparkSession, path: str) -> vectorsearch.IvfIndex:
    """The cell index that ``index`` wrote to ``path``."""
    # One row per cell.
    rows = spark.read.schema("cell long, centroid array<double>").parquet(f"{path}/centroids").orderBy("cell").collect()
    vectors = spark.read.schema("address string, embed array<double>, cell long").parquet(f"{path}/vectors")
    return vectorsearch.IvfIndex(np.array([r.centroid for r in rows]), vectors)


def run_contract_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs per contract and event signature over the last 30 days."""
    ctx = job_context(spark, data_dir)
    return contracts.contract_event_counts(ctx.inputs.logs, ctx.as_of)


def run_contract_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text fingerprint per contract and store it."""
    return fingerprints(job_context(spark, data_dir))


def run_contract_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed this run's fingerprints with the built-in hashing embedder and store them."""
    ctx = job_context(spark, data_dir)
    emb = contracts.contract_embedding(fingerprints(ctx))
    return overwrite_snapshot(emb, ctx.path("contract_embedding"), cluster_by="address")


def run_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cosine cell index over contract vectors; one cell per address."""
    return index(job_context(spark, data_dir)).vectors.select("address", "cell")


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top-5 neighbours of every contract vector, itself included."""
    return vectorsearch.vector_search(base(job_context(spark, data_dir)))


def run_ivf_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-5 neighbours through the cell index, probing 4 cells."""
    ctx = job_context(spark, data_dir)
    return vectorsearch.ivf_vector_search(index(ctx), base(ctx), DEFAULT_PROBES)


def similar(ctx: JobContext) -> DataFrame:
    sim = vectorsearch.similar_contracts(base(ctx))
    return overwrite_snapshot(sim, ctx.path("similar_contracts"), cluster_by="address")


def run_similar_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most similar other contracts for the 1,000 lowest addresses; stored."""
    return similar(job_context(spark, data_dir))


def run_similar_contracts_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most similar other contracts for every contract."""
    return vectorsearch.similar_contracts(base(job_context(spark, data_dir)), query_limit=None)


def run_ivf_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the cell-index search against exact search per probe count."""
    ctx = job_context(spark, data_dir)
    b = base(ctx)
    exact = vectorsearch.vector_search(b).checkpoint(eager=True)
    return vectorsearch.ivf_recall(index(ctx), b, exact)


def run_neighbor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar-contract pairs by ascending distance with their position."""
    return alerts.neighbor_report(similar(job_context(spark, data_dir)))


def run_refresh_contract_similarity(spark: SparkSession, data_dir: str, as_of=None, embedder=None) -> DataFrame:
    """From logs to neighbours: fingerprint and embed every contract, index the vectors, store the nearest five.

    `embedder` is the caller's embedding model (see `ledgerscope.operators.models`).
    """
    ctx = job_context(spark, data_dir, as_of)
    embedded = overwrite_snapshot(contracts.contract_embedding(fingerprints(ctx), embedder), ctx.path("contract_embedding"),
                                  cluster_by="address")
    found = nearest_others(index(ctx, vectorsearch.base_vectors(embedded)))
    return overwrite_snapshot(found, ctx.path("similar_contracts"), cluster_by="address")
