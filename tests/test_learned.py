"""Properties of the learned and approximate operators, and of restarts."""

import datetime as dt
import tracemalloc
import weakref

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import clustering, forecast, history, vectorsearch
from ledgerscope.operators.models import BatchModel
from ledgerscope.plans import refresh
from ledgerscope.plans.context import job_context
from ledgerscope.sources.schemas import SCHEMAS


def test_kmeans_finds_planted_clusters_and_flags_outlier(spark):
    rng = np.random.default_rng(7)
    centres = [(5, 2, 10, 0.1, 0.0), (50, 30, 20, 0.9, 0.5), (200, 5, 30, 0.5, 0.9)]
    rows = []
    for c, centre in enumerate(centres):
        for i in range(40):
            v = np.array(centre, dtype=float) + rng.normal(0, [1, 1, 0.3, 0.02, 0.02])
            rows.append((f"0x{c}{i:039d}", *map(float, v)))
    inputs = spark.createDataFrame(rows, "address string, tx_count double, unique_peers double, "
                                         "mean_value_log1p double, pct_internal_calls double, reuse_ratio double")
    outlier = spark.createDataFrame([("0xffff", 2000.0, 400.0, 60.0, 0.0, 0.0)], inputs.schema)
    stats = clustering.fit_scaler(inputs)
    centroids, _ = clustering.kmeans_fit(clustering.standardize_features(inputs, stats), k=3)
    assigned = clustering.kmeans_assign(clustering.standardize_features(inputs.unionByName(outlier), stats),
                                        centroids)
    by_group = (assigned.where("address != '0xffff'")
                .groupBy(F.substring("address", 3, 1).alias("g")).agg(F.countDistinct("cluster_id").alias("n")))
    assert [r.n for r in by_group.collect()] == [1, 1, 1]
    assert assigned.where("address != '0xffff'").select("cluster_id").distinct().count() == 3
    scored = clustering.distance_zscores(assigned, clustering.distance_stats(assigned))
    flagged = [r.address for r in scored.where("is_anomaly").collect()]
    assert flagged == ["0xffff"]


def test_kmeans_reduces_k_to_distinct_rows(spark):
    df = spark.createDataFrame([("a", [0.0, 1.0]), ("b", [0.0, 1.0]), ("c", [2.0, 1.0])],
                               "address string, scaled array<double>")
    centroids, _ = clustering.kmeans_fit(df, k=12)
    assert len(centroids) == 2


def test_ar1_coefficient_recovered():
    recovered = 0
    for seed in range(20):
        rng = np.random.default_rng(seed)
        y = np.full(300, 10.0)
        for t in range(1, 300):
            y[t] = 10 + 0.6 * (y[t - 1] - 10) + rng.normal()
        model = forecast.fit_series(y)
        if model["d"] == 0 and model["p"] >= 1 and abs(model["ar"][0] - 0.6) < 0.15:
            recovered += 1
    assert recovered >= 14


def test_interval_coverage_near_eighty_percent():
    rng = np.random.default_rng(11)
    hits = total = 0
    for _ in range(400):
        y = 20 + rng.normal(0, 3, size=22)
        train, test = y[:15], y[15:]
        m = forecast.fit_series(train)
        point, half = forecast.forecast_series(train, m, 7, 1.2815515655446004)
        hits += int(np.sum(np.abs(test - point) <= half))
        total += 7
    assert 0.65 <= hits / total <= 0.92


def test_orders_do_not_depend_on_the_unit():
    rng = np.random.default_rng(2)
    orders = []
    for _ in range(200):
        y = rng.normal(0, 1, size=31)
        models = [forecast.fit_series(100 + scale * y) for scale in (0.1, 1.0, 1000.0)]
        found = {(m["p"], m["d"], m["q"]) for m in models}
        assert len(found) == 1
        orders.append(found.pop())
    assert orders.count((0, 0, 0)) > 100


def test_interval_width_never_shrinks():
    rng = np.random.default_rng(5)
    for _ in range(50):
        y = np.cumsum(rng.normal(1, 2, size=15)) + 30
        m = forecast.fit_series(y)
        _, half = forecast.forecast_series(y, m, 7, 1.2815515655446004)
        assert np.all(np.diff(half) >= -1e-12)


def test_full_probe_equals_exact(spark, sf001):
    base = vectorsearch.base_vectors(job_context(spark, sf001).inputs.embeddings)
    idx = vectorsearch.vector_index(base, n_cells=3)
    exact = {tuple(r) for r in vectorsearch.vector_search(base).collect()}
    approx = {tuple(r) for r in vectorsearch.ivf_vector_search(idx, base, idx.n_cells).collect()}
    assert {(a, b, r) for a, b, _, r in approx} == {(a, b, r) for a, b, _, r in exact}
    recall = {r.n_probe: r.recall for r in
              vectorsearch.ivf_recall(idx, base, vectorsearch.vector_search(base)).collect()}
    assert recall[idx.n_cells] == pytest.approx(1.0) and all(v <= 1.0 for v in recall.values())


def test_small_tiles_match_one_tile(spark, sf001):
    base = vectorsearch.base_vectors(job_context(spark, sf001).inputs.embeddings)
    one = {tuple(r) for r in vectorsearch.vector_search(base).collect()}
    many = {tuple(r) for r in vectorsearch.vector_search(base, tile_rows=3).collect()}
    chunked = {tuple(r) for r in vectorsearch.vector_search(base, tile_rows=7, chunk_rows=2).collect()}
    assert one == many == chunked


@pytest.mark.parametrize("exclude_self", [False, True])
def test_search_with_many_equal_vectors_equals_brute_force(spark, exclude_self):
    rng = np.random.default_rng(3)
    distinct = rng.normal(size=(6, 4))
    # Half of all contracts share one vector; the others have a few each.
    vectors = {f"0x{i:02d}": distinct[0 if i % 2 else i % 6] for i in range(40)}
    base = spark.createDataFrame([(a, v.tolist()) for a, v in vectors.items()], "address string, embed array<double>")
    unit = {a: v / np.linalg.norm(v) for a, v in vectors.items()}
    expected = set()
    for a, u in unit.items():
        near = sorted((round(1 - float(u @ v), 9), b) for b, v in unit.items() if b != a or not exclude_self)
        expected |= {(a, b, rank) for rank, (_, b) in enumerate(near[:5], 1)}
    found = vectorsearch.vector_search(base, exclude_self=exclude_self, tile_rows=7).collect()
    assert {(r.address, r.neighbor_address, r["rank"]) for r in found} == expected and len(found) == 200


def test_workers_return_each_probing_vector_once(spark):
    """What a worker holds does not grow with the number of probed cells."""
    vectors = np.random.default_rng(4).normal(size=(600, 4))
    returned = []

    class Rows:
        sparkSession = spark

        def select(self, *columns):
            return self

        def mapInPandas(self, probe, schema):
            returned.extend(len(part) for part in probe([pd.DataFrame({"address": range(600), "embed": list(vectors)})]))
            return self

    vectorsearch.assign_cells(Rows(), vectors[:20], 20)
    assert sum(returned) == 600 and max(returned) <= vectorsearch.CHUNK_ROWS
    returned.clear()
    # Building the index takes one cell per vector, also in small parts.
    vectorsearch.assign_cells(Rows(), vectors[:20])
    assert sum(returned) == 600 and max(returned) <= vectorsearch.CHUNK_ROWS
    rows = spark.createDataFrame([("a", [1.0, 0.1])], "address string, embed array<double>")
    probed = vectorsearch.assign_cells(rows, np.array([[0.0, 1.0], [1.0, 0.0], [-1.0, 0.0]]), 2)
    assert sorted(tuple(r) for r in probed.collect()) == [("a", [1.0, 0.1], 0), ("a", [1.0, 0.1], 1)]


def test_tiles_are_compared_in_little_memory():
    vectors = list(np.random.default_rng(5).normal(size=(4000, 4)))
    names = [f"c{i:04}" for i in range(4000)]
    queries, base = pd.DataFrame({"address": names, "embed": vectors}), pd.DataFrame({"neighbor_address": names, "nembed": vectors})
    tracemalloc.start()
    found = vectorsearch._tile_topk(1)(queries, base)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found["address"] == found["neighbor_address"]).all() and len(found) == 4000
    assert peak < 40e6  # all distances at once would take 128 MB


def test_queries_pass_the_tile_without_being_kept():
    """A worker keeps the base rows of one key; queries go as soon as they are compared."""
    vectors = np.random.default_rng(6).normal(size=(40, 64))
    waiting = []

    def rows(key, asked, picked):
        return pd.DataFrame({"cell": 0, "sub": key, "qblk": 0, "asked": asked, "address": [f"c{i:02}" for i in picked],
                             "embed": [vectors[i].copy() for i in picked]})

    def batches():
        for key, base in enumerate((range(0, 20), range(20, 40))):
            # The first queries of a key come in the same batch as its last base rows.
            yield rows(key, False, base[:12])
            yield pd.concat([rows(key, False, base[12:]), rows(key, True, range(4))], ignore_index=True)
            for start in range(4, 40, 4):
                part = rows(key, True, range(start, start + 4))
                waiting.append(weakref.ref(part["embed"].iloc[0]))
                yield part
                del part
                assert sum(r() is not None for r in waiting) <= 2

    found = pd.concat(vectorsearch._search_tiles(1)(batches()))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    likeness = unit @ unit.T
    expected = {(f"c{i:02}", f"c{first + int(np.argmax(likeness[i, first:first + 20])):02}") for i in range(40) for first in (0, 20)}
    assert set(zip(found["address"], found["neighbor_address"])) == expected and len(found) == 80


def test_recall_equals_measured_recall(spark, sf001):
    base = vectorsearch.base_vectors(job_context(spark, sf001).inputs.embeddings)
    idx = vectorsearch.vector_index(base, n_cells=5)
    exact = vectorsearch.vector_search(base)
    truth = {(r.address, r.neighbor_address) for r in exact.collect()}
    for row in vectorsearch.ivf_recall(idx, base, exact).collect():
        found = {(r.address, r.neighbor_address) for r in vectorsearch.ivf_vector_search(idx, base, row.n_probe).collect()}
        assert row.recall == pytest.approx(len(found & truth) / (5 * base.count()))


def test_explanations_cap_and_rerun(spark, tmp_path):
    now = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
    feats = spark.createDataFrame([(f"0x{i:040d}", 10, 5.0 + i, 0.1, 0.0, 0.0, now) for i in range(5)],
                                  "token_address string, vol_7d long, vol_z double, top100_share double, "
                                  "lp_added_7d double, lp_removed_7d double, updated_at timestamp")
    calls = spark.sparkContext.accumulator(0)

    def model(prompts, max_output_tokens):
        calls.add(len(prompts))
        return ['{"candidates":[{"content":{"parts":[{"text":"made-up reply"}]}}]}'] * len(prompts)

    hist, stage = str(tmp_path / "history"), str(tmp_path / "staging")
    first = history.append_explanations(feats, hist, stage, now, BatchModel(model), cap=2)
    assert sorted(r.token_address for r in first.collect()) == [f"0x{i:040d}" for i in (3, 4)]
    again = history.append_explanations(feats, hist, stage, now, BatchModel(model), cap=2)
    assert again.count() == 0
    assert spark.read.schema(SCHEMAS["token_explanations"]).parquet(hist).count() == 2
    later = history.append_explanations(feats, hist, stage, now + dt.timedelta(days=2), BatchModel(model), cap=2)
    assert later.count() == 2
    assert calls.value == 4


@pytest.mark.parametrize("stop", ["token_features", "token_explanations", "publish"])
def test_refresh_restart_equals_uninterrupted(spark, sf0001, stop):
    ctx = job_context(spark, sf0001)
    clean = f"clean_{stop}"
    refresh.run_refresh(ctx, clean)
    try:
        refresh.run_refresh(ctx, f"restart_{stop}", stop_after=stop)
    except refresh.RefreshStopped:
        pass
    refresh.run_refresh(ctx, f"restart_{stop}")
    for table in ["token_features", "address_features", "pool_events", "token_alerts", "similar_contracts"]:
        a = spark.read.parquet(f"{ctx.workspace}/{clean}/{table}")
        b = spark.read.parquet(f"{ctx.workspace}/restart_{stop}/{table}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table
    ha = refresh.history_counts(spark, f"{ctx.workspace}/{clean}/token_explanations")
    hb = refresh.history_counts(spark, f"{ctx.workspace}/restart_{stop}/token_explanations")
    assert ha.exceptAll(hb).count() == 0 and hb.exceptAll(ha).count() == 0
    assert hb.where("n > 1").count() == ha.where("n > 1").count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from ledgerscope.plans import token_jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = token_jobs.features(job_context(spark, sf001)).drop("updated_at").collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = token_jobs.features(job_context(spark, sf001)).drop("updated_at").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # Sums and deviations are exact, so the tables match bit for bit.
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in b)
