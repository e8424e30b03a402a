"""Risk scores, exact search by cells, versioned tables, alert history and published deliverables.

Addresses, vectors and amounts are made up for the tests.
"""

import datetime as dt
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import boundedsearch, risk, vectorsearch
from ledgerscope.plans import address_jobs, deliverables
from ledgerscope.plans.context import job_context
from ledgerscope.sources.sinks import checkpoint_root
from ledgerscope.sources.versions import add_version, read_version, version_folders
from tests.test_cases import A, B, C, X, Y, Z, frame, ts

FEATURES = ("token_address string, vol_7d long, vol_avg double, vol_std double, vol_z double, top100_share double, "
            "lp_added_7d double, lp_removed_7d double")


def new_place(spark):
    return f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"


def test_drained_tokens(spark):
    event = lambda name, t0, t1, liq, day: dict(event_name=name, token0=t0, token1=t1, liq=liq, block_timestamp=ts(day), pool_address=A, tx_hash="0x1")
    lp = frame(spark, "lp_events", [event("Burn", X, Y, 5.0, 24), event("Mint", Y, None, 4.0, 30), event("Mint", X, Z, 5.0, 25), event("Burn", Z, Z, 6.0, 25),
                                    event("Burn", A, None, 9.0, 23), event("Burn", A, None, 9.0, 31), event("burn", A, None, 9.0, 25), event("Burn", A, None, None, 25)])
    got = {r.token_address for r in risk.drained_tokens(lp, "2024-01-23", "2024-01-30").collect()}
    assert got == {Y, Z}


def tokens(spark, n, first=0):
    rows = [(f"t{i}", 10 * i, float(i), 1.0, None if i % 3 else 2.0, 0.5, 1.0, 100.0 * (i % 2)) for i in range(first, first + n)]
    return spark.createDataFrame(rows, FEATURES)


def test_risk_scores(spark):
    """Tokens that lost liquidity before are drained later; the model learns it and is stored."""
    training = tokens(spark, 60).withColumn("drained", F.col("lp_removed_7d") > 0)
    now = tokens(spark, 20, 50).union(tokens(spark, 1, 51).withColumn("token_address", F.lit("twin")))
    path = new_place(spark)
    got = {r.token_address: r for r in risk.token_risk_scores(now, training, path).collect()}
    assert len(got) == 21 and all(0 <= r.risk <= 1 for r in got.values())
    assert got["twin"].risk == got["t51"].risk and got["twin"].drained is None
    assert all((r.risk > 0.5) == (int(t[1:]) % 2 == 1) for t, r in got.items() if t != "twin")
    assert got["t51"].drained is True and got["t52"].drained is False and got["t65"].drained is None
    stored = risk.PipelineModel.load(path).transform(risk.model_inputs(now))
    assert stored.count() == 21


@pytest.mark.parametrize("label,expected", [(True, 1.0), (False, 0.0), (None, None)])
def test_risk_without_two_labels(spark, label, expected):
    training = tokens(spark, 5 if label is not None else 0).withColumn("drained", F.lit(bool(label)))
    assert {r.risk for r in risk.token_risk_scores(tokens(spark, 3), training).collect()} == {expected}


def test_search_by_cells_is_exact(spark, monkeypatch):
    """The same neighbours as comparing all vectors, without visiting every cell."""
    rng = np.random.default_rng(1)
    families = rng.normal(size=(6, 768))
    vectors = [families[i % 6] + 0.05 * rng.normal(size=768) for i in range(90)] + [families[0]] * 9 + [rng.normal(size=768)]
    rows = spark.createDataFrame([(f"c{i:03}", [float(x) for x in v]) for i, v in enumerate(vectors)], "address string, embed array<double>")
    index = vectorsearch.vector_index(rows, n_cells=6)
    visited = []
    monkeypatch.setattr(boundedsearch, "tiled_search", lambda q, *rest: visited.append(q.count()) or vectorsearch.tiled_search(q, *rest))
    got = boundedsearch.nearest_others(index).collect()
    want = vectorsearch.vector_search(rows, exclude_self=True).collect()
    key = lambda r: (r.address, r.rank, r.neighbor_address)
    assert sorted(map(key, got)) == sorted(map(key, want)) and len(got) == 500
    assert visited[1] < 91 * 5 / 2  # 91 distinct vectors, each with five other cells
    few = vectorsearch.vector_index(rows.limit(2))
    assert boundedsearch.nearest_others(few).count() == 2 and boundedsearch.nearest_others(vectorsearch.vector_index(rows.limit(0))).count() == 0


def test_search_by_cells_copies_vectors_once_a_group(spark, monkeypatch):
    """Vectors without any order are within reach of all cells, yet are sent to each group of cells only."""
    vectors = np.random.default_rng(2).normal(size=(100, 8))
    rows = spark.createDataFrame([(f"c{i:03}", v.tolist()) for i, v in enumerate(vectors)], "address string, embed array<double>")
    index = vectorsearch.vector_index(rows, n_cells=20)
    visited = []
    monkeypatch.setattr(boundedsearch, "tiled_search", lambda q, *rest: visited.append(q.count()) or vectorsearch.tiled_search(q, *rest))
    key = lambda r: (r.address, r.rank, r.neighbor_address)
    got = sorted(map(key, boundedsearch.nearest_others(index, tile_rows=50).collect()))
    assert got == sorted(map(key, vectorsearch.vector_search(rows, exclude_self=True).collect())) and len(got) == 500
    assert visited[0] == 100 and 0 < visited[1] <= 300


def test_groups_of_cells():
    centroids = np.array([[1.0, 0.0], [0.0, 1.0], [0.8, 0.6], [-1.0, 0.0]])
    # In the order 0, 2, 1, 3; the cell without vectors takes no room, the large one has its own group.
    assert boundedsearch.cell_groups(centroids, {0: 4, 2: 6, 3: 30}, 10).tolist() == [0, 0, 0, 1]
    assert boundedsearch.cell_groups(centroids, {0: 4, 1: 5, 2: 6, 3: 5}, 10).tolist() == [0, 1, 0, 1]


def test_versions(spark):
    """Readers see whole versions only, and the newest of a name."""
    place = new_place(spark)
    assert version_folders(spark, place) == {}
    for n in (3, 5):
        add_version(spark, place, "report", {"a": spark.range(n), "b": spark.range(2 * n)})
    spark.range(9).write.parquet(f"{place}/interrupted/a")
    assert [len(x) for x in version_folders(spark, place).values()] == [2]
    assert [read_version(spark, place, "report", t).count() for t in "ab"] == [5, 10]


def test_alert_history(spark, monkeypatch, sf0001):
    """A run that misses or clears an address breaks its series; a recorded date stays as it is."""
    scores = {20: {A: 4.0, B: 5.0, C: None}, 21: {A: 3.5, B: 3.0}, 22: {A: 9.0, B: 4.0, C: 7.0}, 23: {B: 4.0, C: 8.0}, 24: {A: 4.0, B: 4.0, C: 1.0}}
    rows = lambda ctx: spark.createDataFrame([(a, 1, z) for a, z in scores[ctx.as_of.day].items()], "address string, tx_count long, dist_z double")
    monkeypatch.setattr(address_jobs, "stored_features", lambda ctx: rows(ctx).select("address", "tx_count"))
    monkeypatch.setattr(address_jobs, "anomalies", lambda ctx, _: rows(ctx).select("address", "dist_z"))
    place, days = new_place(spark), [dt.date(2024, 1, d) for d in scores]
    run = lambda dates: {(r.run_date.day, r.address): (r.is_anomaly, r.flagged_since and r.flagged_since.day)
                         for r in deliverables.run_address_alert_history(spark, sf0001, dates, place).collect()}
    first = run(days[:3])
    scores[21] = {A: 0.0}
    got = run(days)
    assert first.items() <= got.items() and len(got) == sum(map(len, [scores[20], first.keys() & {(21, A), (21, B)}, scores[22], scores[23], scores[24]]))
    assert [got.get((d, A)) for d in scores] == [(True, 20), (True, 20), (True, 20), None, (True, 24)]
    assert [got.get((d, B)) for d in scores] == [(True, 20), (False, None), (True, 22), (True, 22), (True, 22)]
    assert [got.get((d, C)) for d in scores] == [(None, None), None, (True, 22), (True, 22), (False, None)]
    assert run(days) == got


def test_published_deliverables(spark, sf0001):
    """A new session reads the deliverables by name from their location alone; publishing again replaces them."""
    place = new_place(spark)
    counts = [{r.name: r.row_count for r in deliverables.run_publish_deliverables(spark, sf0001, place).collect()} for _ in range(2)]
    session = spark.newSession()
    deliverables.open_deliverables(session, place)
    assert counts[0] == counts[1] == {name: session.table(name).count() for name in deliverables.DELIVERABLES}
    refreshed = job_context(spark, sf0001).path("refresh")
    assert counts[0]["address_alerts"] == spark.read.parquet(f"{refreshed}/address_features").count() > 0
    n = spark.read.parquet(f"{refreshed}/contract_fingerprint").where("fp_text != ''").count()
    assert counts[0]["similar_contracts"] == n * min(5, n - 1)
    assert session.table("similar_contracts").columns == ["address", "neighbor_address", "distance"]


def test_publishing_builds_the_vector_index_once(spark, sf0001, tmp_path, monkeypatch):
    built = []
    build = vectorsearch.vector_index
    monkeypatch.setattr(vectorsearch, "vector_index", lambda *args, **options: built.append(1) or build(*args, **options))
    deliverables.run_publish_deliverables(spark, sf0001, str(tmp_path / "published"))
    assert len(built) == 1
