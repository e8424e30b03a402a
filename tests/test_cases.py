"""Hand-worked cases: window edges, NULLs, repeated rows and the documented quirks.

Addresses, hashes and texts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import (addresses, alerts, clustering, contracts, explanations,
                                   forecast, pools, tokens, vectorsearch)
from ledgerscope.functions.ranking import with_position
from ledgerscope.operators.models import BatchModel
from ledgerscope.sources.schemas import SCHEMAS

AS_OF = dt.date(2024, 1, 30)
NOW = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
A, B, C = "0x" + "a" * 40, "0x" + "b" * 40, "0x" + "c" * 40
X, Y, Z = "0x" + "1" * 40, "0x" + "2" * 40, "0x" + "3" * 40


def ts(day, h=0, m=0, s=0, us=0):
    return dt.datetime(2024, 1, day, h, m, s, us, tzinfo=dt.timezone.utc)


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def word(hexdigits):
    return hexdigits.rjust(64, "0")


def test_address_features_window_and_nulls(spark):
    tx = frame(spark, "chain_transactions", [
        dict(from_address=A, to_address=C, value=Decimal(99), block_timestamp=ts(22, 23, 59, 59)),
        dict(from_address=A, to_address=B, value=Decimal(10), block_timestamp=ts(23)),
        dict(from_address=A.upper().replace("0X", "0x"), to_address=A, value=Decimal(20), block_timestamp=ts(25, 12)),
        dict(from_address=A, to_address=None, value=Decimal(30), block_timestamp=ts(30, 23, 59, 59, 999999)),
        dict(from_address=B, to_address=A, value=None, block_timestamp=ts(24, 12)),
    ])
    tr = frame(spark, "traces", [
        dict(from_address=A, call_type="call", block_timestamp=ts(25)),
        dict(from_address=A, call_type="call", block_timestamp=ts(25)),
        dict(from_address=A, call_type="delegatecall", block_timestamp=ts(25)),
        dict(from_address=A, call_type=None, block_timestamp=ts(25)),
        dict(from_address=C, call_type="call", block_timestamp=ts(25)),
        dict(from_address=None, call_type=None, block_timestamp=ts(25)),
    ])
    got = {r["address"]: r for r in addresses.address_features(tx, tr, AS_OF).collect()}
    assert set(got) == {A, B}
    a, b = got[A], got[B]
    assert (a.tx_count, a.unique_peers, a.mean_value, a.pct_internal_calls) == (3, 2, 20.0, 0.5)
    assert a.reuse_ratio == pytest.approx(1 / 3)
    assert a.behavior_vec == pytest.approx([3.0, 2.0, 500.0, 1000 / 3])
    assert a.updated_at.date() == dt.date(2024, 1, 30)
    assert (b.tx_count, b.unique_peers, b.mean_value, b.pct_internal_calls, b.reuse_ratio) == (1, 1, None, 0.0, 0.0)
    assert b.behavior_vec == [1.0, 1.0, 0.0, 0.0]


def test_wash_trade_pairs_both_directions(spark):
    tx = frame(spark, "chain_transactions", [
        dict(from_address=A, to_address=B, block_timestamp=ts(25)),
        dict(from_address=A, to_address=B, block_timestamp=ts(25)),
        dict(from_address=B.upper().replace("0X", "0x"), to_address=A, block_timestamp=ts(26)),
        dict(from_address=A, to_address=C, block_timestamp=ts(26)),
        dict(from_address=C, to_address=C, block_timestamp=ts(26)),
        dict(from_address=C, to_address=None, block_timestamp=ts(26)),
    ])
    rows = [tuple(r) for r in addresses.wash_trade_pairs(tx, AS_OF).collect()]
    assert rows == [(A, B, 2, 1)]


def _transfers(spark, spec):
    rows = []
    for token, day, to, n in spec:
        rows += [dict(token_address=token, to_address=to, block_timestamp=ts(day, 1))] * n
    return frame(spark, "token_transfers", rows)


def test_token_features_and_risk_rule(spark):
    t1, t2, t3 = X, Y, Z
    spec = [(t1, 28, A, 2), (t1, 29, A, 3), (t1, 29, B, 1), (t1, 30, A, 3), (t1, 30, B, 2),
            (t1, 30, C, 1), (t2, 30, A, 1)]
    spec += [(t3, 27, "0x" + format(i, "040x"), 1) for i in range(200)]
    tr = _transfers(spark, spec)
    f = {r["token_address"]: r for r in tokens.token_features(tr, None, AS_OF, NOW).collect()}
    assert (f[t1].vol_7d, f[t1].vol_avg, f[t1].vol_std, f[t1].vol_z, f[t1].top100_share) == (12, 4.0, 2.0, 4.0, 2.0)
    assert (f[t2].vol_7d, f[t2].vol_std, f[t2].vol_z, f[t2].top100_share) == (1, None, None, 1.0)
    assert (f[t3].vol_7d, f[t3].top100_share) == (200, 0.5)
    flagged = {r["token_address"] for r in
               explanations.risky_tokens(tokens.token_features(tr, None, AS_OF, NOW)).collect()}
    assert flagged == {t1, t2}
    top1 = {r["token_address"]: r["top100_share"] for r in
            tokens.token_concentration(tokens.token_recipient_counts(tr, AS_OF), 1).collect()}
    assert top1[t1] == pytest.approx(8 / 6)


@pytest.mark.parametrize("side,flag", [("token0", True), ("token1", False)])
def test_burn_credits_token0_only(spark, side, flag):
    tr = _transfers(spark, [(Z, 27, "0x" + format(i, "040x"), 1) for i in range(200)])
    other = "0x" + "9" * 40
    t0, t1 = (Z, other) if side == "token0" else (other, Z)
    lp = frame(spark, "lp_events", [dict(pool_address=C, event_name="Burn", block_timestamp=ts(28),
                                         tx_hash="0x01", token0=t0, token1=t1, liq=5.0)])
    daily = pools.pool_daily_liquidity(lp)
    feats = tokens.token_features(tr, pools.token_liquidity(daily), AS_OF, NOW)
    got = explanations.risky_tokens(feats).count()
    assert got == (1 if flag else 0)
    both = {r["token_address"]: r["lp_removed_7d"] for r in pools.token_liquidity_both_sides(daily).collect()}
    assert both == {Z: 5.0, other: 5.0}


FACTORY = "0x" + "f" * 40
CREATED = "0x" + word("1")
SWAP = "0x" + word("2")


def _protocols(spark, extra=()):
    rows = [dict(version="v2", factory=FACTORY.upper().replace("0X", "0x"), created_topic=CREATED,
                 pool_word=0, swap_topic=SWAP),
            dict(version="v2", factory="0x" + "e" * 39, created_topic=CREATED, pool_word=0,
                 swap_topic=SWAP)] + list(extra)
    return frame(spark, "protocols", rows)


def _creation(pool, t0, t1, day=10, data=None, factory=FACTORY, topics=None):
    return dict(address=factory, topics=topics if topics is not None else
                [CREATED, "0x" + word(t0[2:]), "0x" + word(t1[2:])],
                data=data if data is not None else "0x" + word(pool[2:]) + word("0"),
                transaction_hash="0x" + word("77"), log_index=1, block_timestamp=ts(day))


def test_pool_registry_edge_cases(spark):
    logs = frame(spark, "logs", [
        _creation(C, A, B), _creation(C, A, B),
        _creation(Z, A, B, topics=[]),
        _creation(Y, A, B, factory="0x" + "d" * 40),
        _creation(X, A, B, data="0x" + word("1")[:50]),
    ])
    protos = _protocols(spark)
    valid = {r["factory"]: r["valid"] for r in pools.validate_protocols(protos).collect()}
    assert valid == {FACTORY: True, "0x" + "e" * 39: False}
    reg = [tuple(r) for r in pools.pool_registry(logs, protos, AS_OF).collect()]
    assert reg == [(C, A, B)]


def test_swap_of_pool_created_before_window(spark):
    logs = frame(spark, "logs", [
        _creation(C, A, B, day=1),  # more than 30 days before Feb 1
        dict(address=C, topics=[SWAP], data="0x", transaction_hash="0x" + word("5"), log_index=2,
             block_timestamp=ts(29)),
    ])
    late_as_of = dt.date(2024, 2, 1)
    assert pools.pool_events(logs, _protocols(spark), late_as_of).count() == 0
    assert pools.pool_events(logs, _protocols(spark), AS_OF).count() == 1


def test_decode_short_and_upper_case_words(spark):
    logs = frame(spark, "logs", [dict(address=A.upper().replace("0X", "0x"),
                                      topics=["0x" + word("ABC"), "0x" + word("DEF")[:60]],
                                      data="0x" + word("1") + word("2")[:10], transaction_hash="0x",
                                      log_index=0, block_timestamp=ts(1))])
    r = pools.decode_log_addresses(logs).first()
    assert r.emitter == A and r.topic0 == "0x" + word("abc")
    assert r.addr_topic1 is None and r.addr_word0 == "0x" + "0" * 39 + "1"
    assert r.addr_word1 is None and r.addr_word2 is None


@pytest.mark.parametrize("ones,big,z,flag", [(11, 13.0, 3.175426, True), (9, 13.0, 2.846050, False)])
def test_distance_zscores(spark, ones, big, z, flag):
    rows = [(f"a{i}", 0, 1.0) for i in range(ones)] + [("z", 0, big)]
    df = spark.createDataFrame(rows, "address string, cluster_id long, dist double")
    out = clustering.distance_zscores(df, clustering.distance_stats(df))
    last = out.where("address = 'z'").first()
    assert last.dist_z == pytest.approx(z, abs=1e-6) and last.is_anomaly is flag


def test_distance_zscores_constant(spark):
    df = spark.createDataFrame([("a", 0, 2.0), ("b", 0, 2.0)], "address string, cluster_id long, dist double")
    out = clustering.distance_zscores(df, clustering.distance_stats(df)).collect()
    assert all(r.dist_z is None and r.is_anomaly is None for r in out)


def test_forecast_drift_series():
    import numpy as np
    y = np.array([10.0, 12.0, 14.0, 16.0])
    model = forecast.fit_series(y)
    point, half = forecast.forecast_series(y, model, 3, 1.2815515655446004)
    assert point.tolist() == pytest.approx([18.0, 20.0, 22.0])
    assert half.tolist() == pytest.approx([0.0, 0.0, 0.0])


def test_short_series_repeats_last_value(spark):
    filled = spark.createDataFrame([(A, dt.date(2024, 1, 29), 3), (A, dt.date(2024, 1, 30), 5)],
                                   "token_address string, d date, txs long")
    rows = forecast.token_forecast(forecast.forecast_fit(filled)).collect()
    assert len(rows) == 7
    assert all(r.forecast_value == 5.0 and r.prediction_interval_lower_bound is None for r in rows)


def test_residual_anomalies_strictly_outside(spark):
    def day(d):
        return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)

    fc = spark.createDataFrame([(A, day(d), 10.0, 8.0, 12.0) for d in range(24, 29)],
                               "token_address string, forecast_timestamp timestamp, forecast_value double, "
                               "prediction_interval_lower_bound double, prediction_interval_upper_bound double")
    act = spark.createDataFrame([(A, dt.date(2024, 1, d), n) for d, n in [(24, 7), (25, 8), (26, 12), (27, 13)]],
                                "token_address string, d date, txs long")
    got = sorted(r.actual_txs for r in forecast.token_residual_anomalies(fc, act).collect())
    assert got == [7, 13]


def test_fingerprint_order_and_null_topics(spark):
    logs = frame(spark, "logs", (
        [dict(address=A, topics=["b"], block_timestamp=ts(20))] * 2
        + [dict(address=A, topics=["a"], block_timestamp=ts(20))] * 2
        + [dict(address=A, topics=["c"], block_timestamp=ts(20))] * 3
        + [dict(address=A, topics=[], block_timestamp=ts(20)),
           dict(address=B, topics=[], block_timestamp=ts(20))]))
    fps = {r.address: r.fp_text for r in
           contracts.contract_fingerprint(contracts.contract_event_counts(logs, AS_OF)).collect()}
    assert fps == {A: "c:3 | a:2 | b:2", B: None}
    emb = contracts.contract_embedding(contracts.contract_fingerprint(contracts.contract_event_counts(logs, AS_OF)))
    rows = emb.collect()
    assert [r.address for r in rows] == [A] and len(rows[0].embed) == 768


def test_embedding_drops_wrong_lengths(spark):
    fps = spark.createDataFrame([(A, "x:1"), (B, "y:2"), (C, "")], "address string, fp_text string")
    stub = BatchModel(lambda texts: [[0.5] * (767 if t == "x:1" else 768) for t in texts])
    got = [r.address for r in contracts.contract_embedding(fps, stub).collect()]
    assert got == [B]


def test_hashed_embedding_equal_text_equal_vector(spark):
    fps = spark.createDataFrame([(A, "t1:3 | t2:1"), (B, "t1:3 | t2:1"), (C, "t9:1")],
                                "address string, fp_text string")
    got = {r.address: r.embed for r in contracts.contract_embedding(fps).collect()}
    assert got[A] == got[B] and got[A] != got[C]
    assert sum(v * v for v in got[A]) == pytest.approx(1.0)


def test_similar_contracts_worked_example(spark):
    emb = spark.createDataFrame([(A, [1.0, 0.0]), (B, [3.0, 4.0]), (C, [0.0, 1.0])],
                                "address string, embed array<double>")
    base = vectorsearch.base_vectors(emb, dim=2)
    got = sorted(tuple(r) for r in vectorsearch.similar_contracts(base, top_k=1).collect())
    assert got == [(A, B, pytest.approx(0.4)), (B, C, pytest.approx(0.2)), (C, B, pytest.approx(0.2))]


def _features(spark, rows):
    return spark.createDataFrame(rows, "token_address string, vol_7d long, vol_z double, "
                                       "top100_share double, lp_added_7d double, lp_removed_7d double, "
                                       "updated_at timestamp")


def test_explanation_candidates_ttl(spark):
    t = ["0x" + str(i) * 40 for i in range(1, 5)]
    feats = _features(spark, [(x, 10, 5.0, 0.1, 0.0, 0.0, NOW) for x in t])
    hist = spark.createDataFrame([
        (t[1], "old", NOW - dt.timedelta(hours=25)),
        (t[2], "day", NOW - dt.timedelta(hours=24)),
        (t[3].upper().replace("0X", "0x"), "older", NOW - dt.timedelta(hours=48)),
        (t[3], "fresh", NOW - dt.timedelta(hours=1)),
    ], SCHEMAS["token_explanations"])
    got = {r.token_address for r in explanations.explanation_candidates(feats, hist, NOW).collect()}
    assert got == {t[0], t[1]}


def test_prompt_writes_na_for_null(spark):
    c = spark.createDataFrame([(A, None, 0.125, 1e7)],
                              "token_address string, vol_z double, top100_share double, lp_removed_7d double")
    p = explanations.explanation_prompts(c).first().prompt
    assert p == ("Explain in 1 short sentence. Features: top100_share=0.125000, "
                 "lp_removed_7d=10000000.000000, vol_z=n/a")


def test_generate_text_reply_without_candidates(spark):
    prompts = spark.createDataFrame([(A, "p1"), (B, "p2"), (C, "p3")], "token_address string, prompt string")
    replies = {"p1": '{"candidates":[{"content":{"parts":[{"text":"ok"}]}}]}', "p2": '{"candidates":[]}'}

    def model(batch, max_output_tokens):
        assert max_output_tokens == 128
        if "p3" in set(batch):
            raise RuntimeError("made-up failure for the test")
        return [replies[p] for p in batch]

    got = {r.token_address: r.explanation for r in
           explanations.generate_text(prompts, BatchModel(model, batch_size=1)).collect()}
    assert got == {A: "ok", B: None, C: None}


def test_token_alert_uses_newest_explanation(spark):
    feats = _features(spark, [(A, 10, 5.0, 0.1, 0.0, 0.0, NOW), (B, 10, 5.0, 0.1, 0.0, 0.0, NOW)])
    hist = spark.createDataFrame([(A, "older", NOW - dt.timedelta(days=2)), (A, "newer", NOW - dt.timedelta(days=1)),
                                  (B, None, NOW)], SCHEMAS["token_explanations"])
    got = {r.token_address: r.explanation for r in alerts.token_alerts(feats, hist).collect()}
    assert got == {A: "newer", B: "Explanation pending."}


def test_positions_are_global(spark):
    df = spark.range(0, 1000).select(F.col("id"), (F.col("id") % 7).alias("g")).repartition(13)
    out = with_position(df, [F.col("g").asc(), F.col("id").desc()])
    rows = sorted(out.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, 1001))
    assert [(r.g, -r.id) for r in rows] == sorted((r.g, -r.id) for r in rows)


def test_filter_address_alerts(spark):
    rows = [(A, True, NOW - dt.timedelta(days=1)), (B, False, NOW - dt.timedelta(days=2)),
            (C, None, NOW - dt.timedelta(days=40))]
    df = spark.createDataFrame(rows, "address string, is_anomaly boolean, updated_at timestamp")
    assert {r.address for r in alerts.filter_address_alerts(df, NOW).collect()} == {A, B}
    assert [r.address for r in alerts.filter_address_alerts(df, NOW, only_flagged=True).collect()] == [A]
    assert [r.address for r in alerts.filter_address_alerts(df, NOW, search=" BBB ").collect()] == [B]


def test_validate_protocols_edge_rows(spark):
    good_topic = "0x" + "A" * 64
    rows = [
        dict(version="v2", factory=" " + FACTORY.upper().replace("0X", "0x") + " ", created_topic=good_topic,
             pool_word=0, swap_topic=None),
        dict(version="v2", factory=None, created_topic=good_topic, pool_word=0),
        dict(version="v2", factory=FACTORY, created_topic=None, pool_word=0),
        dict(version="v3", factory=FACTORY, created_topic=good_topic, pool_word=-1),
        dict(version="v3", factory=FACTORY, created_topic=good_topic, pool_word=1, swap_topic="0x12"),
    ]
    got = [(r.factory, r.valid) for r in pools.validate_protocols(frame(spark, "protocols", rows)).collect()]
    assert got == [(FACTORY, True), (None, False), (FACTORY, False), (FACTORY, False), (FACTORY, False)]
