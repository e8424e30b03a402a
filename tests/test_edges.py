"""Hand-worked edge cases of liquidity sums, pool versions, models, explanations and exports.

Addresses, hashes, texts and model replies are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import alerts, contracts, explanations, history, pools, vectorsearch
from ledgerscope.operators.models import BatchModel
from ledgerscope.sources.schemas import SCHEMAS, TOKEN_EXPLANATIONS
from ledgerscope.sources.sinks import write_csv

NOW = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)
ADDRESS = ["0x" + c * 40 for c in "abcdef"]


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("amount", [4e-13, 4e-30, 0.1, 3e25, 1e300])
def test_liquidity_keeps_amounts_of_any_size(spark, amount):
    events = frame(spark, "lp_events", [dict(pool_address=ADDRESS[0], event_name="Burn", block_timestamp=NOW, token0=ADDRESS[1],
                                             token1=ADDRESS[2], liq=amount)])
    row = pools.token_liquidity(pools.pool_daily_liquidity(events)).first()
    assert row.lp_removed_7d == amount and row.lp_added_7d == 0


def test_registry_takes_known_versions_only(spark):
    topic = "0x" + "7" * 64
    protocols = frame(spark, "protocols", [dict(version=v, factory=a, created_topic=topic, pool_word=0)
                                           for v, a in zip(("v2", "v3", "v4"), ADDRESS)])
    word = lambda a: "0x" + a[2:].rjust(64, "0")
    logs = frame(spark, "logs", [dict(address=a, data=word(ADDRESS[3]), topics=[topic, word(ADDRESS[4]), word(ADDRESS[5])],
                                      block_timestamp=NOW - DAY) for a in ADDRESS[:3]])
    assert pools.pool_registry(logs, protocols, "2024-01-30").count() == 2
    assert pools.v3_pools(logs, protocols, "2024-01-30").collect() == [(ADDRESS[4], ADDRESS[5], ADDRESS[3])]


def test_equal_fingerprints_have_equal_embeddings(spark):
    text = " | ".join(f"0x{i:064x}:{i * 7 + 1}" for i in range(12))
    texts = spark.range(300).select(F.col("id").cast("string").alias("address"), F.lit(text).alias("fp_text")).repartition(7)
    got = contracts.contract_embedding(texts)
    assert got.count() == 300 and got.select("embed").distinct().count() == 1


def failing(values):
    raise RuntimeError("made up for the test")


def test_failing_embedder_fails_the_job(spark):
    texts = spark.createDataFrame([("a", "x:1")], "address string, fp_text string")
    with pytest.raises(Exception, match="made up for the test"):
        contracts.contract_embedding(texts, BatchModel(failing)).collect()


def test_replies_that_are_no_text_are_null(spark):
    reply = lambda x: json.dumps({"candidates": [{"content": {"parts": [{"text": x}]}}]})
    replies = {"object": reply({"a": 1}), "number": reply(5), "text": reply(" fine "), "broken": "{", "missing": "{}"}

    def model(prompts, max_output_tokens):
        return [replies[p] if p in replies else failing(p) for p in prompts]

    prompts = spark.createDataFrame([(p, p) for p in [*replies, "fails"]], "token_address string, prompt string")
    got = {r.prompt: r.explanation for r in explanations.generate_text(prompts, BatchModel(model)).collect()}
    assert got == {"text": " fine ", "object": None, "number": None, "broken": None, "missing": None, "fails": None}


def test_history_rows_after_now_are_fresh_and_a_cut_off_first_write_is_repeated(spark, tmp_path):
    features = spark.createDataFrame([(a, 9.0, 0.1, 0.0, 0.0) for a in ADDRESS[:3]],
                                     "token_address string, vol_z double, top100_share double, lp_added_7d double, lp_removed_7d double")
    seed = spark.createDataFrame([(ADDRESS[0], "later", NOW + DAY), (ADDRESS[1], "old", NOW - 3 * DAY)], TOKEN_EXPLANATIONS)
    path = tmp_path / "history"
    path.mkdir()
    for _ in range(2):  # a retry appends nothing
        history.append_explanations(features, str(path), str(tmp_path / "staging"), NOW, seed=seed)
        rows = spark.read.schema(TOKEN_EXPLANATIONS).parquet(str(path)).collect()
        assert len(rows) == 4 and {r.token_address for r in rows if r.generated_at.timestamp() == NOW.timestamp()} == set(ADDRESS[1:3])


def test_csv_keeps_space_and_quotes(spark, tmp_path):
    write_csv(spark.createDataFrame([(' say "hi" ',)], "text string"), str(tmp_path / "out"))
    assert next((tmp_path / "out").glob("part-*")).read_text() == 'text\n" say ""hi"" "\n'


def test_address_alert_filters(spark):
    rows = [("0xAb%", True, 4.0, NOW), ("0xab1", False, 1.0, NOW - 30 * DAY), ("0xcd2", None, None, NOW - 31 * DAY), ("0xcd3", None, None, NOW)]
    frame = spark.createDataFrame(rows, "address string, is_anomaly boolean, dist_z double, updated_at timestamp")
    kept = lambda **options: [r.address for r in alerts.filter_address_alerts(frame, NOW, **options).collect()]
    assert kept() == ["0xAb%", "0xab1", "0xcd3"]
    assert kept(search=" XAB ") == ["0xAb%", "0xab1"] and kept(search="%") == ["0xAb%"]
    assert kept(only_flagged=True) == kept(min_dist_z=1.0) == ["0xAb%"] and kept(min_dist_z=4.0) == []


def test_empty_vector_base(spark):
    base = spark.createDataFrame([], "address string, embed array<double>")
    index = vectorsearch.vector_index(base)
    assert index.vectors.count() == 0 and vectorsearch.ivf_vector_search(index, base, 4).count() == 0
    assert vectorsearch.ivf_recall(index, base, vectorsearch.vector_search(base)).count() == 1
