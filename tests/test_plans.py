"""Physical plan checks: pushed window bounds, pruned columns, partial top-k, no per-row Python."""

import contextlib
import io

from ledgerscope.operators import addresses, contracts, explanations, tokens
from ledgerscope.plans import token_jobs
from ledgerscope.plans.context import job_context


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_token_features_plan(spark, sf001):
    text = plan_text(token_jobs.features(job_context(spark, sf001)))
    assert "GreaterThanOrEqual(block_timestamp,2026-12-24" in text
    assert "LessThan(block_timestamp,2027-01-01" in text
    assert "ReadSchema: struct<token_address:string,to_address:string,block_timestamp:timestamp>" in text
    assert text.count("WindowGroupLimit") >= 2
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filled_series_reads_transfers_once(spark, sf001):
    ctx = job_context(spark, sf001)
    text = tokens.token_daily_series_filled(ctx.inputs.transfers, ctx.as_of)._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan") == 1


def test_filled_series_without_token_stays_at_zero(spark):
    rows = spark.sql("SELECT token AS token_address, timestamp'2026-12-30 12:00:00' AS block_timestamp FROM VALUES ('0xA'), ('0xa'), (null) t(token)")
    got = sorted((str(r.token_address), r.d.day, r.txs) for r in tokens.token_daily_series_filled(rows, "2026-12-31").collect())
    assert got == [("0xa", 30, 2), ("0xa", 31, 0), ("None", 30, 0), ("None", 31, 0)]


def test_address_features_reads_four_columns(spark, sf001):
    ctx = job_context(spark, sf001)
    text = plan_text(addresses.address_features(ctx.inputs.transactions, ctx.inputs.traces, ctx.as_of))
    assert ("ReadSchema: struct<block_timestamp:timestamp,from_address:string,to_address:string,"
            "value:decimal(38,0)>") in text
    assert "ReadSchema: struct<block_timestamp:timestamp,from_address:string,call_type:string>" in text
    assert "BatchEvalPython" not in text


def test_alerts_and_embeddings_stay_in_the_jvm(spark, sf001):
    ctx = job_context(spark, sf001)
    feats = token_jobs.features(ctx)
    cands = explanations.explanation_candidates(feats, ctx.inputs.explanations, ctx.now)
    assert "TakeOrderedAndProject" in plan_text(cands)
    text = plan_text(explanations.generate_text(explanations.explanation_prompts(cands)))
    assert "Python" not in text
    fps = contracts.contract_fingerprint(contracts.contract_event_counts(ctx.inputs.logs, ctx.as_of))
    assert "Python" not in plan_text(contracts.contract_embedding(fps))
