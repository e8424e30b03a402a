"""The append-only explanation history and one run's appends to it.

A run explains the current candidates (see ``explanation_candidates``). Model replies are
first written to a staging folder keyed by the run time ``now``; a rerun with the same
``now`` reuses them, so the model is called at most once per candidate per run time. The
rows to append are materialised in their own folder before the append, and a rerun finds
already-appended tokens fresh and appends nothing for them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.explanations import (explanation_candidates, explanation_prompts,
                                                generate_text)
from ledgerscope.operators.models import BatchModel, ColumnModel
from ledgerscope.sources.schemas import TOKEN_EXPLANATIONS
from ledgerscope.sources.sinks import read_if_exists

HISTORY_COLUMNS = ["token_address", "explanation", "generated_at"]


def ensure_history(spark: SparkSession, path: str, seed: DataFrame | None = None) -> DataFrame:
    """The history table at ``path``; created (from ``seed`` rows, if given) when missing."""
    table = read_if_exists(spark, path, TOKEN_EXPLANATIONS)
    # A folder without files is left by a first write that was cut off.
    if table is not None and table.inputFiles():
        return table
    rows = (seed.select(*HISTORY_COLUMNS) if seed is not None
            else spark.createDataFrame([], TOKEN_EXPLANATIONS))
    rows.write.mode("append").parquet(path)
    return spark.read.schema(TOKEN_EXPLANATIONS).parquet(path)


def append_explanations(features: DataFrame, history_path: str, staging_root: str,
                        now: dt.datetime, generator: ColumnModel | BatchModel | None = None,
                        cap: int = 100, seed: DataFrame | None = None) -> DataFrame:
    """Explain up to ``cap`` candidates, append them to the history, return the new rows.

    Candidates are chosen from the history without the rows that this run's own earlier
    attempts appended, so every attempt at the same ``now`` picks the same tokens; tokens
    already appended at ``now`` are skipped. Rows dated after ``now`` count as fresh. A run at one ``now`` therefore appends at most ``cap``
    rows however often it is retried.
    """
    spark = features.sparkSession
    history = ensure_history(spark, history_path, seed)
    at_now = F.col("generated_at") == F.lit(now).cast("timestamp")
    stamp = now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    stage = f"{staging_root}/replies/generated_at={stamp}"
    staged = read_if_exists(spark, stage, TOKEN_EXPLANATIONS)
    before = history if staged is None else history.join(
        staged.select("token_address", "generated_at").distinct(), ["token_address", "generated_at"], "left_anti")
    done = history.where(at_now).select(F.lower("token_address").alias("token_address")).distinct()
    # At most ``cap`` rows, materialised once so every later step of the run sees the
    # same candidates without recomputing the features.
    full = explanation_candidates(features, before, now, cap=cap).checkpoint(eager=True)
    cands = full.select("token_address").join(done, "token_address", "left_anti")
    todo = cands if staged is None else cands.join(staged.select("token_address"), "token_address",
                                                   "left_anti")
    fresh_prompts = explanation_prompts(full.join(todo, "token_address", "left_semi"))
    replies = (generate_text(fresh_prompts, generator)
               .select("token_address", "explanation", F.lit(now).cast("timestamp").alias("generated_at")))
    replies.write.mode("append").parquet(stage)
    staged = spark.read.schema(TOKEN_EXPLANATIONS).parquet(stage)
    batch = staged.join(cands, "token_address", "left_semi").select(*HISTORY_COLUMNS)
    run_dir = f"{staging_root}/appends/generated_at={stamp}/{uuid.uuid4().hex}"
    batch.write.mode("overwrite").parquet(run_dir)
    rows = spark.read.schema(TOKEN_EXPLANATIONS).parquet(run_dir)
    rows.write.mode("append").parquet(history_path)
    return spark.read.schema(TOKEN_EXPLANATIONS).parquet(run_dir)
