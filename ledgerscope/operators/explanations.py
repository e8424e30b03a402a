"""Short explanations for risky tokens, kept in an append-only history.

The history (token_address, explanation, generated_at) is only ever appended to. Its
latest row per token decides whether the token needs a new explanation: none yet, or
only one older than the time-to-live. Each run explains at most ``cap`` tokens, the
riskiest first.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscope.functions.hexcodec import norm_address
from ledgerscope.functions.textfmt import fixed6
from ledgerscope.operators.models import BatchModel, ColumnModel, run_batch_model

VOL_Z_LIMIT = 3.0
SHARE_LIMIT = 0.6
REMOVED_LIMIT = 0.0
REPLY_TEXT_PATH = "$.candidates[0].content.parts[0].text"
PROMPT_HEAD = "Explain in 1 short sentence. Features: "


def risk_rule(vol_z: float = VOL_Z_LIMIT, share: float = SHARE_LIMIT,
              removed: float = REMOVED_LIMIT) -> Column:
    """Any of vol_z, top100_share, lp_removed_7d strictly above its threshold (NULL fails)."""
    return F.coalesce((F.col("vol_z") > vol_z) | (F.col("top100_share") > share)
                      | (F.col("lp_removed_7d") > removed), F.lit(False))


def risky_tokens(features: DataFrame, vol_z: float = VOL_Z_LIMIT, share: float = SHARE_LIMIT,
                 removed: float = REMOVED_LIMIT) -> DataFrame:
    """Feature rows that trip any of the three risk thresholds, unchanged."""
    return features.where(risk_rule(vol_z, share, removed))


def latest_explanations(history: DataFrame) -> DataFrame:
    """The newest history row per lower-cased token.

    Largest generated_at wins; ties go to the greater explanation, NULL lowest. A plain
    aggregation of a struct maximum, so a token with a long history is reduced map-side.
    """
    best = F.max(F.struct(F.col("generated_at"), F.col("explanation").isNotNull().alias("has"),
                          F.col("explanation")))
    return (history.groupBy(norm_address("token_address").alias("token_address"))
            .agg(best.alias("b"))
            .select("token_address", F.col("b.explanation").alias("explanation"),
                    F.col("b.generated_at").alias("generated_at")))


def risk_order() -> list[Column]:
    """Riskiest first: vol_z, top100_share, lp_removed_7d descending (NULLs last), token."""
    return [F.col("vol_z").desc_nulls_last(), F.col("top100_share").desc_nulls_last(),
            F.col("lp_removed_7d").desc_nulls_last(), F.col("token_address").asc()]


def explanation_candidates(features: DataFrame, history: DataFrame, now: dt.datetime,
                           ttl: dt.timedelta = dt.timedelta(days=1), cap: int = 100,
                           vol_z: float = VOL_Z_LIMIT, share: float = SHARE_LIMIT,
                           removed: float = REMOVED_LIMIT) -> DataFrame:
    """Risky tokens whose latest explanation is missing or older than ``now - ttl``.

    A token explained exactly ``ttl`` ago is still fresh. The ``cap`` riskiest are kept;
    ordering and limit run as a distributed top-k.
    """
    fresh = (latest_explanations(history)
             .where(F.col("generated_at") >= F.lit(now - ttl).cast("timestamp"))
             .select("token_address"))
    risky = risky_tokens(features, vol_z, share, removed)
    return (risky.join(fresh, "token_address", "left_anti")
            .orderBy(*risk_order()).limit(cap)
            .select("token_address", "vol_z", "top100_share", "lp_removed_7d"))


def explanation_prompts(candidates: DataFrame) -> DataFrame:
    """The request text per candidate, with six-decimal numbers and ``n/a`` for NULL."""
    prompt = F.concat(F.lit(PROMPT_HEAD + "top100_share="), fixed6(F.col("top100_share")),
                      F.lit(", lp_removed_7d="), fixed6(F.col("lp_removed_7d")),
                      F.lit(", vol_z="), fixed6(F.col("vol_z")))
    return candidates.select("token_address", prompt.alias("prompt"))


def _reply_json(text: Column) -> Column:
    """Wrap text in the reply shape ``{"candidates":[{"content":{"parts":[{"text":..}]}}]}``."""
    part = F.struct(text.alias("text"))
    content = F.struct(F.array(part).alias("parts"))
    return F.to_json(F.struct(F.array(F.struct(content.alias("content"))).alias("candidates")))


def _prompt_number(prompt: Column, name: str) -> Column:
    raw = F.regexp_extract(prompt, name + r"=([-0-9.]+|n/a)", 1)
    return F.when(raw.rlike(r"^-?[0-9.]+$"), raw.cast("double"))


def template_reply(prompt: Column) -> Column:
    """Built-in rule-based generator: names the risk rules that the prompt's numbers trip.

    It is not a language model; it gives every flagged token a readable sentence when no
    model is supplied, in the same JSON reply shape a hosted model returns.
    """
    share = _prompt_number(prompt, "top100_share")
    removed = _prompt_number(prompt, "lp_removed_7d")
    z = _prompt_number(prompt, "vol_z")
    reasons = F.array_compact(F.array(
        F.when(z > VOL_Z_LIMIT, F.format_string("weekly transfer volume sits %.1f deviations "
                                                "above its daily mean", z)),
        F.when(share > SHARE_LIMIT, F.format_string("the busiest recipients take a %.2f share "
                                                    "of transfers", share)),
        F.when(removed > REMOVED_LIMIT, F.format_string("%.2f of pool liquidity was removed "
                                                        "this week", removed))))
    text = F.when(F.size(reasons) > 0,
                  F.concat(F.lit("Flagged because "), F.array_join(reasons, "; "), F.lit(".")))
    return _reply_json(F.coalesce(text, F.lit("No rule-based risk signal stands out.")))


TEMPLATE_GENERATOR = ColumnModel(template_reply)


def generate_text(prompts: DataFrame, generator: ColumnModel | BatchModel | None = None,
                  max_output_tokens: int = 128) -> DataFrame:
    """Call the text model once per prompt and keep the first candidate's text.

    The reply is JSON; ``explanation`` is the string at candidates[0].content.parts[0].text,
    NULL without error when it is missing or the call failed. A batch model receives the
    prompts and ``max_output_tokens`` through its function (see ``BatchModel``).
    """
    gen = generator or TEMPLATE_GENERATOR
    if isinstance(gen, ColumnModel):
        replied = prompts.withColumn("_reply", gen(F.col("prompt")))
    else:
        # One prompt per call, so that a failed call costs one explanation.
        single = replace(gen.with_options(max_output_tokens=max_output_tokens), batch_size=1)
        replied = run_batch_model(prompts, single, "prompt", "_reply", T.StringType(), failed_as_null=True)
    found = F.try_variant_get(F.try_parse_json(F.col("_reply")), F.lit(REPLY_TEXT_PATH), "variant")
    text = F.when(F.schema_of_variant(found) == "STRING", F.get_json_object(F.col("_reply"), REPLY_TEXT_PATH))
    return replied.select("token_address", "prompt", text.alias("explanation"))
