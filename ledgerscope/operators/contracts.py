"""Contract fingerprints from event logs, and their embeddings.

A contract's fingerprint lists the event signatures (first topics) it emitted with their
counts, busiest first. Fingerprints are embedded into fixed-length vectors by a model
the caller supplies; without one, a feature-hashing embedder runs as Spark aggregations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscope.functions.hexcodec import norm_address, topic0
from ledgerscope.functions.timewin import trailing
from ledgerscope.operators.models import BatchModel, ColumnModel, run_batch_model

FINGERPRINT_DAYS = 30
EMBED_DIM = 768
ITEM_SEP = " | "


def contract_event_counts(logs: DataFrame, as_of: dt.date | str,
                          days: int = FINGERPRINT_DAYS) -> DataFrame:
    """Logs per (contract, lower-cased first topic); topic NULL for logs without topics."""
    return (trailing(logs, as_of, days)
            .groupBy(norm_address("address").alias("address"), topic0("topics").alias("topic"))
            .agg(F.count(F.lit(1)).alias("c")))


def contract_fingerprint(counts: DataFrame) -> DataFrame:
    """``topic:c`` items joined by `` | ``, by count descending then topic; NULL if none.

    The list per contract is bounded by the number of distinct event signatures it emits.
    """
    item = F.when(F.col("topic").isNotNull(),
                  F.struct((-F.col("c")).alias("neg_c"), F.col("topic").alias("topic"),
                           F.col("c").alias("c")))
    grouped = counts.groupBy("address").agg(F.sort_array(F.collect_list(item)).alias("items"))
    text = F.array_join(F.transform(F.col("items"),
                                    lambda s: F.concat(s["topic"], F.lit(":"),
                                                       s["c"].cast("string"))), ITEM_SEP)
    return grouped.select("address", F.when(F.size("items") > 0, text).alias("fp_text"))


def hashed_embeddings(texts: DataFrame, dim: int = EMBED_DIM) -> DataFrame:
    """Feature-hashing embedder for fingerprints (not a language model).

    Each ``topic:count`` item adds ``log1p(count)`` to slot ``xxhash64(topic) mod dim``
    and the vector is scaled to unit length, so equal text always gives an equal vector.
    The vector is computed inside its own row, in text order. Input: address, fp_text.
    """
    once = lambda value, body: F.transform(F.array(value), body)[0]  # computed once per row

    def slots(items):
        return F.transform(items, lambda it: F.struct(
            F.pmod(F.xxhash64(F.substring_index(it, ":", 1)), F.lit(dim)).alias("slot"),
            F.coalesce(F.log1p(F.substring_index(it, ":", -1).try_cast("double")), F.lit(1.0)).alias("w")))

    def dense(weights):
        return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda i: F.aggregate(
            F.filter(weights, lambda x: x["slot"] == i), F.lit(0.0), lambda a, x: a + x["w"]))

    def unit(vector):
        norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda a, x: a + x * x))
        return once(norm, lambda n: F.transform(vector, lambda x: x / F.when(n > 0, n).otherwise(F.lit(1.0))))

    embed = once(slots(F.split(F.col("fp_text"), r" \| ")), lambda w: once(dense(w), unit))
    return texts.select("address", embed.alias("embed"))


def contract_embedding(fingerprints: DataFrame, embedder: ColumnModel | BatchModel | None = None,
                       dim: int = EMBED_DIM) -> DataFrame:
    """Embed non-empty fingerprints; keep only vectors of exactly ``dim`` finite values."""
    src = fingerprints.where(F.col("fp_text").isNotNull() & (F.col("fp_text") != ""))
    if embedder is None:
        out = hashed_embeddings(src.select("address", "fp_text"), dim)
    elif isinstance(embedder, ColumnModel):
        out = src.select("address", embedder(F.col("fp_text")).cast("array<double>").alias("embed"))
    else:
        out = run_batch_model(src.select("address", "fp_text"), embedder, "fp_text", "embed",
                              T.ArrayType(T.DoubleType())).select("address", "embed")
    finite = F.forall(F.col("embed"), lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return out.where(F.col("embed").isNotNull() & (F.size("embed") == dim) & finite)
