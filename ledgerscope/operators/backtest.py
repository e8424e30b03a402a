"""How well the fixed risk rules foresaw liquidity drains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.explanations import REMOVED_LIMIT, SHARE_LIMIT, VOL_Z_LIMIT, risk_rule

#: Each rule alone: the limits of the others are out of reach.
NEVER = float("inf")
RULES = {
    "vol_z": (VOL_Z_LIMIT, NEVER, NEVER),
    "top100_share": (NEVER, SHARE_LIMIT, NEVER),
    "lp_removed_7d": (NEVER, NEVER, REMOVED_LIMIT),
    "any": (VOL_Z_LIMIT, SHARE_LIMIT, REMOVED_LIMIT),
}


def rule_scores(rated: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per rule over token features with their later `drained`: its alerts, hits, precision and recall.

    Without tokens all counts are 0. A share of nothing is NULL.
    """
    counts = [F.count("*").alias("tokens"), F.count_if("drained").alias("drains")]
    for name, limits in RULES.items():
        counts += [F.count_if(risk_rule(*limits)).alias(f"{name}_alerts"), F.count_if(risk_rule(*limits) & F.col("drained")).alias(f"{name}_hits")]
    each = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"{name}_alerts").alias("alerts"), F.col(f"{name}_hits").alias("hits")) for name in RULES])
    share = lambda of: F.try_divide(F.col("hits").cast("double"), F.col(of).cast("double"))
    return (rated.agg(*counts).select("tokens", "drains", F.inline(each))
            .select(F.lit(cutoff).alias("cutoff"), "rule", "tokens", "alerts", "drains", "hits",
                    share("alerts").alias("precision"), share("drains").alias("recall")))
