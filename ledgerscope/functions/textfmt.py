"""Number formatting for generated text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed6(x: Column, null_text: str = "n/a") -> Column:
    """Plain notation with exactly six decimals, rounded half away from zero.

    0.125 gives ``0.125000`` and 1e7 gives ``10000000.000000``; NULL gives ``null_text``.
    """
    # format_string renders NULL as the text "null", so NULL is tested first.
    return F.when(x.isNull(), F.lit(null_text)).otherwise(
        F.format_string("%.6f", F.round(x.cast("double"), 6)))
