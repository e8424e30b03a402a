"""Aggregates whose result does not depend on the order rows arrive in.

Floating-point sums and moments change in their last bits with the order of addition,
so a rerun or a different partitioning could give tables that differ. These helpers add
exactly in decimal arithmetic and convert to double once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles that this type holds without loss are summed in it; if a group has others, very small
# or very large ones, its doubles are summed as they are.
_EXACT = "decimal(38,18)"


def exact_sum(x: Column) -> Column:
    """Sum of a double column, exact (hence order-independent) where its values allow it."""
    dec = x.try_cast(_EXACT)
    exact = F.when(F.count(x) == F.count_if(dec.cast("double") == x), F.try_sum(dec).cast("double"))
    return F.coalesce(exact, F.sum(x))


def exact_stddev_samp(x: Column) -> Column:
    """Sample standard deviation of an integer column from exact sums (NULL for n < 2)."""
    n = F.count(x).cast("decimal(38,0)")
    s1 = F.sum(x.cast("decimal(38,0)"))
    s2 = F.sum(x.cast("decimal(38,0)") * x.cast("decimal(38,0)"))
    numerator = (n * s2 - s1 * s1).cast("double")
    var = F.try_divide(numerator, (n * (n - F.lit(1))).cast("double"))
    return F.when(F.count(x) >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))
