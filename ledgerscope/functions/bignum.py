"""Exact sums of whole numbers of any size, given as text.

A number is held as an array of digit groups, the highest first, each a long. Groups are summed one by one;
`carried` then brings every group back below the base, so that arrays of equal length compare like their
numbers. A group has seven digits, which leaves room to add up 2**35 numbers at least.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GROUP_DIGITS = 7


def groups_for(digits: int) -> int:
    """Groups that hold sums of numbers with so many digits: two more than one number needs."""
    return -(-digits // GROUP_DIGITS) + 2


def digit_groups(number: Column, n: int, radix: int = 10) -> Column:
    """The `n` digit groups of a number in base 10 or 16, which must not have more digits than they hold."""
    padded = F.lpad(number, n * GROUP_DIGITS, "0")
    parts = [F.substring(padded, i * GROUP_DIGITS + 1, GROUP_DIGITS) for i in range(n)]
    return F.array(*[(p if radix == 10 else F.conv(p, radix, 10)).cast("long") for p in parts])


def sum_groups(groups: Column, n: int) -> Column:
    """Aggregate: the groups' sums, not yet carried."""
    return F.array(*[F.sum(F.get(groups, i)) for i in range(n)])


def carried(groups: Column, radix: int = 10) -> Column:
    """The same number with every group but the first from 0 up to the base; the first has the sign."""
    base = radix ** GROUP_DIGITS
    state = "struct<carry:bigint,done:array<bigint>>"

    def step(s: Column, g: Column) -> Column:
        total = s["carry"] + g
        digit = F.pmod(total, F.lit(base))
        return F.struct(((total - digit) / base).cast("long").alias("carry"), F.concat(F.array(digit), s["done"]).alias("done")).cast(state)

    rest = F.reverse(F.slice(groups, 2, F.size(groups) - 1))
    start = F.struct(F.lit(0).alias("carry"), F.array().alias("done")).cast(state)
    return F.aggregate(rest, start, step, lambda s: F.concat(F.array(F.get(groups, 0) + s["carry"]), s["done"]))


def as_double(groups: Column, radix: int = 10) -> Column:
    return F.aggregate(groups, F.lit(0.0), lambda total, g: total * float(radix ** GROUP_DIGITS) + g)
