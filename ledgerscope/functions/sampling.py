"""Repeatable hash sampling of keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_number(key: Column) -> Column:
    """First eight hex digits of the MD5 of the UTF-8 key, read as an unsigned number."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def in_hash_bucket(key: Column, mod: int = 10, bucket: int = 0) -> Column:
    """True for keys whose hash falls in ``bucket`` of ``mod``; independent of partitioning."""
    return F.pmod(md5_prefix_number(key), F.lit(mod)) == F.lit(bucket)
