"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once per row.

    The optimiser may copy a column's expression into a lambda that uses it, which then computes it
    for every element. A lambda's own argument is never copied.
    """
    return F.transform(F.array(value), body)[0]


def with_row(docs: DataFrame) -> DataFrame:
    """doc_id, text and the whole row in `_row`, so that no other column's name can clash."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def row_columns(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of `docs` out of `_row`, with another text."""
    return [text.alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns]
