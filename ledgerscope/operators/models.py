"""Adapters for caller-supplied models (text generation, embeddings).

A model is either a column function, evaluated inside the JVM like any expression, or a
batch function over pandas Series, run in Python workers on Arrow batches through
``mapInPandas``. A batch model is loaded once per task, never once per row, and never on
the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnModel:
    """A model written as a column expression: ``fn(input_column) -> output_column``."""

    fn: Callable[[Column], Column]

    def __call__(self, col: Column) -> Column:
        return self.fn(col)


@dataclass(frozen=True)
class BatchModel:
    """A model called on batches: ``fn(pd.Series of inputs, **options) -> outputs``.

    ``load`` (optional) builds a client or weights once per task and is passed to ``fn``
    as its second argument. ``options`` are keyword arguments for every call (the caller's
    own, plus those the operator adds, such as ``max_output_tokens``).
    """

    fn: Callable[..., object]
    load: Callable[[], object] | None = None
    batch_size: int = 64
    options: dict = field(default_factory=dict)

    def with_options(self, **options) -> "BatchModel":
        return replace(self, options={**self.options, **options})


def run_batch_model(df: DataFrame, model: BatchModel, input_col: str, output_col: str,
                    output_type: T.DataType, failed_as_null: bool = False) -> DataFrame:
    """Append ``output_col`` computed by ``model`` from ``input_col``, batch by batch.

    A failing call fails the job, or gives NULL for its batch with ``failed_as_null``.
    """
    schema = T.StructType(list(df.schema.fields) + [T.StructField(output_col, output_type, True)])

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = model.load() if model.load is not None else None
        for pdf in batches:
            for start in range(0, len(pdf), model.batch_size):
                part = pdf.iloc[start:start + model.batch_size].copy()
                try:
                    out = (model.fn(part[input_col], state, **model.options)
                           if model.load is not None else model.fn(part[input_col], **model.options))
                    values = list(out)
                    if len(values) != len(part):
                        raise ValueError(f"the model returned {len(values)} outputs for {len(part)} inputs")
                except Exception:
                    if not failed_as_null:
                        raise
                    values = [None] * len(part)
                part[output_col] = values
                yield part

    return df.mapInPandas(apply, schema)
