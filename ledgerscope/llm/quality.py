"""Quality classifier on supervised subword embeddings.

Every word, every run of three and four bytes inside a word, and the event "same word again" is
hashed to one of BUCKETS learned vectors. A document is the mean of its vectors, and a softmax layer
gives the probability that it is of good quality. NumPy stochastic gradient descent fits both on the
driver, from at most `TRAIN_ROWS` labelled documents that are picked by a hash of their id. No step is longer
than `LONGEST_STEP`, so that no labels can make the weights diverge.

A document's logit is linear in its mean vector, so the tasks that score need one number per bucket.

Defined cases: a null or empty text has no features and gets the score of the bias alone. Without
usable labels every score is 0.5. Of several labels for one document the lowest counts. Repeated rows
are scored each. Other columns are kept by `keep_good` and are never an input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.columns import with_row
from ledgerscope.llm.textscan import Words, chunks

BUCKETS_LOG2 = 17
DIMENSIONS = 16
TRAIN_ROWS = 6_000
BATCH = 32
STEPS = 400
RATE = 0.5
LONGEST_STEP = 1.0
GOOD = 0.7


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature of the texts, and the row that each belongs to."""
    words = Words(texts)
    row = words.text_of()
    shift = np.uint32(32 - BUCKETS_LOG2)
    bucket = lambda x: ((x.astype(np.uint32) * np.uint32(2654435761)) >> shift).astype(np.int32)
    hashes = words.hashes()
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))
    found, rows = [bucket(hashes), np.zeros(len(same), np.int32)], [row, row[same]]
    left = np.zeros(len(words.data) + 1, np.int32)  # bytes to the end of the word, at each of its bytes
    sizes = words.ends - words.starts
    at = np.repeat(words.starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    left[at] = np.repeat(words.ends, sizes) - at
    data, row_at = words.data.astype(np.uint32), np.repeat(row, sizes)
    for n in (3, 4):
        inside = left[at] >= n
        start = at[inside]
        gram = sum(data[start + i] << np.uint32(8 * i) for i in range(n))
        found.append(bucket(gram * np.uint32(2 * n + 1)))
        rows.append(row_at[inside])
    return np.concatenate(found), np.concatenate(rows)


def clipped(steps: np.ndarray) -> np.ndarray:
    """The rows of `steps`, none longer than LONGEST_STEP."""
    return steps / np.maximum(1, np.linalg.norm(steps, axis=1, keepdims=True) / LONGEST_STEP)


def train(texts: list[str], good: list[int]) -> tuple[np.ndarray, float]:
    """The part of each bucket in the logit, and the bias."""
    n_buckets = 1 << BUCKETS_LOG2
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1, 1, (n_buckets, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    examples = []
    for text, label in zip(texts, good):
        ids, n = np.unique(features(pa.array([text or ""], pa.string()))[0], return_counts=True)
        if len(ids):
            examples.append((ids, (n / n.sum()).astype(np.float32), int(label)))
    for step in range(STEPS if examples else 0):
        chosen = [examples[i] for i in rng.integers(0, len(examples), BATCH)]
        ids, weight = (np.concatenate([x[k] for x in chosen]) for k in (0, 1))
        sizes = np.array([len(x[0]) for x in chosen])
        document = np.add.reduceat(vectors[ids] * weight[:, None], np.cumsum(sizes) - sizes)
        logits = document @ output + bias
        error = np.exp(logits - logits.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(BATCH), [x[2] for x in chosen]] -= 1
        rate = RATE * (1 - step / STEPS)
        back = clipped(error @ output.T)
        output -= clipped(rate * document.T @ error)
        bias -= rate * error.mean(0)
        # Each bucket moves by its own share of the document, as its gradient is that small.
        change = np.repeat(back, sizes, 0) * weight[:, None] * (rate * 100)
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.diff(ids[order], prepend=-1))
        vectors[ids[order][first]] -= clipped(np.add.reduceat(change[order], first))
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> tuple[np.ndarray, float]:
    """Learn from a bounded sample of the labels outside the held-out quarter."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    sample = (usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("doc_id")
             .agg(F.min("text").alias("text"), F.min("quality").alias("quality")).orderBy("doc_id").collect())
    return train([r["text"] for r in texts], [r["quality"] for r in texts])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` with a column `score`, from 0 to 1: the probability of good quality."""
    weights, bias = fit(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # one float per bucket

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found, row = features(part.column("text"))
                n = np.bincount(row, minlength=part.num_rows)
                logit = np.bincount(row, shared.value[found], part.num_rows) / np.maximum(n, 1) + bias
                kept = [c for c in part.schema.names if c != "score"]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(1 / (1 + np.exp(-logit)))],
                                                 [*kept, "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "score")
    return docs.mapInArrow(score, f"{kinds}, score double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is at least GOOD, with their columns."""
    scored = quality_scores(with_row(docs), labels)
    return scored.where(F.col("score") >= GOOD).select("_row.*")
