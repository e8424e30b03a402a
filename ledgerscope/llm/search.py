"""Ranked lexical search of all documents for a set of query texts, with whole-number scores.

Each document's impacts (term weight times damped term frequency, for the terms of the queries) fold into
a sketch: terms are hashed to SLOTS places, and each place keeps the greatest impact. The sum of a query's
places is an upper bound of its score. One matrix product gives the bounds of many documents and queries.
Documents are then scored exactly in descending order of their bounds, until no bound reaches the query's
k-th best score so far. Each task returns its best k per query, and Spark keeps the best k of all.

Queries are taken in blocks of about BLOCK_QUERIES rows or BLOCK_CHARACTERS, each of which reads the
documents twice: for the statistics and for the ranking. What a block sends to the tasks is therefore bounded.

Defined cases: a null text has no terms. Documents without a query's terms are not ranked for it. Every
row of both tables counts on its own, also a repeated one. Equal scores are ordered by `doc_id`, nulls last.
Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.storage import settled
from ledgerscope.llm.textscan import Words, chunks

SLOTS = 512
TOP = 10
BLOCK_QUERIES, BLOCK_CHARACTERS = 1_000, 1_000_000
#: Documents whose bounds are held at once.
SLICE = 2_000
#: Documents that are scored for one query before the next bound is compared.
STEP = 16
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that no term has: all of ASCII but digits and letters.
BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
STATISTICS = "term int, n long"


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` best documents for each item: item_id, rank, doc_id, score."""
    rows = settled(items.select("item_id", "text").withColumn("row", F.monotonically_increasing_id()), "search-items")
    size = rows.agg(F.count("*").alias("n"), F.sum(F.char_length("text")).alias("characters")).first()
    blocks = 1 + max(size.n // BLOCK_QUERIES, (size.characters or 0) // BLOCK_CHARACTERS)
    return reduce(DataFrame.union, [rank_block(docs, rows.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == b), top)
                                    for b in range(blocks)])


def rank_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    queries = Queries(items.select("row", "text").toPandas())
    n = {r.term: r.n for r in docs.select("text").mapInArrow(queries.statistics, STATISTICS)
         .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    queries.weigh(n)
    kind = docs.schema["doc_id"].dataType.simpleString()
    best = docs.select("doc_id", "text").mapInArrow(queries.ranking(top), f"row long, doc_id {kind}, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(items.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score"))


def terms(texts: pa.Array) -> Words:
    words = Words(texts, BETWEEN)
    words.data = LOWER[words.data]
    return words


class Queries:
    """A block of queries: their distinct terms, and how often each query has which term."""

    def __init__(self, rows):
        words = terms(pa.array(rows["text"], pa.string()))
        self.rows = rows["row"].to_numpy(np.int64)
        self.hashes, term = np.unique(words.hashes(), return_inverse=True)
        #: Of each query, its terms and how often it has them.
        self.terms = [np.stack(np.unique(term[a:b], return_counts=True), 1) for a, b in zip(words.word_at, words.word_at[1:])]

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every document with one of the terms, the term, how often, and all documents' lengths in terms."""
        words = terms(texts)
        hashes = words.hashes()
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        known = self.hashes[place] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        keys, tf = np.unique(words.text_of()[known] * len(self.hashes) + place[known], return_counts=True)
        doc, term = np.divmod(keys, max(len(self.hashes), 1))
        return doc, term, tf, words.counts

    def statistics(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents by term; term -1 stands for documents with any term at all, -2 for all their terms."""
        found, n_docs, n_terms = np.zeros(len(self.hashes), np.int64), 0, 0
        for batch in batches:
            for part in chunks(batch, "text"):
                _, term, _, counts = self.occurrences(part.column("text"))
                found += np.bincount(term, minlength=len(found))
                n_docs += int((counts > 0).sum())
                n_terms += int(counts.sum())
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(term, [-1, -2]).astype(np.int32)),
                                          pa.array(np.append(found[term], [n_docs, n_terms]))], ["term", "n"])

    def weigh(self, n: dict[int, int]) -> None:
        self.n_docs, self.n_terms = n.get(-1, 0), max(n.get(-2, 0), 1)
        self.weights = np.array([math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * n.get(t, 0) + 1)))
                                 for t in range(len(self.hashes))], np.int64)

    def impacts(self, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, counts: np.ndarray) -> np.ndarray:
        m = 25 + 75 * counts * self.n_docs // self.n_terms
        return self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))

    def ranking(self, top: int):
        """The task that keeps each query's best documents; its thresholds rise from batch to batch."""
        def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [[] for _ in self.terms]
            slots = (self.hashes % np.uint64(SLOTS)).astype(np.int64)
            places = np.zeros((SLOTS, len(self.terms)))
            for q, held in enumerate(self.terms):
                np.add.at(places[:, q], slots[held[:, 0]], held[:, 1])
            for batch in batches:
                for part in chunks(batch, "text"):
                    for i in range(0, part.num_rows, SLICE):
                        self.rank_slice(part.slice(i, SLICE), slots, places, best, top)
            rows = [(self.rows[q], i, -s) for q, held in enumerate(best) for s, _, i in held]
            kind = batch.schema.field("doc_id").type if rows else pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], kind),
                                              pa.array([r[2] for r in rows], pa.int64())], ["row", "doc_id", "score"])
        return rank

    def rank_slice(self, part: pa.RecordBatch, slots: np.ndarray, places: np.ndarray, best: list[list], top: int) -> None:
        doc, term, tf, counts = self.occurrences(part.column("text"))
        impact = self.impacts(doc, term, tf, counts)
        sketch = np.zeros((len(counts), SLOTS))
        np.maximum.at(sketch, (doc, slots[term]), impact)
        bounds = sketch @ places
        ids, keys = part.column("doc_id"), doc * len(self.hashes) + term
        for q, held in enumerate(self.terms):
            least = -best[q][-1][0] if len(best[q]) == top else 1
            # Sums of doubles are rounded beyond 2**53: let bounds count as a little more.
            bound = bounds[:, q] * (1 + 1e-9)
            order = np.flatnonzero(bound >= least)
            order = order[np.argsort(-bound[order], kind="stable")]
            for i in range(0, len(order), STEP):
                if len(best[q]) == top and bound[order[i]] < -best[q][-1][0]:
                    break
                some = order[i:i + STEP]
                wanted = some[:, None] * len(self.hashes) + held[:, 0]
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                scores = (np.where(keys[place] == wanted, impact[place], 0) * held[:, 1]).sum(1)
                new = [(-int(s), (d is None, d), d) for s, d in zip(scores, ids.take(pa.array(some)).to_pylist()) if s > 0]
                best[q] = sorted(best[q] + new)[:top]
