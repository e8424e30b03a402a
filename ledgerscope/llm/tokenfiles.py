"""Token files: documents as ids in document order, compressed by Re-Pair with random access.

A file set is a Parquet table with one row per block of documents. In each block the frequent pairs
of neighbouring symbols are replaced by new symbols, until none is frequent, and the rules are stored with
the block. No pair crosses the end of a document, so each document is a run of symbols of its own:
`symbol_counts` finds it, `token_counts` (the expansion lengths) gives its place among the ids, and
it is decoded without its neighbours.

A round replaces all its frequent pairs at once instead of one pair a round, which keeps the work in
proportion to the text. Every replacement is exact, so decoding gives back the same ids.

Defined cases: a null or empty text is the end id alone. Rows with equal ids are ordered by text; a
null id comes first. Input columns besides `doc_id` and `text` are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.encoding import encoder
from ledgerscope.llm.textscan import chunks

#: A pair is replaced if it occurs this often in its block.
FREQUENT = 64
#: The first new symbol; the vocabularies have smaller ids.
FIRST_RULE = 1 << 16
BUCKETS = 1 << 21

BLOCK = ("shard int, block int, start long, symbol_counts array<int>, token_counts array<int>, "
         "rules binary, symbols binary")


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode all documents and write them in ascending order of doc_id."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part in chunks(batch, "text"):
                ids, at = encoder(vocabulary).encode(part.column("text"))
                symbols, counts, rules = compress(ids, at)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in
                         (part.column("doc_id"), pa.array(counts.astype(np.int32)), pa.array(np.diff(at).astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([start], pa.int64()),
                     lists[1], lists[2], pa.array([rules.astype("<u4").tobytes()], pa.binary()),
                     pa.array([symbols.astype("<u4").tobytes()], pa.binary()), lists[0]],
                    ["shard", "block", "start", "symbol_counts", "token_counts", "rules", "symbols", "doc_ids"])
                block, start = block + 1, start + len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, f"{BLOCK}, doc_ids array<{kind}>").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids as little-endian 32-bit numbers, and the number of ids in all documents before it."""
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per written partition, so a single task can add them up and every task can hold them.
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("token_counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = expand(*(np.frombuffer(value[x].as_py(), "<u4") for x in ("symbols", "rules")))
                ends = np.cumsum(value["token_counts"].values.to_numpy(), dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [value["doc_ids"].values, pa.array(starts + value["start"].as_py() + value["shard_start"].as_py()),
                     pa.Array.from_buffers(pa.binary(), len(starts), [
                         None, pa.py_buffer((4 * np.append(starts, len(ids))).astype(np.int32)),
                         pa.py_buffer(ids.astype("<u4"))])], ["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(shards), "shard").mapInArrow(decode, f"doc_id {kind}, start long, ids binary")


def compress(ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, their number in each document, and the rules as pairs in order of their symbols."""
    symbols, last = ids.astype(np.int64), np.zeros(len(ids), bool)
    last[at[1:] - 1] = True
    rules = [np.zeros((0, 2), np.int64)]
    n_rules = 0
    while True:
        pairs = (symbols[:-1] << 32) | symbols[1:]
        bucket = (symbols[:-1] * 40503 + symbols[1:]) & (BUCKETS - 1)
        often = np.bincount(bucket, minlength=BUCKETS) >= FREQUENT
        place = np.flatnonzero(often[bucket] & ~last[:-1])
        found, which, n = np.unique(pairs[place], return_inverse=True, return_counts=True)
        frequent = n >= FREQUENT
        if not frequent.any():
            break
        place, which = place[(hit := frequent[which])], (np.cumsum(frequent) - 1)[which[hit]]
        # Of hits that overlap, every second one is replaced.
        run = np.ones(len(place), bool)
        run[1:] = np.diff(place) > 1
        begin = np.flatnonzero(run)
        even = (np.arange(len(place)) - np.repeat(begin, np.diff(np.append(begin, len(place))))) % 2 == 0
        place, which = place[even], which[even]
        symbols[place] = FIRST_RULE + n_rules + which
        last[place] = last[place + 1]
        keep = np.ones(len(symbols), bool)
        keep[place + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([found[frequent] >> 32, found[frequent] & 0xFFFFFFFF], 1))
        n_rules += int(frequent.sum())
    return symbols, np.diff(np.flatnonzero(last), prepend=-1), np.concatenate(rules)


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for: a rule's parts are ids or symbols of earlier rules."""
    rules = rules.reshape(-1, 2).astype(np.int64)
    symbols = symbols.astype(np.int64)
    while len(at := np.flatnonzero(symbols >= FIRST_RULE)):
        parts = rules[symbols[at] - FIRST_RULE]
        symbols[at] = parts[:, 0]
        symbols = np.insert(symbols, at + 1, parts[:, 1])
    return symbols
