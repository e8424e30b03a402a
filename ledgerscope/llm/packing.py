"""Best-fit packing of token pieces into training sequences of a fixed length.

Each task packs its share of the pieces online with a bounded number of open sequences. A bitset
holds which amounts of free space are open, so the tightest fit for a piece is one bit search.
When too many sequences are open, the fullest closes first. Pieces arrive longest first.

Defined cases: a null or empty text is one piece with the end id alone. Repeated rows are packed
each. Input columns besides `doc_id` and `text` are not read. A piece as long as a sequence fills one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.encoding import default_vocabulary, encoder
from ledgerscope.llm.storage import settled
from ledgerscope.llm.textscan import chunks

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 4096
#: Pieces that one task packs: enough that the last, part-filled sequences hardly count.
TASK_PIECES = 100_000


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes: its sequence and its place there."""
    return pack(settled(token_pieces(docs, vocabulary or default_vocabulary(), capacity), "pieces"), capacity)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Documents as token ids, cut only where they exceed a sequence; the ids stand as their checksum."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            for part in chunks(batch, "text"):
                ids, at = encode(part.column("text"))
                n = -(-np.diff(at) // capacity)
                row = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                length = np.minimum(capacity, np.diff(at)[row] - start)
                begin = at[row] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin, begin + length)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Any rows with a `length` of 1 to `capacity`, each with its sequence_id and offset."""
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 32)
        for batch in batches:
            found = np.array([bins.add(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[:, 0]), pa.array(found[:, 1])],
                                             [*batch.schema.names, "sequence_id", "offset"])

    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    kinds = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in columns)
    tasks = -(-pieces.count() // TASK_PIECES) or 1
    return (pieces.select(columns).repartition(tasks).sortWithinPartitions(F.desc("length"))
            .mapInArrow(place, f"{kinds}, sequence_id long, offset long"))


class OpenSequences:
    def __init__(self, capacity: int, limit: int, first_id: int):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.free = 0  # bit i: some open sequence has i tokens left
        self.by_free: dict[int, list[int]] = {}
        self.n_open = 0

    def add(self, length: int) -> tuple[int, int]:
        """Puts a piece where the least space remains; a new sequence opens if it fits nowhere."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self.take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := free - length:
            if self.n_open == self.limit:
                self.take((self.free & -self.free).bit_length() - 1)
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - free

    def take(self, free: int) -> int:
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            self.free ^= 1 << free
        self.n_open -= 1
        return sequence
