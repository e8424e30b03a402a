"""Repeated passages: relative Lempel-Ziv parsing of every document against the whole corpus.

The corpus is its own reference. It is cut into phrases at content-defined anchors, and all phrases
with the same anchor meet in one reference block, whose index holds the hash of every window of
`window` words. Each document is parsed greedily against the blocks: a factor starts at the first
window that the index knows from another place, and runs on for as long as the next window is known
too. Two factors may meet inside a repeated window, so the windows across phrase borders are in the
index as well. Every factor is at least one window long, and all its words are duplicate.

A repeated window has the same anchor in each of its places, so no repeat is missed. A very common
anchor would make one block large, so its windows are indexed one by one under their own hashes,
and repeats within a task are settled there, before anything is shuffled.

Defined cases: a null or empty text has no words and loses none. A row that is delivered twice
repeats itself, so both copies lose their windows. Input columns besides `doc_id` and `text` are
not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.textscan import Words, chunks, mix, window_hashes

WINDOW = 35
ANCHOR_WORDS = 6
#: A phrase has at most this many windows, so that its answer fits into one long.
PHRASE_WINDOWS = 60
#: Bytes kept of a window's hash; phrases only meet when the 64 bits of their anchors agree too.
HASH_BYTES = 6
#: Anchors of more phrases than this are indexed by window. Of these, only the most frequent are
#: sent to the tasks (8 MB at most); the others stay blocks, which changes no result.
BUSY_PHRASES = 5_000
BUSY_ANCHORS = 1_000_000

#: `mask` is 0 for a question, -1 for a window that is known to repeat, else a finished answer.
PHRASES = "route long, row_key long, first int, windows binary, mask long"
ANSWERS = "row_key long, first int, mask long"


def duplicate_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, the spans that occur elsewhere too, and the text without them."""
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    busy = busy_anchors(docs, window)
    answers = (keyed.select("row_key", "text").mapInArrow(phrase_sender(window, busy), PHRASES)
               .repartition("route").sortWithinPartitions("route")
               .mapInArrow(block_index, ANSWERS)
               .groupBy("row_key").agg(F.collect_set(F.struct("first", "mask")).alias("answers")))
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, "
              "spans array<struct<start:long,length:long>>, kept_text string")
    return (keyed.join(answers, "row_key", "left").select("doc_id", "text", "answers")
            .mapInArrow(span_remover(window), schema))


def busy_anchors(docs: DataFrame, window: int) -> np.ndarray:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                anchors, n = np.unique(Phrases(part.column("text"), window).anchors, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])

    found = (docs.select("text").mapInArrow(count, "anchor long, n long")
             .groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") > BUSY_PHRASES)
             .orderBy(F.desc("n"), "anchor").limit(BUSY_ANCHORS).toPandas())
    return np.sort(found["anchor"].to_numpy(np.int64).view(np.uint64))


def sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each `span` neighbours, in steps that double their reach."""
    reach = 1
    while reach * 2 <= span:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = span - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class Phrases:
    """The windows of a chunk of texts, cut where the anchor or the text changes."""

    def __init__(self, texts: pa.Array, window: int):
        words = Words(texts)
        hashes, row = words.hashes(), words.text_of()
        n = max(0, len(words) - window + 1)
        valid = np.flatnonzero(row[:n] == row[len(row) - n:])
        size = min(ANCHOR_WORDS, window)
        least = sliding_min(window_hashes(hashes, size), window - size + 1)[valid] if n else hashes[:0]
        self.windows, row = window_hashes(hashes, window)[valid], row[valid]
        change = np.ones(len(valid), bool)
        change[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
        begin = np.flatnonzero(change)
        step = np.arange(len(valid)) - np.repeat(begin, np.diff(np.append(begin, len(valid))))
        self.begin = np.flatnonzero(step % PHRASE_WINDOWS == 0)
        self.sizes = np.diff(np.append(self.begin, len(valid)))
        self.anchors, self.rows = least[self.begin], row[self.begin]
        self.first = valid[self.begin] - words.word_at[self.rows]


def phrase_sender(window: int, busy: np.ndarray):
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                p = Phrases(part.column("text"), window)
                keys = part.column("row_key").to_numpy(zero_copy_only=False)
                common = np.isin(p.anchors, busy)
                of_window = np.repeat(common, p.sizes)
                yield rows(p.anchors[~common], keys[p.rows[~common]], p.first[~common],
                           p.windows[~of_window], p.sizes[~common], 0)
                if common.any():
                    yield from single_windows(p, keys, common, of_window)
    return send


def single_windows(p: Phrases, keys: np.ndarray, common: np.ndarray, of_window: np.ndarray):
    """Common phrases by window: repeats within the chunk are answered at once and sent only once."""
    hashes, phrase = p.windows[of_window], np.repeat(np.flatnonzero(common), p.sizes[common])
    step = np.flatnonzero(of_window) - p.begin[phrase]
    distinct, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
    alone = n[at] == 1
    yield rows(hashes[alone], keys[p.rows[phrase[alone]]], (p.first[phrase] + step)[alone], hashes[alone], 1, 0)
    yield rows(distinct[n > 1], 0, 0, distinct[n > 1], 1, -1)
    masks = np.zeros(len(p.begin), np.int64)
    np.bitwise_or.at(masks, phrase[~alone], np.int64(1) << step[~alone])
    done = np.flatnonzero(masks)
    yield rows(keys[p.rows[done]].view(np.uint64), keys[p.rows[done]], p.first[done], hashes[:0], 0, masks[done])


def rows(route, row_key, first, windows, sizes, mask) -> pa.RecordBatch:
    n = len(route)
    data = np.ascontiguousarray(windows.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
    offsets = np.zeros(n + 1, np.int32)
    np.cumsum(np.broadcast_to(sizes, n) * HASH_BYTES, out=offsets[1:])
    whole = lambda x, kind: pa.array(np.ascontiguousarray(np.broadcast_to(x, n)).astype(kind))
    return pa.RecordBatch.from_arrays(
        [pa.array(route.view(np.int64)), whole(row_key, np.int64), whole(first, np.int32),
         pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
         whole(mask, np.int64)], ["route", "row_key", "first", "windows", "mask"])


def block_index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index each reference block and look its own phrases up in it. Rows come sorted by block."""
    open_block: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        route = batch.column("route").to_numpy()
        if open_block and open_block[0].column("route")[-1].as_py() == route[-1]:
            open_block.append(batch)
            continue
        last = int(np.searchsorted(route, route[-1]))
        yield look_up([*open_block, batch.slice(0, last)])
        open_block = [batch.slice(last)]
    if open_block:
        yield look_up(open_block)


def look_up(blocks: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(blocks).combine_chunks()
    route, mask, row_key, first = (table.column(x).to_numpy() for x in ("route", "mask", "row_key", "first"))
    packed = table.column("windows").combine_chunks()
    packed = packed.chunk(0) if isinstance(packed, pa.ChunkedArray) else packed
    offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + len(packed) + 1]
    data = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].reshape(-1, HASH_BYTES)
    hashes = np.zeros((len(data), 8), np.uint8)
    hashes[:, :HASH_BYTES] = data
    sizes = np.diff(offsets) // HASH_BYTES
    row = np.repeat(np.arange(len(route)), sizes)
    _, at, n = np.unique(mix(route.view(np.uint64))[row] + mix(hashes.view(np.uint64).ravel()),
                         return_inverse=True, return_counts=True)
    n = n + np.bincount(at, mask[row] == -1, len(n))
    step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = np.maximum(mask, 0)
    hit = (n[at] > 1) & (mask[row] == 0)
    np.bitwise_or.at(found, row[hit], np.int64(1) << step[hit])
    keep = found != 0
    return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (row_key, first, found)], ["row_key", "first", "mask"])


def span_remover(window: int):
    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = Words(part.column("text"))
                known = known_windows(part.column("answers"), words)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, known, 1)
                np.subtract.at(change, known + window, 1)
                inside = np.cumsum(change)[:-1] > 0
                n_removed = np.bincount(words.text_of(), inside, len(part)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts), pa.array(n_removed), factors(words, inside),
                     words.joined(~inside)], ["doc_id", "n_words", "n_removed", "spans", "kept_text"])
    return remove


def known_windows(answers: pa.Array, words: Words) -> np.ndarray:
    """The first words of all windows that the index knows, as positions in the chunk."""
    row = np.repeat(np.arange(len(answers)), np.asarray(answers.value_lengths().fill_null(0)))
    flat = answers.flatten()
    first, mask = (flat.field(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (0, 1))
    phrase, step = np.nonzero((mask[:, None] >> np.arange(PHRASE_WINDOWS)) & 1)
    return words.word_at[row[phrase]] + first[phrase] + step


def factors(words: Words, inside: np.ndarray) -> pa.Array:
    """Runs of duplicate words in each text."""
    row = words.text_of()
    border = np.ones(len(row) + 1, bool)
    border[1:-1] = (inside[1:] != inside[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(border)
    start, length = at[:-1], np.diff(at)
    start, length = start[(hit := inside[start] if len(row) else np.zeros(0, bool))], length[hit]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row[start], minlength=len(words.counts)))])
    spans = pa.StructArray.from_arrays([pa.array(start - words.word_at[row[start]]), pa.array(length)], ["start", "length"])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans)
