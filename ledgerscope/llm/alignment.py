"""Alignment of two tokenizers over the same text: a byte-level vocabulary (A) and a sentencepiece model (B).

Byte offsets where tokens of both end cut the tokens into groups. Any byte range of a text yields a
fragment: the tokens up to the first common end, the closed groups, and the tokens after the last common
end. Fragments of neighbouring ranges compose, in any order of pairing. Very long documents are therefore
cut into pieces that separate tasks align, and a tree of Spark groupings composes their fragments.

Shorter documents are runs of units, cut before a space where neither tokenizer can join characters. A
worker aligns each distinct unit once.

The last A and B token of each group form a link. How often each pair of ids is linked in the whole corpus
is counted from the distinct pairs of blocks of documents, and each block gets the counts of its own pairs
back, so no task and no message holds the pairs of the whole corpus.

Defined cases: null and empty texts, and texts whose tokens do not spell out a space and the text (the
sentencepiece model writes a space as U+2581, so texts that hold that character), have no tokens: all
numbers are 0 and the digest is empty. Repeated rows count each. Input columns besides `doc_id` and `text`
are not read. Strings that look like special tokens are plain text.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerscope.llm.storage import settled
from ledgerscope.llm.textscan import Words, chunks, text_buffer
from ledgerscope.llm.tokencounts import default_pieces

#: A longer text is cut into pieces of about this many bytes.
PIECE_BYTES = 1 << 16
#: Text in a block of documents.
BLOCK_BYTES = 1 << 20
#: Fragments that one grouping composes.
FAN_IN = 8
#: Distinct units that a worker remembers, about 30 MB; beyond it, it starts anew.
REMEMBERED = 100_000
#: Units that the tokenizers get at once; their answers take far more memory than the ids.
BATCH = 5_000
FRAGMENT = "whole boolean, n_a long, n_b long, head string, groups string, tail string"

_aligners: dict[tuple[str, str], Aligner] = {}


def default_bytes() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Fragment(NamedTuple):
    """The tokens that end in one byte range. A group is written as `a1,a2|b1`.

    Without a common end all tokens are in `head` and `groups` is None. `groups` holds the closed groups
    after the first one, whose beginning may lie before the range and which is in `head`.
    """

    whole: bool  # the tokens spell out the text
    n_a: int
    n_b: int
    head: str
    groups: str | None
    tail: str


class Groups:
    """The closed groups of two token streams: ids and ends (byte offsets) of each."""

    def __init__(self, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray):
        end_of = np.zeros((2, 1 + max(a_ends.max(initial=0), b_ends.max(initial=0))), bool)
        end_of[0, a_ends] = end_of[1, b_ends] = True
        self.a_last, self.b_last = np.flatnonzero(end_of[1, a_ends]), np.flatnonzero(end_of[0, b_ends])
        self.a, self.b, self.ends = a, b, a_ends[self.a_last]

    def links(self) -> np.ndarray:
        """The last A and B ids of each group, as one number each."""
        return self.a[self.a_last].astype(np.int64) << 32 | self.b[self.b_last]

    def written(self) -> tuple[np.ndarray, np.ndarray]:
        """All groups as text, each with a semicolon after it, and where each group ends there."""
        if not len(self.ends):
            return np.zeros(0, np.uint8), np.zeros(0, np.int64)
        n_a, n_b = np.diff(self.a_last, prepend=-1), np.diff(self.b_last, prepend=-1)
        a, b = self.a[:self.a_last[-1] + 1], self.b[:self.b_last[-1] + 1]
        place_b = np.arange(len(b)) + np.repeat(self.a_last + 1, n_b)
        ids = np.empty(len(a) + len(b), np.int64)
        ids[np.arange(len(a)) + np.repeat(self.b_last + 1 - n_b, n_a)], ids[place_b] = a, b
        after = np.full(len(ids), ord(","), np.uint8)
        last = place_b[self.b_last]
        after[last], after[last - n_b] = ord(";"), ord("|")
        sizes = np.searchsorted(TENS, ids, "right") + 1
        text = np.empty((len(ids), len(TENS) + 2), np.uint8)
        text[:, :-1] = DIGITS[ids]
        text[np.arange(len(ids)), sizes] = after
        return text[np.arange(text.shape[1]) <= sizes[:, None]], np.cumsum(sizes + 1)[last]


#: Numbers below 100,000 in decimal, from the left.
TENS = 10 ** np.arange(1, 5)
DIGITS = np.array([f"{i:<5}".encode() for i in range(100_000)]).view(np.uint8).reshape(-1, 5)


def fragment(a: list[int], a_ends: list[int], b: list[int], b_ends: list[int], whole: bool = True) -> Fragment:
    """The fragment of tokens by their ids and ends."""
    found = Groups(*(np.array(x, np.int64) for x in (a, a_ends, b, b_ends)))
    if not len(found.ends):
        return Fragment(whole, len(a), len(b), group(a, b), None, "|")
    text, ends = found.written()
    text = text.tobytes().decode()
    return Fragment(whole, len(a), len(b), text[:ends[0] - 1], text[ends[0]:-1],
                    group(a[found.a_last[-1] + 1:], b[found.b_last[-1] + 1:]))


def group(a: Iterable[int], b: Iterable[int]) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}"


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    count = (left.whole and right.whole, left.n_a + right.n_a, left.n_b + right.n_b)
    if left.groups is None:
        return Fragment(*count, beside(left.head, right.head), right.groups, right.tail)
    if right.groups is None:
        return Fragment(*count, left.head, left.groups, beside(left.tail, right.head))
    closed = beside(left.tail, right.head)
    return Fragment(*count, left.head, ";".join(filter(None, [left.groups, closed, right.groups])), right.tail)


def beside(left: str, right: str) -> str:
    """Two parts of one group as one."""
    return "|".join(",".join(filter(None, side)) for side in zip(left.split("|"), right.split("|")))


def groups_of(whole: Fragment) -> str:
    """All groups of a fragment that covers its text from start to end."""
    return ";".join(filter(None, [whole.head, whole.groups]))


class Units(Words):
    """Runs of bytes that start with a space after a character that is none, or at the start of a text."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_at = text_buffer(texts)
        start = np.zeros(len(self.data), bool)
        start[1:] = safe_cuts(self.data)
        start[self.text_at[:-1][np.diff(self.text_at) > 0]] = True
        self.starts = np.flatnonzero(start)
        self.ends = np.append(self.starts[1:], len(self.data))[:len(self.starts)]
        self.word_at = np.searchsorted(self.starts, self.text_at)


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """For each byte after the first: whether both tokenizers always start a token there.

    That is a space after anything but white space. Beyond ASCII, white space is told by the last but one
    byte alone, which also rules out some places that would do.
    """
    before = data[:-1] > 0x20
    second = np.concatenate([np.zeros(1, np.uint8), data[:-2]])[:len(before)]
    wide = (data[:-1] >= 0x80) & np.isin(second, [0xC2, 0x80, 0x81, 0x9A])
    return (data[1:] == 0x20) & before & ~wide


class Aligner:
    def __init__(self, bytes_file: str, pieces_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(bytes_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces_file)
        # Byte-level vocabularies write each byte as a character: printable Latin-1 as itself, the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
        self.a_bytes = {i: bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode()
                        for t, i in self.a.get_vocab().items()}
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.space = self.b.piece_to_id("▁")
        sizes = [self.a_bytes[i] for i in range(len(self.a_bytes))], self.b_bytes
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in of], np.int64) for of in sizes)
        self.known: dict[int, tuple[bytes, bytes]] = {}

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of both tokenizers for texts that start with a space."""
        for a, b in zip(self.a.encode_batch_fast(texts, add_special_tokens=False),
                        self.b.encode([t[1:] for t in texts], num_threads=1)):
            yield a.ids, b or [self.space]  # the model adds the space to any text but an empty one

    def spell_out(self, text: str, a: list[int], b: list[int]) -> bool:
        """Whether the tokens of both are the bytes of the text."""
        return b"".join([self.a_bytes[i] for i in a]) == text.encode() == b"".join([self.b_bytes[i] for i in b])

    def units(self, units: Units, hashes: np.ndarray, first: np.ndarray) -> list[tuple[bytes, bytes]]:
        """The ids of both tokenizers for each distinct unit, four bytes each; none if they do not spell it out."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        names = hashes.tolist()
        new = [i for i, h in enumerate(names) if h not in self.known]
        data = units.data.tobytes()
        for i in range(0, len(new), BATCH):
            some = first[new[i:i + BATCH]]
            texts = [data[a:b].decode() for a, b in zip(units.starts[some].tolist(), units.ends[some].tolist())]
            for k, text, (a, b) in zip(new[i:i + BATCH], texts, self.encode(texts)):
                whole = self.spell_out(text, a, b)
                self.known[names[k]] = tuple(np.array(x, "<u4").tobytes() if whole else b"" for x in (a, b))
        return [self.known[h] for h in names]


def links_of(groups: str) -> np.ndarray:
    """The links of groups that are written as text."""
    return np.array([int(a) << 32 | int(b) for a, b in re.findall(r"(\d+)\|(?:\d+,)*(\d+)(?:;|$)", groups)], np.int64)


def aligner(bytes_file: str, pieces_file: str) -> Aligner:
    """This worker's aligner for two vocabulary files."""
    files = bytes_file, pieces_file
    if files not in _aligners:
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def aligned_documents(docs: DataFrame, bytes_file: str | None = None, pieces_file: str | None = None) -> DataFrame:
    """Per document: its tokens, groups and links, and how common its links are in the whole corpus."""
    files = bytes_file or default_bytes(), pieces_file or default_pieces()
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string"
    schema = f"{columns}, block long, links binary, pairs array<struct<pair:long,n:long>>"
    rows = docs.select("doc_id", "text")
    is_long = F.coalesce(F.octet_length("text") > 2 * PIECE_BYTES, F.lit(False))
    short = rows.where(~is_long).mapInArrow(align_texts(files), schema)
    long = compose_pieces(rows.where(is_long), files, kind).mapInArrow(finish_fragments, schema)
    return with_link_counts(settled(short.union(long), "alignment"), columns)


def align_texts(files: tuple[str, str]):
    """Align whole documents, unit by unit. Each chunk of documents is one block."""
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned, n = aligner(*files), 0
        for batch in batches:
            for part in chunks(batch, "text", BLOCK_BYTES):
                units = Units(pa.array([" " + t if t else "" for t in part.column("text").to_pylist()], pa.string()))
                hashes, first, which = np.unique(units.hashes(), return_index=True, return_inverse=True)
                known = aligned.units(units, hashes, first)
                a, n_a = stream([x for x, _ in known], which)
                b, n_b = stream([x for _, x in known], which)
                groups = Groups(a, ends_of(aligned.a_sizes[a], n_a, units.starts), b, ends_of(aligned.b_sizes[b], n_b, units.starts))
                text, ends = groups.written()
                # An end at a text's border belongs to the text before it.
                at = np.searchsorted(groups.ends, units.text_at, "right")
                places = np.append(0, ends)[at].tolist()
                whole = np.diff(np.append(0, np.cumsum(n_a == 0))[units.word_at]) == 0
                counts = (np.diff(np.append(0, np.cumsum(x))[units.word_at]) for x in (n_a, n_b))
                yield from block(part.column("doc_id"), whole, *counts, [text[i:max(i, j - 1)] for i, j in zip(places, places[1:])],
                                 groups.links(), np.diff(at), TaskContext.get().partitionId() << 32 | n)
                n += 1
    return align


def stream(known: list[bytes], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all units in turn, and how many each has."""
    flat = np.frombuffer(b"".join(known), "<u4").astype(np.int64)
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
    n = sizes[which]
    return flat[np.arange(n.sum()) + np.repeat((np.cumsum(sizes) - sizes)[which] - (np.cumsum(n) - n), n)], n


def ends_of(sizes: np.ndarray, n: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Byte offsets where tokens end, with `n` tokens in each unit."""
    ends = np.cumsum(sizes)
    before = np.append(0, ends)[np.cumsum(n) - n]
    return ends + np.repeat(starts - before, n)


def block(ids: pa.Array, whole: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, groups: list, links: np.ndarray,
          n_links: np.ndarray, number: int) -> Iterator[pa.RecordBatch]:
    """One row per document, with its links as places in the block's list of pairs, and a row with that list."""
    pairs, place, n = np.unique(links[np.repeat(whole, n_links)], return_inverse=True, return_counts=True)
    n_links = np.where(whole, n_links, 0)
    ends = np.cumsum(n_links)
    data = place.astype("<u4").tobytes()
    yield pa.RecordBatch.from_arrays(
        [ids, pa.array(np.where(whole, n_a, 0)), pa.array(np.where(whole, n_b, 0)), pa.array(n_links),
         pa.array([hashlib.sha256(g).hexdigest() if k else "" for g, k in zip(groups, n_links)], pa.string()),
         pa.array(np.full(len(ids), number)), pa.array([data[4 * (b - k):4 * b] for k, b in zip(n_links.tolist(), ends.tolist())], pa.binary()),
         pa.nulls(len(ids), PAIRS)], NAMES)
    listed = pa.StructArray.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(1, ids.type), *[pa.nulls(1, pa.int64())] * 3, pa.nulls(1, pa.string()), pa.array([number]),
         pa.nulls(1, pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), listed)], NAMES)


PAIRS = pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int64())]))
NAMES = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "block", "links", "pairs"]


def compose_pieces(docs: DataFrame, files: tuple[str, str], kind: str) -> DataFrame:
    """The fragment of each very long document, from the fragments of its pieces."""
    keyed = f"key long, doc_id {kind}, part long"
    pieces = settled(docs.withColumn("key", F.monotonically_increasing_id())
                     .mapInArrow(cut_pieces, f"{keyed}, text string, low long, high long"), "text-pieces")
    last = pieces.agg(F.max("part")).first()[0] or 0
    found = pieces.repartition("key", "part").mapInArrow(align_pieces(files), f"{keyed}, {FRAGMENT}")
    while last:
        last //= FAN_IN
        found = (found.groupBy("key", F.floor(F.col("part") / FAN_IN).alias("above"))
                 .applyInPandas(compose_neighbours, f"{keyed}, {FRAGMENT}"))
    return found


def cut_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into byte ranges, each with the text from the safe cut before it to the safe cut after it.

    A border is left out where the next safe cuts are too far apart, so that no stretch of text without one is
    handed to many pieces.
    """
    for batch in batches:
        for row in batch.to_pylist():
            data = (" " + row["text"]).encode()
            cuts = np.concatenate([[0], np.flatnonzero(safe_cuts(np.frombuffer(data, np.uint8))) + 1, [len(data)]])
            border = np.arange(PIECE_BYTES, len(data), PIECE_BYTES)
            after = np.searchsorted(cuts, border)
            border = border[cuts[after] - cuts[after - 1] <= PIECE_BYTES]
            low, high = np.append(0, border), np.append(border, len(data))
            begin, end = cuts[np.searchsorted(cuts, low, "right") - 1], cuts[np.searchsorted(cuts, high)]
            for part, (a, b, x, y) in enumerate(zip(*(v.tolist() for v in (begin, end, low, high)))):
                yield pa.RecordBatch.from_pylist([{"key": row["key"], "doc_id": row["doc_id"], "part": part, "text": data[a:b].decode(),
                                                   "low": x - a, "high": y - a}], pa.schema([
                    batch.schema.field("key"), batch.schema.field("doc_id"), ("part", pa.int64()), ("text", pa.string()),
                    ("low", pa.int64()), ("high", pa.int64())]))


def align_pieces(files: tuple[str, str]):
    """The fragment of each piece: the tokens that end in its byte range."""
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = aligner(*files)
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                a, b = next(aligned.encode([row["text"]]))
                a_ends, b_ends = np.cumsum(aligned.a_sizes[a]).tolist(), np.cumsum(aligned.b_sizes[b]).tolist()
                found.append(fragment(*ending_within(a, a_ends, row), *ending_within(b, b_ends, row),
                                      aligned.spell_out(row["text"], a, b)))
            parts = [pa.array(v, k) for v, k in zip(zip(*found), FRAGMENT_KINDS)] if found else [pa.array([], k) for k in FRAGMENT_KINDS]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *parts], [*batch.schema.names[:3], *Fragment._fields])
    return align


FRAGMENT_KINDS = [pa.bool_(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]


def ending_within(ids: list[int], ends: list[int], piece: dict) -> tuple[list[int], list[int]]:
    first, last = (bisect_right(ends, piece[x]) for x in ("low", "high"))
    return ids[first:last], ends[first:last]


def compose_neighbours(parts: pd.DataFrame) -> pd.DataFrame:
    """Compose the fragments of neighbouring ranges of one document."""
    parts = parts.sort_values("part")
    rows = (Fragment(*row) for row in parts[list(Fragment._fields)].astype(object).itertuples(index=False))
    whole = reduce(compose, rows)
    above = parts[["key", "doc_id", "part"]].head(1).reset_index(drop=True)
    above["part"] //= FAN_IN
    return above.join(pd.DataFrame([whole]))


def finish_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Composed documents as rows like those of shorter ones; each is a block."""
    n = 0
    for batch in batches:
        for i, row in enumerate(batch.to_pylist()):
            groups = groups_of(Fragment(*(row[x] for x in Fragment._fields)))
            found = links_of(groups)
            numbers = (np.array([row[x]]) for x in ("whole", "n_a", "n_b"))
            yield from block(batch.column("doc_id").slice(i, 1), *numbers, [groups.encode()], found, np.array([len(found)]),
                             -1 - (TaskContext.get().partitionId() << 32 | n))
            n += 1


def with_link_counts(rows: DataFrame, columns: str) -> DataFrame:
    """Give each block the corpus-wide counts of its pairs, and add them up per document."""
    pairs = (rows.where("pairs IS NOT NULL").select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "of"))
             .select("of_block", "place", "of.pair", "of.n"))
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    counts = counts.join(best, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = pairs.join(counts, "pair").select("of_block", "place", "count", "best")

    def add_up(documents: pa.Table, answers: pa.Table) -> pa.Table:
        place = answers.column("place").to_numpy()
        values = np.zeros((len(place), 2), np.int64)
        values[place, 0], values[place, 1] = answers.column("best").to_numpy(), answers.column("count").to_numpy()
        links = np.frombuffer(b"".join(documents.column("links").to_pylist()), "<u4")
        total = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(values[links], 0)])
        ends = np.concatenate([[0], np.cumsum(documents.column("n_groups").to_numpy())])
        n_best, count_sum = np.diff(total[ends], axis=0).T
        kept = documents.select([c.split()[0] for c in columns.split(", ")])
        return (kept.append_column("n_links", documents.column("n_groups"))
                .append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum)))

    return (rows.where("links IS NOT NULL").groupBy("block").cogroup(answers.groupBy("of_block"))
            .applyInArrow(add_up, f"{columns}, n_links long, n_best long, count_sum long"))
