"""Near-duplicate documents by SimHash: exact search within a Hamming radius, in tiles.

A fingerprint has the majority bit of its document's shingle hashes at each place. Two fingerprints
within the radius agree in at least `GROUPS - radius` of GROUPS groups of bits, so each fingerprint
is dealt once for every such choice, and only rows with the same bits there are compared. Within
such a class a tile of fingerprints is compared with all those not yet reached, by exclusive-or and
bit counts, and those whose number of set bits differs beyond the radius are skipped. A tile's
finds form the next tile, which gives one link per member instead of all pairs.

Equal fingerprints are merged first, so thousands of copies cost as much as one document.

Defined cases: a null text or one without words has fingerprint zero and links like any other.
Repeated rows stay, each with its component. Input columns besides `doc_id` and `text` are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.columns import with_row
from ledgerscope.llm.components import connected_components
from ledgerscope.llm.storage import settled
from ledgerscope.llm.textscan import Words, chunks

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
GROUPS = 5
TILE = 1024
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint and component_id, the least doc_id that links lead to."""
    found = settled(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    least = distinct.join(roots(distinct, radius), "fingerprint")
    firsts = least.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (found.join(least.join(firsts, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def roots(distinct: DataFrame, radius: int) -> DataFrame:
    """fingerprint, root: the least fingerprint that links lead to, for distinct fingerprints."""
    components = connected_components(near_links(distinct.select("fingerprint"), radius))
    return (distinct.join(components, distinct.fingerprint == components.node, "left")
            .select("fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` with only the first document of each group of near duplicates, by doc_id and then by text."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = settled(fingerprints(keyed, SHINGLE_WORDS), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    distinct = found.groupBy("fingerprint").agg(F.min(place).alias("place"))
    first = (distinct.join(roots(distinct, RADIUS), "fingerprint").groupBy("root").agg(F.min("place").alias("place"))
             .select(F.col("place.doc_id").alias("_first_id"), F.col("place.text_key").alias("_first_key")))
    rows = with_row(docs).withColumn("_text_key", F.xxhash64("text"))
    return (rows.join(first, F.expr("doc_id <=> _first_id AND _text_key = _first_key"), "left_semi")
            .dropDuplicates(["doc_id", "_text_key"]).select("_row.*"))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The columns of `docs` with the fingerprint in place of the text."""
    kept = [c for c in docs.columns if c != "text"]

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(simhash(part.column("text"), shingle_words))],
                                                 [*kept, "fingerprint"])

    kinds = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.mapInArrow(sign, f"{kinds}fingerprint long")


def simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """One signed 64-bit fingerprint per text."""
    spaced = Words(texts)
    words = Words(spaced.joined(np.ones(len(spaced), bool)))  # one space between words
    data = LOWER[words.data].tobytes()
    n = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row = np.repeat(np.arange(len(n)), n)
    at = np.cumsum(n) - n
    first = words.word_at[row] + np.arange(len(row)) - at[row]
    last = np.minimum(first + shingle_words, words.word_at[row + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist())),
                         np.uint64, len(row))
    out = np.zeros(len(n), np.int64)
    if len(row):
        full = np.flatnonzero(n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, at[full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > n[full, None], axis=1, bitorder="little").view(np.int64).ravel()
    return out


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links between distinct fingerprints that connect all within the radius of each other."""
    edges = np.linspace(0, 64, max(GROUPS, radius + 1) + 1).astype(int)
    groups = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    choices = [signed(sum(chosen)) for chosen in combinations(groups, len(groups) - radius)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(choices)])
    return (distinct.select("fingerprint", F.explode(keys).alias("bits")).repartition("bits")
            .sortWithinPartitions("bits").mapInArrow(linker(radius), "a long, b long"))


def linker(radius: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by their shared bits; a class may span batches."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            bits, values = (batch.column(x).to_numpy() for x in ("bits", "fingerprint"))
            if held and held[0][0][-1] == bits[-1]:
                held.append((bits, values))
                continue
            last = int(np.searchsorted(bits, bits[-1]))
            yield class_links([*held, (bits[:last], values[:last])], radius)
            held = [(bits[last:], values[last:])]
        if held:
            yield class_links(held, radius)
    return link


def class_links(parts: list[tuple[np.ndarray, np.ndarray]], radius: int) -> pa.RecordBatch:
    bits, values = (np.concatenate(x) for x in zip(*parts))
    begin = np.flatnonzero(np.append(True, bits[1:] != bits[:-1])[:len(bits)])
    sizes = np.diff(np.append(begin, len(bits)))
    pairs = begin[sizes == 2]
    pairs = pairs[np.bitwise_count((values[pairs] ^ values[pairs + 1]).view(np.uint64)) <= radius]
    links = [(values[pairs], values[pairs + 1])]
    for at, n in zip(begin[sizes > 2], sizes[sizes > 2]):
        links += tile_links(values[at:at + n].view(np.uint64), radius)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*links)], ["a", "b"])


def tile_links(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One link from the first fingerprint of each component to each other one."""
    ones = np.bitwise_count(values)
    order = np.argsort(ones, kind="stable")
    rest, rest_ones = values[order], ones[order].astype(np.int64)
    while len(rest):
        root, reached = rest[0], [rest[:1]]
        rest, rest_ones = rest[1:], rest_ones[1:]
        members = []
        while reached and len(rest):
            tile = reached.pop()
            if len(tile) > TILE:
                reached.append(tile[TILE:])
                tile = tile[:TILE]
            own = np.bitwise_count(tile)
            low, high = np.searchsorted(rest_ones, [int(own.min()) - radius, int(own.max()) + radius + 1])
            near = np.zeros(len(rest), bool)
            for at in range(low, high, TILE):
                other = rest[at:min(at + TILE, high)]
                near[at:at + len(other)] = (np.bitwise_count(tile[:, None] ^ other) <= radius).any(0)
            if near.any():
                reached.append(rest[near])
                members.append(rest[near])
                rest, rest_ones = rest[~near], rest_ones[~near]
        for found in members:
            yield np.full(len(found), root).view(np.int64), found.view(np.int64)
