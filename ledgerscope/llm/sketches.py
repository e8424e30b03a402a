"""Document fingerprints: invertible Bloom lookup sketches of paragraphs, as column functions.

A sketch has three tables of cells. Every distinct paragraph digest is added to one cell of each:
the cell counts its digests and keeps the exclusive-or of the digests and of their check values.
Subtracting two versions' sketches leaves only the paragraphs in which they differ. Cells with one
digest left are peeled off, which frees others, until nothing is left and the difference is known.
Peeling fails if the versions differ too much for the size, and is then repeated with larger sketches.
Long documents are dealt into shards of about SHARD digests by some of the digests' bits, each with
sketches of its own. A shard that no size can peel is compared digest by digest.

A paragraph is a sentence or a line without sentence ends. One of more than PARAGRAPH characters is cut
after words whose hash says so, about every eighth, and if it has a word of that length, after characters
by a hash of the last four, about every 64th. All borders depend on the text around them only, so an
insertion changes no paragraph further on.

Defined cases: a null text counts as empty. Empty texts have no paragraphs, and two of them are
alike (1.0). A paragraph that repeats in a text counts once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscope.llm.columns import let

PARAGRAPH = 200
SENTENCE_END = r"\n|(?<=[.!?])[ \t]+|(?<=[。！？])"
TABLES = 3
#: Cells in each table of a sketch: of the fingerprint itself, then of each retry.
CELLS = (8, 16, 48)
ROUNDS = 12
SHARD = 10
CELL = "struct<n:int,digests:bigint,checks:bigint>"


def digests(text: Column) -> Column:
    sentences = F.filter(F.split(F.coalesce(text, F.lit("")), SENTENCE_END), lambda s: s != "")
    pieces = F.transform(sentences, lambda s: F.when(F.char_length(s) <= PARAGRAPH, F.array(s)).otherwise(cut(s)))
    return F.array_distinct(F.transform(F.flatten(pieces), lambda p: F.xxhash64(p)))


def cut(sentence: Column) -> Column:
    """The pieces of a long sentence between borders that its words or characters set."""
    return (F.when(sentence.rlike(rf"\S{{{PARAGRAPH},}}"), cut_after(F.split(sentence, ""), 4, 64))
            .otherwise(cut_after(F.split(sentence, r"(?<=\s)(?=\S)"), 1, 8)))


def cut_after(parts: Column, reach: int, every: int) -> Column:
    """The text of `parts`, cut after those where the last `reach` parts have one of `every` hashes."""
    def border(all_parts: Column, i: Column) -> Column:
        return F.xxhash64(*[F.get(all_parts, i - back) for back in range(reach)]).bitwiseAND(every - 1) == 0

    # Where parts repeat in a short cycle there may be no border, so such a piece is cut by length.
    return let(parts, lambda of: F.regexp_extract_all(F.array_join(F.transform(
        of, lambda c, i: F.when(border(of, i), F.concat(c, F.lit("\n"))).otherwise(c)), ""),
        F.lit(rf"[^\n]{{1,{PARAGRAPH}}}"), F.lit(0)))


def entry(digest: Column, check: Column, n: Column, cells: Column) -> Column:
    """What `n` copies of a digest add to a sketch, and the place of its cell in each table. Each table uses other bits of it."""
    at = [(F.pmod(F.shiftrightunsigned(digest, 18 * table), cells) + table * cells).cast("int") for table in range(TABLES)]
    return F.struct(F.array(*at).alias("at"), n.alias("n"), digest.alias("digests"), check.alias("checks"))


def add(cell: Column, found: Column) -> Column:
    """A cell with all entries of an array added."""
    return F.aggregate(found, cell, lambda c, x: F.struct((c["n"] + x["n"]).alias("n"), c["digests"].bitwiseXOR(x["digests"]).alias("digests"),
                                                          c["checks"].bitwiseXOR(x["checks"]).alias("checks")))


def sketch(found: Column, cells: Column) -> Column:
    """The cells of all tables in one array, for an array of digests."""
    none = F.lit(0).cast("long")
    empty = F.struct(F.lit(0).alias("n"), none.alias("digests"), none.alias("checks"))

    def table(entries: Column, t: int) -> Column:
        return F.transform(F.sequence(t * cells, (t + 1) * cells - 1), lambda place: add(empty, F.filter(entries, lambda x: x["at"][t] == place)))

    return let(F.transform(found, lambda d: entry(d, F.xxhash64(d), F.lit(1), cells)),
               lambda entries: F.concat(*[table(entries, t) for t in range(TABLES)]))


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct((x["n"] - y["n"]).alias("n"), x["digests"].bitwiseXOR(y["digests"]).alias("digests"),
                                                  x["checks"].bitwiseXOR(y["checks"]).alias("checks")))


def difference(a: Column, b: Column, cells: Column) -> Column:
    """How many digests two sketches differ in, or null if they can't be recovered."""
    kind = f"struct<left:array<struct<place:int,cell:{CELL}>>,found:int>"
    placed = lambda place, cell: F.struct(place.alias("place"), cell.alias("cell"))
    used = lambda x: (x["cell"]["n"] != 0) | (x["cell"]["digests"] != 0) | (x["cell"]["checks"] != 0)
    alone = lambda x: (F.abs(x["cell"]["n"]) == 1) & (F.xxhash64(x["cell"]["digests"]) == x["cell"]["checks"])

    def pure(left: Column) -> Column:
        """The digests that are alone in a cell, of either version, as entries that take them out."""
        return F.array_distinct(F.transform(F.filter(left, alone), lambda x: entry(
            x["cell"]["digests"], x["cell"]["checks"], -x["cell"]["n"], cells)))

    def without(left: Column, peeled: Column) -> Column:
        """The cells that still hold digests without the peeled ones. Those with one digest are empty then."""
        return F.filter(F.transform(F.filter(left, lambda x: ~alone(x)), lambda x: placed(
            x["place"], add(x["cell"], F.filter(peeled, lambda p: F.array_contains(p["at"], x["place"]))))), used)

    def peel(state: Column, _: Column) -> Column:
        """One round. Without cells left, or without one to peel, the rounds that follow have no work."""
        return F.when(state["found"].isNull() | (F.size(state["left"]) == 0), state).otherwise(
            let(pure(state["left"]), lambda p: F.when(F.size(p) == 0, F.struct(state["left"].alias("left"), F.lit(None).alias("found")).cast(kind))
                .otherwise(F.struct(without(state["left"], p).alias("left"), (state["found"] + F.size(p)).alias("found")).cast(kind))))

    start = F.struct(F.filter(F.transform(subtract(a, b), lambda c, i: placed(i, c)), used).alias("left"), F.lit(0).alias("found")).cast(kind)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel, lambda s: F.when(F.size(s["left"]) == 0, s["found"]))


def changed(a: Column, b: Column) -> Column:
    """How many digests two arrays differ in, by their sketches."""
    def retry(found: Column, cells: Column, x: Column) -> Column:
        return F.coalesce(found, difference(sketch(x["a"], cells), sketch(x["b"], cells), cells))

    def shard(i: Column, n: Column) -> Column:
        part = lambda x: F.filter(x, lambda d: F.pmod(F.shiftrightunsigned(d, 40), n) == i)
        return let(F.struct(part(a).alias("a"), part(b).alias("b")), lambda x: F.coalesce(
            F.aggregate(F.array(*map(F.lit, CELLS)), F.lit(None).cast("int"), lambda found, cells: retry(found, cells, x)),
            F.size(F.array_except(x["a"], x["b"])) + F.size(F.array_except(x["b"], x["a"]))))

    shards = F.floor((F.size(a) + F.size(b)) / SHARD).cast("int") + 1
    return let(shards, lambda n: F.aggregate(F.transform(F.sequence(F.lit(0), n - 1), lambda i: shard(i, n)), F.lit(0), lambda s, x: s + x))


def fingerprint(found: Column) -> Column:
    """The sketch of fixed size that stands for a document, for an array of digests."""
    return sketch(found, F.lit(CELLS[0]))


def as_text(cells: Column) -> Column:
    """A short name for a sketch; equal sketches have equal names."""
    return F.md5(F.to_json(cells).cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """The share of paragraphs that two versions have in common, for their arrays of digests."""
    both = F.size(a) + F.size(b)
    return let(changed(a, b), lambda n: F.when(both == 0, 1.0).otherwise((both - n) / (both + n)))
