"""Benchmark decontamination: find and remove test passages in training documents.

The benchmark's word windows go to every task as a hash table, in blocks of bounded size. The word
windows of all documents are looked up there by hash and the hits are verified word by word.

Words are runs of letters and digits, with A-Z in lower case and every non-ASCII character counted
as a letter. An item shorter than a window is one window of its own length.

Defined cases: a null or empty text has no words and no hits, and such an item contributes no
window. Rows that repeat are each reported. Of equal item_ids each counts once. Other columns of
`docs` are kept by `remove_contaminated` and not read otherwise.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.columns import let, row_columns, with_row

WINDOW = 10
#: Windows that are sent to all tasks at once, about 500 MB; a larger benchmark takes several passes.
BLOCK_WINDOWS = 2_000_000
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words_of(text: str) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, f"{SEPARATOR}+"), "")


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def windows(text: str, lengths: list[int]) -> Column:
    """Place and hash of every window of a text's words."""
    def of(hashes: Column, n: int) -> Column:
        found = F.transform(F.sequence(F.lit(1), F.size(hashes) - (n - 1)), lambda i: F.struct(
            i.alias("at"), F.lit(n).alias("n"), F.xxhash64(F.slice(hashes, i, n)).alias("gram")))
        return F.when(F.size(hashes) >= n, found).otherwise(F.array().cast("array<struct<at:int,n:int,gram:bigint>>"))
    return let(F.transform(words_of(text), lambda w: F.xxhash64(w)), lambda h: F.concat(*[of(h, n) for n in lengths]))


def with_windows(texts: DataFrame, keep: list[Column], lengths: list[int]) -> DataFrame:
    """One row `w` per window. `keep` is copied to each, so it should be small."""
    return texts.select(*keep, windows("text", lengths).alias("windows")).withColumn("w", F.explode("windows")).drop("windows")


def marked(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """`docs` with a column `_hits`: place, words and item of each benchmark window found, null if none is."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    length = F.least(F.size(words_of("text")), F.lit(window))
    lengths = sorted(r[0] for r in items.select(length.alias("n")).distinct().collect() if r[0]) or [window]
    grams = (with_windows(items, [F.col("item_id"), words_of("text").alias("words"), length.alias("own")], lengths)
             .where("w.n = own").select("item_id", "w.gram", F.slice("words", F.col("w.at"), F.col("w.n")).alias("words")))
    blocks = -(-grams.count() // BLOCK_WINDOWS) or 1
    scanned = with_windows(docs, [row_key().alias("_row_key")], lengths).select("_row_key", "w.at", "w.gram")
    found = None
    for block in range(blocks):
        hits = scanned.join(F.broadcast(grams.where(F.pmod(F.col("gram"), F.lit(blocks)) == block)), "gram")
        found = hits if found is None else found.union(hits)
    found = found.groupBy("_row_key").agg(F.collect_set(F.struct("at", "words", "item_id")).alias("_found"))
    joined = docs.withColumn("_key", row_key()).join(found, F.col("_key") == F.col("_row_key"), "left").drop("_key", "_row_key")
    # Equal hashes are hits only if the words are equal.
    real = let(words_of("text"), lambda words: F.array_sort(F.filter(
        "_found", lambda x: F.slice(words, x["at"], F.size(x["words"])) == x["words"])))
    hits = F.when(F.col("_found").isNotNull(), let(real, lambda x: F.when(F.size(x) > 0, x)))
    return joined.withColumn("_hits", hits).drop("_found")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every document: its words, the words inside benchmark passages, and whose passages they are."""
    # Hits are ordered by place. Those of several lengths can end inside an earlier one, which adds nothing.
    state = lambda n, end: F.struct(n.cast("int").alias("n"), end.cast("int").alias("end"))
    end = lambda x: x["at"] + F.size(x["words"])
    covered = F.aggregate("_hits", state(F.lit(0), F.lit(0)), lambda a, x: state(
        a["n"] + F.greatest(F.lit(0), end(x) - F.greatest(a["end"], x["at"])), F.greatest(a["end"], end(x))))["n"]
    return marked(docs.select("doc_id", "text"), benchmark, window).select(
        "doc_id", F.size(words_of("text")).cast("long").alias("n_words"), F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct("_hits.item_id")), F.array().cast("array<string>")).alias("item_ids"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, spans_only: bool = False) -> DataFrame:
    """`docs` without the documents that hold benchmark passages, or without just those passages."""
    found = marked(with_row(docs), benchmark, window)
    if not spans_only:
        return found.where("_hits is null").select("_row.*")
    # Each piece is one word with what follows it, up to the next word; what precedes the first is a piece too.
    pieces = F.split("text", rf"(?<={SEPARATOR})(?=[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])")
    lead = F.when(F.col("text").rlike(f"^{SEPARATOR}"), 0).otherwise(1)
    kept = F.filter(pieces, lambda _, i: ~F.exists("_hits", lambda x: (i + lead >= x["at"]) & (i + lead < x["at"] + F.size(x["words"]))))
    text = F.when(F.col("_hits").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return found.select(*row_columns(docs, text))
