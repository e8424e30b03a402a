"""Line dedup by log templates: boilerplate lines that recur across documents are dropped.

Lines descend a tree of fixed depth: first by their number of tokens, then by their leading tokens,
with tokens that hold digits taken as variable fields. Lines of a leaf that agree in at least `SIMILAR`
of their tokens can share a template, and the tokens in which they differ are variable too. Where one
token may differ, lines meet by a key that leaves it out, and nothing is compared. Longer lines are cut
into more blocks than may differ, so two such lines have equal blocks and meet there. Among the patterns
that share them the most frequent one leads. All that agree with it belong to its template, and the
others choose leaders again until every pattern has led or followed there.

A template is boilerplate if it stands in MIN_TEXTS different texts at least whose other lines mostly
occur nowhere else. Copied documents share most of their lines, so they don't count, and the copies
can be found as wholes.

Defined cases: a null text has no lines and stays null. Blank lines are never dropped. Repeated rows
count as one text, and all lose the same lines. `n_lines` counts blank lines, and an empty text is
one blank line. Other columns are kept by
`without_recurring_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.columns import let, row_columns, with_row
from ledgerscope.llm.storage import settled

LEADING_TOKENS = 3
#: The first leader of a block is alone; each further round has this many times as many.
MORE_LEADERS = 8
#: Up to this many differing tokens, lines meet by pairs of blocks.
PAIRED = 2
SIMILAR = 0.8
MIN_TEXTS = 5
VARIABLE = r"(?<!\S)[^\s\d]*+\d\S*"


def tokens(line: Column) -> Column:
    masked = F.when(F.regexp_like(line, F.lit(r"\d")), F.regexp_replace(line, VARIABLE, "<*>")).otherwise(line)
    return F.split(F.trim(masked), r"\s+")


def pattern(line: Column) -> Column:
    return F.xxhash64(tokens(line))


def text_lines(docs: DataFrame) -> DataFrame:
    """One row per line with its pattern and its leaf."""
    each = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), F.explode(F.split("text", "\n")).alias("line"))
    split = each.where(F.col("line").rlike(r"\S")).select("text_key", "line", tokens(F.col("line")).alias("tokens"))
    return split.select("text_key", "line", F.xxhash64("tokens").alias("pattern"),
                        F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING_TOKENS)).alias("leaf"))


def crowded_patterns(lines: DataFrame) -> DataFrame:
    """The patterns that share their leaf with others, with their number of lines and a hash of each token."""
    shared = lines.select("leaf", "pattern").distinct().groupBy("leaf").agg(F.count("*").alias("patterns")).where("patterns > 1")
    return (lines.join(shared, "leaf", "left_semi").groupBy("leaf", "pattern").agg(F.count("*").alias("n"), F.first("line").alias("line"))
            .select("leaf", "pattern", "n", F.transform(tokens(F.col("line")), lambda t: F.xxhash64(t)).alias("signs")))


def may_differ() -> Column:
    """In how many tokens two lines of this length can differ and still share a template."""
    return (F.size("signs") - F.ceil(SIMILAR * F.size("signs"))).cast("int")


def met(keys: DataFrame, key: str) -> DataFrame:
    """The rows of `keys` whose key another pattern has too."""
    return keys.join(keys.groupBy(key).agg(F.count("*").alias("patterns")).where("patterns > 1"), key, "left_semi")


def masked_once(crowded: DataFrame) -> DataFrame:
    """pattern, template for lines in which one token may differ.

    Each pattern is keyed by itself with one token left out, so equal keys are a match and nothing is
    compared. The most frequent pattern of a key leads it.
    """
    places = F.sequence(F.lit(LEADING_TOKENS + 1), F.size("signs"))
    keys = F.transform(places, lambda i: F.xxhash64("leaf", i, F.slice("signs", F.lit(1), i - 1), F.slice("signs", i + 1, F.size("signs"))))
    each = settled(crowded.where(may_differ() == 1).select(F.explode(keys).alias("key"), "pattern", "n"), "masked")
    leads = (each.groupBy("key").agg(F.count("*").alias("patterns"), F.max(F.struct("n", "pattern")).alias("lead"))
             .where("patterns > 1").select("key", F.col("lead.pattern").alias("template")))
    return each.join(leads, "key").select("pattern", "template").distinct()


def shared_blocks(crowded: DataFrame) -> DataFrame:
    """block, pattern, n: every longer pattern once for each key that others have too.

    With two blocks more than may differ, two blocks are equal in all lines of a template, and each pair of
    blocks is a key. The pairs grow with the square of the length, so beyond PAIRED differing tokens a single
    block is the key. It holds three tokens at least there.
    """
    size, differ = F.size("signs"), may_differ()
    n_blocks = differ + F.when(differ <= PAIRED, 2).otherwise(1)
    border = lambda i: (LEADING_TOKENS + F.floor(i * (size - LEADING_TOKENS) / F.col("n_blocks"))).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda i: F.xxhash64(
        "leaf", i, F.slice("signs", border(i) + 1, border(i + 1) - border(i))))
    pairs = F.flatten(F.transform("blocks", lambda x, i: F.transform(F.slice("blocks", i + 2, F.size("blocks")), lambda y: F.xxhash64(x, y))))
    keys = F.when(differ <= PAIRED, pairs).otherwise(F.col("blocks"))
    found = crowded.where(differ > 1).withColumn("n_blocks", n_blocks.cast("int")).withColumn("blocks", blocks)
    return met(settled(found.select(F.explode(keys).alias("block"), "pattern", "n"), "blocks"), "block")


def templates(lines: DataFrame) -> DataFrame:
    """pattern, template: every leader that a pattern agrees with. Patterns that meet no other have no row."""
    crowded = settled(crowded_patterns(lines), "crowded-patterns")
    blocks = settled(shared_blocks(crowded), "shared-blocks")
    signs, leading = crowded.select("pattern", "signs"), crowded.select(F.col("pattern").alias("template"), F.col("signs").alias("leading"))
    same = F.size(F.filter(F.zip_with("signs", "leading", lambda a, b: a == b), lambda x: x))
    rank = F.row_number().over(Window.partitionBy("block").orderBy(F.desc("n"), "pattern"))
    found, left, leaders = masked_once(crowded), blocks, 1
    while not left.isEmpty():
        leads = left.withColumn("rank", rank).where(F.col("rank") <= leaders).select("block", F.col("pattern").alias("template"))
        agreed = settled(blocks.join(leads, "block").join(signs, "pattern").join(leading, "template")
                         .where(same >= SIMILAR * F.size("signs")).select("block", "pattern", "template"), "agreed")
        found = found.union(agreed.select("pattern", "template"))
        left = settled(left.join(agreed, ["block", "pattern"], "left_anti"), "left-patterns")
        leaders *= MORE_LEADERS
    return found.distinct()


def recurring_patterns(lines: DataFrame) -> DataFrame:
    """The patterns of all templates that are boilerplate."""
    held = settled(lines.select("text_key", "pattern").distinct().join(templates(lines), "pattern", "left")
                   .select("text_key", "pattern", F.coalesce("template", "pattern").alias("template")), "held-templates")
    shared = held.groupBy("template").agg(F.count_distinct("text_key").alias("texts")).where("texts > 1")
    recurring = settled(held.join(shared, "template").select("text_key", "pattern", "template", "texts"), "recurring-templates")
    n_lines = held.groupBy("text_key").agg(F.count_distinct("pattern").alias("n"))
    n_recurring = recurring.groupBy("text_key").agg(F.count_distinct("pattern").alias("n_recurring"))
    # Besides the recurring line in question, a text has n - 1 others.
    own = n_lines.join(n_recurring, "text_key").where(2 * (F.col("n") - F.col("n_recurring")) > F.col("n") - 1).select("text_key")
    boilerplate = (recurring.where(F.col("texts") >= MIN_TEXTS).join(own, "text_key", "left_semi").groupBy("template")
                   .agg(F.count_distinct("text_key").alias("texts")).where(F.col("texts") >= MIN_TEXTS))
    return recurring.join(boilerplate, "template", "left_semi").select("pattern").distinct()


def marked(docs: DataFrame) -> DataFrame:
    """`docs` with the patterns to drop from each text, in a column of its own."""
    lines = settled(text_lines(docs), "lines")
    drops = (lines.join(recurring_patterns(lines), "pattern").groupBy("text_key")
             .agg(F.collect_set("pattern").alias("_dropped_patterns")))
    return docs.join(drops, F.xxhash64("text") == F.col("text_key"), "left").drop("text_key")


def kept_lines() -> Column:
    return F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_dropped_patterns", pattern(x)) | ~x.rlike(r"\S"))


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """`docs` with the same rows and columns, and texts without boilerplate lines."""
    text = F.when(F.col("_dropped_patterns").isNull(), F.col("text")).otherwise(F.array_join(kept_lines(), "\n"))
    return marked(with_row(docs)).select(*row_columns(docs, text))


def recurring_line_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many were dropped, and the text that is left."""
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    kept = F.when(F.col("_dropped_patterns").isNull(), F.split("text", "\n")).otherwise(kept_lines())
    return (marked(docs.select("doc_id", "text")).select("doc_id", "text", n_lines.alias("n_lines"), kept.alias("kept"))
            .select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines")).cast("long").alias("n_lines"),
                    F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
                    F.array_join("kept", "\n").alias("kept_text")))
