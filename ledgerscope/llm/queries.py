"""One job per operator over a folder of tables: each reads whole tables and returns digests of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.alignment import aligned_documents
from ledgerscope.llm.conversations import render_conversations
from ledgerscope.llm.decontaminate import contamination
from ledgerscope.llm.encoding import default_vocabulary
from ledgerscope.llm.html import extract_pages
from ledgerscope.llm.lines import recurring_line_report
from ledgerscope.llm.packing import SEQUENCE_TOKENS, pack_documents
from ledgerscope.llm.quality import GOOD, held_out, quality_scores
from ledgerscope.llm.search import ranked_documents
from ledgerscope.llm.simhash import near_duplicates
from ledgerscope.llm.storage import new_path
from ledgerscope.llm.substrings import duplicate_spans
from ledgerscope.llm.tokencounts import token_counts
from ledgerscope.llm.tokenfiles import read_token_files, write_token_files


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def run_duplicate_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per document and how many of them stand in passages that occur elsewhere too."""
    spans = duplicate_spans(table(spark, data_dir, "documents"))
    return spans.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and return each document's place and checksum."""
    path = new_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, default_vocabulary())
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which training sequence each piece of each document goes to, and where in it."""
    return pack_documents(table(spark, data_dir, "documents"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, how many of their words, and of which items."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def run_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return recurring_line_report(table(spark, data_dir, "documents"))


def run_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversations that are no earlier snapshot of another one, as training text."""
    return render_conversations(table(spark, data_dir, "conversations"))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality, and whether it passes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_scores(docs, table(spark, data_dir, "labels")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a training sequence."""
    return token_counts(table(spark, data_dir, "documents")).withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def run_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers group in every document, and how common their links are."""
    return aligned_documents(table(spark, data_dir, "documents"))


def run_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
