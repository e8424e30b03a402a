"""From raw documents to packed training sequences, one stage after the other.

Each stage gets all documents that its predecessor kept. Its result is written and read again, so no
stage repeats earlier work and a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.decontaminate import remove_contaminated
from ledgerscope.llm.lines import without_recurring_lines
from ledgerscope.llm.packing import pack_documents
from ledgerscope.llm.quality import keep_good
from ledgerscope.llm.queries import table
from ledgerscope.llm.simhash import one_of_each
from ledgerscope.llm.storage import settled


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, table(spark, data_dir, "labels"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across documents."""
    return without_recurring_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
