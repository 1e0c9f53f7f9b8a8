"""Prepare a corpus for training: five stages from raw documents to packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before kept.  ``tables_dir`` holds the tables of labels and benchmark
items.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.llm.decontamination import drop_matches
from zonecast.llm.jobs import read, toxicity_chain, word_tokenizer
from zonecast.llm.packing import pack_documents
from zonecast.llm.personal_data import redact
from zonecast.llm.simhash import drop_near_copies
from zonecast.llm.toxicity import drop_flagged
from zonecast.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity chain flags."""
    return drop_flagged(docs, toxicity_chain(spark, tables_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-copy group."""
    return drop_near_copies(docs, shingle_words=3, max_bits=3)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    return drop_matches(docs, read(spark, tables_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents left into sequences of 4096 tokens."""
    return pack_documents(docs, word_tokenizer(), capacity=4096, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("benchmark", drop_benchmark),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the table of documents, each written to shared storage and read again."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
