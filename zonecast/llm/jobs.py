"""Text jobs over a folder of tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.decontamination import benchmark_matches
from zonecast.llm.licenses import license_notices
from zonecast.llm.neighbours import nearest
from zonecast.llm.packing import pack_documents
from zonecast.llm.personal_data import PATTERNS, personal_spans
from zonecast.llm.repeats import remove_repeats
from zonecast.llm.simhash import near_copy_groups
from zonecast.llm.suffix_model import score_documents
from zonecast.llm.token_files import read_token_files, write_token_files
from zonecast.llm.toxicity import Chain, fit_chain, flag_texts
from zonecast.session import fresh_folder


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file of the token jobs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files, read them back, and list each document's place and checksum."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read(spark, tables_dir, "documents"), path, word_tokenizer(), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and list each piece's place and checksum."""
    packed = pack_documents(read(spark, tables_dir, "documents"), word_tokenizer(), capacity=4096, end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents and name the near-copy group of each."""
    return near_copy_groups(read(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model learned from six sevenths of them, chosen by checksum of doc_id."""
    return score_documents(read(spark, tables_dir, "documents"), held_out=F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def toxicity_chain(spark: SparkSession, tables_dir: str) -> Chain:
    """The chain of all text jobs: junk first, then toxic texts, learned from the table of labels."""
    return fit_chain(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1})


def toxic_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give all documents their probabilities of being junk and toxic, and flag the toxic ones."""
    return flag_texts(read(spark, tables_dir, "documents"), toxicity_chain(spark, tables_dir))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List all documents that hold benchmark items."""
    return benchmark_matches(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and place the personal data in all documents."""
    found = personal_spans(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(line(F.col("exact")), 256).alias("base_sha256"), line(F.concat("exact", "added")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest of all vectors for every twentieth one."""
    return nearest(read(spark, tables_dir, "embeddings"), is_query=F.col("vec_id") % 20 == 0, k=20)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 400 bytes and more that repeat, and list what is left of each document by checksum."""
    cut = remove_repeats(read(spark, tables_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List where all documents name licences, and the licences whose notices they hold."""
    found = license_notices(read(spark, tables_dir, "documents"))
    text = lambda labels: F.array_join(labels, ",").alias
    return found.select(
        "doc_id", "n_words", F.col("places").alias("n_base"), "first_word", "last_word", text("name_labels")("base_labels"), text("labels")("labels"), "score"
    )
