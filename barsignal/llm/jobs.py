"""Corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.llm import (
    decontamination, packing, personal_data, secrets, sharding, simhash, spot_signatures, token_counts,
    toxicity, url_filter, warc,
)
from barsignal.llm.rows import table
from barsignal.session import new_work_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, tokens and rows."""
    found = sharding.shard(table(spark, tables_dir, "documents"), new_work_dir(spark, "shards"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "tokens")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), new_work_dir(spark, "simhash"))
    return found.withColumn("fingerprint", simhash.hex_digits("fingerprint"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    return packing.packed_documents(
        table(spark, tables_dir, "documents"), tokenizer_file(packing.TOKENIZER_FILE),
        new_work_dir(spark, "packing")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from two thirds of the labelled ones."""
    labels = table(spark, tables_dir, "labels").filter(~toxicity.held_out())
    found = toxicity.score(table(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", toxicity.held_out().alias("held_out"), "score",
                        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that repeats or paraphrases a benchmark item, with that item."""
    return decontamination.find(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"),
                                new_work_dir(spark, "leaks"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain spans, and all spans."""
    found = personal_data.find(table(spark, tables_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    counts = [F.size(F.filter("plain", personal_data.of_kind(kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.withColumn("plain", plain).select(
        "doc_id", *counts, F.sha2(personal_data.listed(F.col("plain")), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back by their index."""
    return warc.round_trip(table(spark, tables_dir, "pages"), new_work_dir(spark, "warc")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def word_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of greedy word pieces of every document."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"), tokenizer_file(packing.TOKENIZER_FILE))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge(table(spark, tables_dir, "pages"))


def spot_signature_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and how it stands up to an edit."""
    return spot_signatures.edit_resistance(table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those in a known form, and all spans."""
    found = secrets.find(table(spark, tables_dir, "documents")).select("doc_id", "spans")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in secrets.FORMS]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(F.filter("spans", lambda s: s["plain"])), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))
