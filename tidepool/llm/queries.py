"""The corpus jobs over stored tables.  Each takes a session and the folder
that holds the tables, and returns one row per input row unless it says
otherwise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm import bpe, decontaminate, embeddings, language, neighbours, quality, sharding, simhash, substrings
from tidepool.llm import warc
from tidepool.llm.workspace import Workspace
from tidepool.sources.tables import read_table

#: Shards of the placed corpus.
SHARDS = [f"shard-{i:03d}" for i in range(128)]


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each document is worth keeping, by its text and its site."""
    return quality.assess(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicates(read_table(spark, tables, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """One row for each benchmark item found in a document."""
    return decontaminate.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def default_tokenizer(spark: SparkSession) -> str:
    """Content of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text
    that they decode to."""
    spec = default_tokenizer(spark)
    ids = bpe.decode(bpe.encode(read_table(spark, tables, "documents"), spec), spec)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, chosen by checksum of their id, is held out
    from training, so its accuracy can be measured.
    """
    docs = read_table(spark, tables, "documents") \
        .withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    network = language.fit(docs.where("not held_out"))
    found = language.identify(docs, network)
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"),
                        "lang_pred", "score")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard that each document is stored on."""
    return sharding.assign_shards(read_table(spark, tables, "documents").select("doc_id"), F.col("doc_id"), SHARDS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC files and report what the files hold."""
    path = Workspace(spark, "archives").path("pages")
    warc.write_archives(read_table(spark, tables, "pages"), path)
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return warc.read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "intact")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, those removed as repeats, and a digest of
    the words kept."""
    kept = substrings.remove_repeats(read_table(spark, tables, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
