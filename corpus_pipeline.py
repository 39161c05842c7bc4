"""From raw documents to token ids, in stages.

Each stage takes the documents that the one before kept and is written to
storage, so a lost executor or a failed run costs one stage at most.

A doc_id names one document: of rows that repeat it, one is kept.  The first
stage gives documents without a doc_id one that follows from their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm import bpe, decontaminate, quality, simhash, substrings
from tidepool.llm.queries import default_tokenizer
from tidepool.llm.workspace import Workspace
from tidepool.sources.tables import read_table


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``."""
    return docs.join(ids.select(F.col("doc_id").alias("__kept")), docs["doc_id"] == F.col("__kept"), "left_semi")


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id of 2**62 or more where there is none."""
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), made))


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are badly written or toxic."""
    docs = _named(docs)
    return _only(docs, quality.assess(docs, read_table(spark, tables, "labels")).where("keep"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, in one row:
    of rows that share its doc_id, that with the smallest text.

    Only rows that share a doc_id are compared again, so the texts of all
    others stay where they are.
    """
    first = Workspace(spark, "distinct").keep(
        simhash.near_duplicates(docs).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n")), "first")
    row = F.struct(*docs.columns)
    repeated = _only(docs, first.where("n > 1")).groupBy("doc_id").agg(
        F.min_by(row, F.struct("text", F.to_json(row))).alias("row")).select("row.*")
    return _only(docs, first.where("n = 1")).unionByName(repeated)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document has; drop what is left empty."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    kept = substrings.remove_repeats(docs, carried=others).where("n_removed < n_words or n_words = 0")
    return kept.select("row.*", "text", F.length("text").cast("long").alias("n_chars")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, tables, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    spec = default_tokenizer(spark)
    return bpe.decode(bpe.encode(docs, spec), spec)


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table documents."""
    work, docs = Workspace(spark, "pipeline"), read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
