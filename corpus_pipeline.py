"""Turns a folder of raw documents into batches of training text.

Toxic documents and near copies go, secrets are blanked, sources are mixed to
their weights, and what is left is packed into batches.  Each stage works on
all the stage before it kept; its result is written and read again, so a lost
executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm import mixing, ngram_join, packing, queries, secret_scan, toxicity
from pagemill.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, docs, root))
    return scored.where(~F.col("toxic")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest
    id.  Documents without words and without an id are no copies of others;
    rows that repeat an id and its text are one document."""
    groups = ngram_join.similar_documents(docs)
    first = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .select(F.col("doc_id").alias("_first")).distinct())
    return (docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def blank_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by their kind in brackets."""
    found = secret_scan.findings_by_path(docs, secret_scan.scan_new_blobs(docs))
    changed = F.size("secret_spans") > 0
    return (found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secret_spans")))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row for every copy that the weighted mix takes of a document."""
    mixed = mixing.mix_sources(docs, queries.source_weights(docs), queries.count_words(F.col("text")),
                               queries.MIX_SHARE)
    return mixing.repeat_documents(mixed).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their length bucket, batch and place in it."""
    return packing.pack_documents(docs, queries.count_words(F.col("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("secrets", blank_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = queries.documents(spark, root)
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
