"""The operators applied to whole tables of a folder.

Each function takes (spark, root), reads the tables below ``root`` and
returns one row per document, conversation or answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm import (chat, lexical_search, licenses, mixing, ngram_join, packing, pii, quality,
                          repeated_passages, secret_scan, topk, word_runs)
from pagemill.session import stage

#: Weights given to the sources in the order of their names, over and over.
SOURCE_WEIGHTS = [5, 2, 1]
#: Words a mix takes, as a share of all words.
MIX_SHARE = 1.5


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def count_words(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_columns(spans: Column, kinds: list[str]) -> list[Column]:
    """Counts of the base ``kinds``, the digest of their spans, and all spans."""
    base = F.filter(spans, lambda s: s["rank"] < len(kinds))
    counts = [F.size(F.filter(spans, lambda s: s["rank"] == i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(kinds)]
    return [*counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(spans).alias("spans")]


def scan_document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license each document is or names."""
    return licenses.scan_licenses(documents(spark, root), licenses.known_digests(spark))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and loss text back from the
    result, as digests that a consumer can compare with the source."""
    formatted = chat.format_conversations(turns)
    read = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.loss_text(F.col("segments")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def held_out(key: Column) -> Column:
    """Whether a document is kept from training, by the hash of its id."""
    return F.crc32(F.encode(key.cast("string"), "UTF-8")) % 3 == 1


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document, and the words that disclose it."""
    docs = documents(spark, root).select("doc_id", "text")
    found = stage(pii.find_personal(docs).drop("text"))
    spans = pii.add_disclosing_spans(found, pii.disclosing_terms(found, docs), docs)
    return spans.select("doc_id", *_span_columns(F.col("spans"), pii.KINDS[:4]))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality.apply_rules(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def scan_document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document; every distinct text is scanned once."""
    docs = documents(spark, root).select("doc_id", "text")
    found = secret_scan.findings_by_path(docs, secret_scan.scan_new_blobs(docs))
    return found.select("doc_id", *_span_columns(F.col("secret_spans"), ["assign", "access", "hex"]))


def source_weights(docs: DataFrame) -> DataFrame:
    """``SOURCE_WEIGHTS`` dealt to the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(SOURCE_WEIGHTS) + 1
    return (docs.select("source").distinct()
            .withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in SOURCE_WEIGHTS]), place)))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = documents(spark, root).select("doc_id", "source", count_words(F.col("text")).alias("words"))
    return (mixing.mix_sources(docs, source_weights(docs), F.col("words"), MIX_SHARE)
            .select("doc_id", "size", "source_size", "target", "taken"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-equal documents each document belongs to."""
    return ngram_join.similar_documents(documents(spark, root))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        "vec_id", topk.scaled(F.col("embedding")).alias("v"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def pack_document_batches(spark: SparkSession, root: str) -> DataFrame:
    """The bucket, batch and place of each document, by its words."""
    docs = documents(spark, root).select("doc_id", count_words(F.col("text")).alias("words"))
    return packing.pack_documents(docs, F.col("words")).drop("words")


def digest_word_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text: how many, the longest, and digests of
    all of them and of the text without their repeats."""
    found = word_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    top = F.col("_top")
    return found.withColumn("_top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top["start"].alias("start"),
        (-top["less"]).alias("length"), top["period"].alias("period"),
        F.expr("-1000 * _top.less div _top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def rank_benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words."""
    return lexical_search.rank_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def drop_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps without passages of earlier documents."""
    docs = documents(spark, root).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return repeated_passages.drop_repeated_passages(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
