"""License scan: digests of whole texts looked up in a table of known ones.

Texts are brought to a canonical form in which letter case, punctuation,
copyright lines and equivalent spellings no longer differ; its digest is
joined to the digests of known licenses.  The whole document is looked up,
and each of its lines as a text of its own, since notices mostly stand on a
line within other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.license_texts import known_texts
from pagemill.session import stage_table

#: Spellings that mean the same in a license, once punctuation is gone.
SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("acknowledgement", "acknowledgment"),
    ("favour", "favor"), ("honour", "honor"), ("organis", "organiz"), ("merchantibility", "merchantability"),
    ("non infringement", "noninfringement"), ("copyright owner", "copyright holder"), ("per cent", "percent"),
    ("fulfilment", "fulfillment"), ("https", "http"),
]
#: Names of holders within a license, and what stands for them.
HOLDERS = [
    (r"\bneither the name of .{1,200}? nor the names of (?:its|any|the) contributors\b",
     "neither the name of the copyright holder nor the names of its contributors"),
    (r"\bthis software is provided by .{1,200}? as is and any express\b",
     "this software is provided by the copyright holder as is and any express"),
    (r"\bin no event shall .{1,200}? be liable for any direct\b",
     "in no event shall the copyright holder be liable for any direct"),
]
#: Items (c) of the lists in known licenses are no copyright lines.
COPYRIGHT_LINE = (r"(?i)^[^\p{L}\p{N}(]*(?:copyright[ \t]*(?:\(c\)|\x{A9}|[0-9]{4}|by\b)|\(c\)[ \t](?![ \t]*"
                  r"(?:you must|under patent|the licenses granted)\b)|\x{A9}"
                  r"|all rights reserved\W*$)")


def canonical_lines(text: Column) -> Column:
    """The lines of a text without case and punctuation; copyright lines and
    lines without a letter or digit are left out."""
    kept = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: ~x.rlike(COPYRIGHT_LINE))
    plain = F.transform(kept, lambda x: F.trim(F.regexp_replace(F.lower(x), r"[^\p{L}\p{N}]+", " ")))
    return F.filter(plain, lambda x: x != "")


def same_spelling(text: Column) -> Column:
    for old, new in SPELLINGS:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def same_holder(text: Column) -> Column:
    out = text
    for named, general in HOLDERS:
        out = F.regexp_replace(out, named, general)
    return F.when(text.contains("redistribution and use in source and binary forms"), out).otherwise(text)


def canonical(lines: Column) -> Column:
    """The form in which equal licenses are equal strings, however wrapped and
    whoever holds the rights."""
    return F.transform(F.array(same_spelling(F.array_join(lines, " "))), same_holder)[0]


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest`` and ``license`` of each known text (a small fixed table), by
    default of the common licenses and notices."""
    table = spark.createDataFrame(known_texts() if licenses is None else licenses, "license string, text string")
    return (table.select(F.sha2(canonical(canonical_lines(F.col("text"))), 256).alias("digest"), "license")
            .groupBy("digest").agg(F.min("license").alias("license")))


def scan_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``digest`` of the whole text,
    ``license`` (known license the whole text is, else null), ``notices``
    (sorted licenses its lines name) and ``n_notices`` (such lines).

    ``known`` has ``digest`` and ``license``.  A null, empty or
    punctuation-only text matches nothing.  Rows with one key are one
    document.  Other columns are ignored.

    The known digests are staged as a table, so that Spark knows their size.
    While they are few enough to broadcast, lines that match none are dropped
    before any shuffle."""
    known = stage_table(known.where(F.col("digest") != F.sha2(F.lit(""), 256)).select("digest", "license"))
    unit = F.struct
    lines = (docs.select(F.col(key).alias("_key"), canonical_lines(F.col(text)).alias("_lines"))
             .select("_key", F.explode(F.concat(
                 F.array(unit(F.lit(True).alias("whole"), F.sha2(canonical(F.col("_lines")), 256).alias("digest"))),
                 F.transform("_lines", lambda x: unit(F.lit(False).alias("whole"),
                                                      F.sha2(same_spelling(x), 256).alias("digest"))))).alias("unit"))
             .select("_key", "unit.whole", "unit.digest"))
    return (lines.join(known, "digest", "left")
            .where(F.col("whole") | F.col("license").isNotNull())
            .groupBy("_key")
            .agg(F.max(F.when(F.col("whole"), F.col("digest"))).alias("digest"),
                 F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
                 F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
                 F.count_if(~F.col("whole")).alias("n_notices"))
            .withColumnRenamed("_key", key))
