"""Operators on the searches table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Leading and trailing white space by Unicode rules.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalized_query(q):
    return F.lower(F.regexp_replace(q, _EDGE_SPACE, ""))


def dedupe_search_requests(searches: DataFrame) -> DataFrame:
    """Groups of two or more searches asking the same thing once surrounding
    blanks and letter case are ignored (inner blanks and accents matter)."""
    normalized = searches.select(
        "search_id", "created_at", normalized_query(F.col("q")).alias("q_norm"),
        F.lower("media_type").alias("media_type_norm"))
    grouped = normalized.groupBy("q_norm", "media_type_norm").agg(
        F.count("*").alias("_n"),
        F.array_sort(F.collect_list("search_id")).alias("search_ids"),
        F.min_by("search_id", F.struct("created_at", "search_id")).alias("first_search_id"))
    return grouped.where(F.col("_n") >= 2).select("q_norm", "media_type_norm", "search_ids", "first_search_id")
