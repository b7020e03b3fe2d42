"""The records table of a run: one row per well-formed hit of every page's
latest readable ok answer, pointing at the object its image is stored at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill import schemas
from pagemill.operators import hits as hit_ops


def latest_answer_ids(page_responses: DataFrame) -> DataFrame:
    """The answer of every (run, page): the ``response_id`` of its latest
    distinct response by ``fetched_at``, ties to the larger id.  Only narrow
    columns are read, and the choice is a partial aggregate, so a page
    captured many times never lands whole in one task."""
    order = F.struct("fetched_at", "response_id")
    return (page_responses.where(F.col("page_id").isNotNull())
            .groupBy("run_id", "page_id")
            .agg(F.max_by("response_id", order).alias("response_id")))


def latest_page_hits(hits: DataFrame, latest_ids: DataFrame) -> DataFrame:
    """The hits (well formed or not) of the answers chosen for their pages.
    Only readable ok answers have hits, so a page whose latest answer is an
    error or unreadable contributes nothing."""
    return (hits.join(latest_ids.select("response_id"), "response_id", "left_semi")
            .dropDuplicates(["response_id", "hit_index"]))


def page_hits(page_responses: DataFrame) -> DataFrame:
    """All hits of pages whose latest answer is a readable ok envelope."""
    return latest_page_hits(hit_ops.parsed_item_rows(page_responses), latest_answer_ids(page_responses))


def records_from_hits(hits: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Well-formed hits with their object URL: the internal wide record."""
    good = hits.where(F.col("reason").isNull()).drop("reason", "string_item_id", "has_description", "item_json")
    return hit_ops.assign_object_urls(good, ingest_runs)


def search_records(page_responses: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Records of every run with ``response_id`` and ``image_file_extension``
    kept for downstream joins."""
    return records_from_hits(page_hits(page_responses), ingest_runs)


def write_search_records(page_responses: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Records keyed by (run_id, page_id, hit_index), without downloading anything."""
    return search_records(page_responses, ingest_runs).select(
        "run_id", "page_id", "hit_index", *schemas.RECORD_COLUMNS)
