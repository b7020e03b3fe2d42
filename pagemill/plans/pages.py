"""Jobs over captured search-API answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators import graph, responses, runs
from pagemill.sources import captured


def classify_page_responses(spark: SparkSession, root: str) -> DataFrame:
    return responses.classify_page_responses(captured.page_responses(spark, root))


def skip_failed_pages(spark: SparkSession, root: str) -> DataFrame:
    return responses.skip_failed_pages(captured.page_responses(spark, root))


def failed_pages(spark: SparkSession, root: str) -> DataFrame:
    return responses.failed_pages(captured.page_responses(spark, root))


def explode_page_hits(spark: SparkSession, root: str) -> DataFrame:
    return responses.explode_page_hits(captured.page_responses(spark, root))


def quarantine_malformed_pages(spark: SparkSession, root: str) -> DataFrame:
    return responses.quarantine_malformed_pages(captured.page_responses(spark, root))


def page_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return runs.page_outcome_summary(classify_page_responses(spark, root))


def exhausted_depth_per_search(spark: SparkSession, root: str) -> DataFrame:
    pr = captured.page_responses(spark, root)
    classified = (responses.with_outcome(pr)
                  .select("response_id", "search_id", "page_size", "page_id", "outcome")
                  .dropDuplicates(["response_id"]))
    return runs.exhausted_depth_per_search(classified)


def walk_next_links(spark: SparkSession, root: str) -> DataFrame:
    return graph.walk_next_links(responses.answers(captured.page_responses(spark, root)))


def hourly_request_load(spark: SparkSession, root: str) -> DataFrame:
    return runs.hourly_request_load(captured.page_responses(spark, root),
                                    captured.asset_responses(spark, root))


def retry_cost_per_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.retry_cost_per_run(captured.page_responses(spark, root),
                                   captured.asset_responses(spark, root),
                                   captured.ingest_runs(spark, root))
