"""Jobs that plan, sample, budget and resume the requests of runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators import graph, paging, responses, runs, searches
from pagemill.session import stage_table
from pagemill.sources import captured


def probe_search_totals(spark: SparkSession, root: str) -> DataFrame:
    return paging.probe_search_totals(captured.ingest_runs(spark, root),
                                      captured.page_responses(spark, root))


def plan_result_pages(spark: SparkSession, root: str) -> DataFrame:
    return paging.plan_result_pages(probe_search_totals(spark, root))


def sample_result_pages(spark: SparkSession, root: str) -> DataFrame:
    return paging.sample_result_pages(plan_result_pages(spark, root), captured.ingest_runs(spark, root))


def build_search_request_urls(spark: SparkSession, root: str,
                              base: str = paging.DEFAULT_SEARCH_BASE) -> DataFrame:
    return paging.build_search_request_urls(
        sample_result_pages(spark, root), captured.ingest_runs(spark, root),
        captured.searches(spark, root), base)


def request_budget_per_run(spark: SparkSession, root: str) -> DataFrame:
    return paging.request_budget_per_run(probe_search_totals(spark, root))


def schedule_requests_by_hour(spark: SparkSession, root: str,
                              limit: int = paging.REQUESTS_PER_HOUR_LIMIT) -> DataFrame:
    return paging.schedule_requests_by_hour(probe_search_totals(spark, root), captured.ingest_runs(spark, root), limit)


def walk_next_links_vs_plan(spark: SparkSession, root: str) -> DataFrame:
    answers = stage_table(responses.answers(captured.page_responses(spark, root)))
    totals = probe_search_totals(spark, root)
    return graph.compare_walk_with_plan(answers, stage_table(paging.sampled_pages(totals)))


def choose_sampling_factor(spark: SparkSession, root: str,
                           budget: int = paging.REQUESTS_PER_HOUR_LIMIT) -> DataFrame:
    return paging.choose_sampling_factor(probe_search_totals(spark, root), budget)


def resume_stopped_run(spark: SparkSession, root: str,
                       base: str = paging.DEFAULT_SEARCH_BASE) -> DataFrame:
    return paging.resume_stopped_run(captured.ingest_runs(spark, root), captured.page_responses(spark, root),
                                     captured.searches(spark, root), base)


def validate_run_settings(spark: SparkSession, root: str) -> DataFrame:
    return paging.validate_run_settings(captured.ingest_runs(spark, root), captured.searches(spark, root))


def total_hits_drift(spark: SparkSession, root: str) -> DataFrame:
    pr = captured.page_responses(spark, root)
    return runs.total_hits_drift(probe_search_totals(spark, root), responses.answers(pr),
                                 captured.ingest_runs(spark, root))


def dedupe_search_requests(spark: SparkSession, root: str) -> DataFrame:
    return searches.dedupe_search_requests(captured.searches(spark, root))
