"""Page planning, sampling and request budgets, checked against brute force."""

import itertools

import pytest
from pyspark.sql import functions as F

from pagemill.operators import paging
from tests.builders import runs as build_runs


def totals(spark, rows):
    """rows: (run_id, total_hits, page_size, sampling_factor)."""
    return spark.createDataFrame(
        [(r[0], 10, r[2], r[3], r[1], "ok") for r in rows],
        "run_id long, search_id long, page_size int, sampling_factor int, total_hits long, probe_outcome string")


@pytest.mark.parametrize("total, k, pages", [
    (0, 1, [1]), (99, 1, [1]), (100, 1, [1, 2]), (250, 2, [1, 3]), (250, 10, [1]), (1000, 3, [1, 4, 7, 10]),
])
def test_planned_and_sampled_pages(spark, total, k, pages):
    t = totals(spark, [(1, total, 100, k)])
    r = build_runs(spark, [(1, 10, 100, k, "s3://b/p", "succeeded")])
    planned = paging.plan_result_pages(t)
    assert sorted(x.page_id for x in planned.collect()) == list(range(1, total // 100 + 2))
    sampled = sorted(x.page_id for x in paging.sample_result_pages(planned, r).collect())
    assert sampled == pages
    assert sorted(x.page_id for x in paging.sampled_pages(t).collect()) == pages


def test_runs_without_total_or_with_bad_settings_plan_nothing(spark):
    t = spark.createDataFrame([(1, 10, 100, 1, None, "missing"), (2, 10, 0, 1, 50, "ok"), (3, 10, 10, 0, 50, "ok")],
                              "run_id long, search_id long, page_size int, sampling_factor int, "
                              "total_hits long, probe_outcome string")
    assert [r.run_id for r in paging.plan_result_pages(t).select("run_id").distinct().collect()] == [3]
    assert paging.sampled_pages(t).count() == 0


def test_chunked_generation_of_many_pages(spark):
    t = totals(spark, [(1, 10 * paging.PAGE_CHUNK * 3 + 5, 10, 1)])
    pages = paging.plan_result_pages(t).agg(F.count("*"), F.min("page_id"), F.max("page_id"),
                                            F.countDistinct("page_id")).first()
    n = paging.PAGE_CHUNK * 3 + 1
    assert tuple(pages) == (n, 1, n, n)


def brute_requests(t, s, k):
    n = t // s + 1
    sampled = range(1, n + 1, k)
    return len(sampled), sum(min(s, max(0, t - (p - 1) * s)) for p in sampled)


GRID = list(itertools.product([0, 1, 99, 100, 101, 250, 999, 1000, 1234, 5000], [1, 10, 25, 100], [1, 2, 3, 5, 10]))


def test_budget_matches_brute_force(spark):
    rows = [(i, t, s, k) for i, (t, s, k) in enumerate(GRID)]
    got = {r.run_id: (r.pages, r.hits, r.requests, r.hours)
           for r in paging.request_budget_per_run(totals(spark, rows)).collect()}
    for i, t, s, k in rows:
        pages, hits = brute_requests(t, s, k)
        assert got[i] == (pages, hits, 1 + pages + hits, (1 + pages + hits) / 1000), (t, s, k)


@pytest.mark.parametrize("budget", [3, 50, 120, 1000])
def test_smallest_factor_matches_brute_force(spark, budget):
    combos = list(itertools.product([0, 1, 7, 99, 100, 150, 250, 601, 1000, 4321, 20000], [1, 3, 10, 100]))
    rows = [(i, t, s, 1) for i, (t, s) in enumerate(combos)]
    got = {r.run_id: (r.factor, r.requests)
           for r in paging.choose_sampling_factor(totals(spark, rows), budget).collect()}
    for i, t, s, _ in rows:
        expected = (None, None)
        for k in range(1, t // s + 3):
            pages, hits = brute_requests(t, s, k)
            if 1 + pages + hits <= budget:
                expected = (k, 1 + pages + hits)
                break
        assert got[i] == expected, (t, s, budget)
