"""Iterative graph jobs against plain-Python brute force."""

import os

from pagemill.operators import graph
from pagemill.plans import pages as page_jobs
from tests import brute


def test_walk_next_links_matches_a_plain_walk(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        got = {tuple(r) for r in page_jobs.walk_next_links(spark, root).collect()}
        assert got == brute.walk_next_links(root), folder


def test_connected_components_on_a_long_chain(spark):
    # A path a0 - a1 - ... - a99 needs many rounds without pointer jumping.
    names = [f"n{i:03d}" for i in range(100)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    labels = {r.node: r.label for r in graph.connected_components(edges).collect()}
    assert set(labels.values()) == {"n000"} and len(labels) == 100


def test_walk_stops_at_cycles_dead_ends_and_errors(spark):
    # Made-up answers of two runs; run 1 loops p -> 1 -> 2 -> 1, run 2 ends on an error page.
    from pagemill.operators import responses
    from tests.builders import envelope, page_responses, page_row
    u = lambda run, page: f"https://api.example/search?run={run}&page={page}"
    rows = [
        page_row(1, run_id=1, page_id=None, request_url=u(1, 0), body=envelope([], total=300, next_href=u(1, 1))),
        page_row(2, run_id=1, page_id=1, request_url=u(1, 1), body=envelope([], next_href=u(1, 2))),
        page_row(3, run_id=1, page_id=2, request_url=u(1, 2), body=envelope([], next_href=u(1, 1))),
        page_row(4, run_id=2, page_id=None, request_url=u(2, 0), body=envelope([], total=300, next_href=u(2, 1))),
        page_row(5, run_id=2, page_id=1, request_url=u(2, 1), status=500, body=b"oops"),
        # an older answer of the same URL is ignored: the latest answer is followed
        page_row(6, run_id=2, page_id=1, request_url=u(2, 1), body=envelope([], next_href=u(2, 2)),
                 fetched_at=__import__("datetime").datetime(2026, 1, 1)),
        page_row(7, run_id=3, page_id=1, request_url=u(3, 1), body=envelope([])),
    ]
    got = sorted(tuple(r) for r in graph.walk_next_links(responses.answers(page_responses(spark, rows))).collect())
    assert got == [(1, 0, 1, None), (1, 1, 2, 1), (1, 2, 3, 2), (2, 0, 4, None), (2, 1, 5, 1)]
