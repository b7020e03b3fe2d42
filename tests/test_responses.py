"""Outcomes of captured answers and the page envelope checks."""

import pytest

from pagemill.operators import responses
from tests.builders import envelope, page_responses, page_row

MARKER = b"Maximum number of search results have been displayed"
# All bodies below, including invalid UTF-8 and truncated JSON, are made up for the tests.


@pytest.mark.parametrize("status, body, error, outcome", [
    (200, b"anything", None, "ok"),
    (400, MARKER, None, "exhausted"),
    (400, b"bad request", None, "api_error"),
    (200, MARKER, None, "ok"),
    (204, b"", None, "api_error"),
    (500, b"error: " + MARKER + b" (page 101)", None, "exhausted"),
    (400, MARKER.lower(), None, "api_error"),
    (500, b"\xff\xfe" + MARKER, None, "exhausted"),
    (500, b"\xff\xfe\xfd", None, "api_error"),
    (None, None, None, "api_error"),
    (403, b"", "retries_exhausted", "retries_exhausted"),
    (None, None, "transport_error", "transport_error"),
])
def test_page_outcomes(spark, status, body, error, outcome):
    df = page_responses(spark, [page_row(1, status=status, body=body, error=error)])
    (row,) = responses.classify_page_responses(df).collect()
    assert row.outcome == outcome


def test_copies_count_once(spark):
    row = page_row(1, body=envelope([]))
    df = page_responses(spark, [row, row, page_row(2, page_id=None, body=envelope([], total=5))])
    assert responses.classify_page_responses(df).count() == 2
    assert responses.skip_failed_pages(df).count() == 1


@pytest.mark.parametrize("body, reason", [
    (b'{"collection":{"items":[1,2', "not_json"),
    (b"\xff\xfe{}", "not_json"),
    (b"", "not_json"),
    (b"{}", "no_items"),
    (b'{"collection":{"items":{"a":1}}}', "no_items"),
    (b'{"collection":{"items":null}}', "no_items"),
    (b"[1,2]", "no_items"),
])
def test_malformed_pages(spark, body, reason):
    df = page_responses(spark, [page_row(1, body=body), page_row(2, body=envelope([]))])
    rows = responses.quarantine_malformed_pages(df).collect()
    assert [(r.response_id, r.reason, r.size) for r in rows] == [(1, reason, len(body))]


def test_failed_pages_are_listed_not_kept(spark):
    df = page_responses(spark, [page_row(1, status=403, body=b"", error="retries_exhausted"),
                                page_row(2, status=None, body=None, error="transport_error"),
                                page_row(3, status=500, body=b"oops"),
                                page_row(4, body=envelope([]))])
    assert [r.response_id for r in responses.skip_failed_pages(df).collect()] == [4]
    assert sorted(r.response_id for r in responses.failed_pages(df).collect()) == [1, 2]
