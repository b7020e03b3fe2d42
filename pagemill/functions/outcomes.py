"""Outcome of a captured HTTP answer.

The search API signals the end of its result set with a non-200 answer whose
body carries a fixed message.  The test runs on the raw body bytes, so a body
that is not valid UTF-8 is classified without ever being decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the search API puts in the body when no further page can be shown
# (matched exactly and case-sensitively).
END_OF_RESULTS_MESSAGE = "Maximum number of search results have been displayed"

OK = "ok"
EXHAUSTED = "exhausted"
API_ERROR = "api_error"
RETRIES_EXHAUSTED = "retries_exhausted"
TRANSPORT_ERROR = "transport_error"
TRANSPORT_ERRORS = (RETRIES_EXHAUSTED, TRANSPORT_ERROR)


def _body_contains(body: Column, text: str) -> Column:
    # contains() on two binary operands compares bytes; no decoding happens.
    return F.coalesce(F.contains(body, F.lit(bytearray(text.encode("utf-8")))), F.lit(False))


def page_outcome(status: Column, body: Column, error: Column,
                 marker: str = END_OF_RESULTS_MESSAGE) -> Column:
    """``transport_error`` / ``retries_exhausted`` from the capture's error,
    else ``ok`` for status 200, ``exhausted`` when the body holds the
    end-of-results message, otherwise ``api_error``."""
    return (
        F.when(error.isin(*TRANSPORT_ERRORS), error)
        .when(status == 200, F.lit(OK))
        .when(_body_contains(body, marker), F.lit(EXHAUSTED))
        .otherwise(F.lit(API_ERROR))
    )


def asset_outcome(status: Column, error: Column) -> Column:
    """Outcome of an image download; downloads have no end-of-results case."""
    return (
        F.when(error.isin(*TRANSPORT_ERRORS), error)
        .when(status == 200, F.lit(OK))
        .otherwise(F.lit(API_ERROR))
    )


def asset_kept(outcome: Column) -> Column:
    """The ingestion keeps ok downloads, and stores an empty object when
    retries ran out; any other outcome stops it."""
    return outcome.isin(OK, RETRIES_EXHAUSTED)


def is_throttled(status: Column) -> Column:
    return F.coalesce(status.isin(403, 429), F.lit(False))
