"""Finding where a search really ends, when its reported total is wrong.

Page numbers are doubled until a page lies past the end, then the gap between
the last page with hits and the first without is halved.  A search of n pages
takes at most ``2 * floor(log2(n)) + 2`` requests.  Each depends on the answer
to the one before, so one task sends those of a run; runs are spread over tasks.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions import outcomes
from pagemill.operators import paging
from pagemill.session import ship_package, stage_table
from pagemill.sources.http import Answer, Fetcher

#: Stands for the page number in a request URL.
PAGE_MARK = "{page}"


def page_state(answer: Answer) -> str:
    """``ok`` for a page with hits and ``exhausted`` for one past the end,
    which says so or holds no hits; else why the answer tells neither."""
    if answer.error:
        return answer.error
    if answer.status != 200:
        past = outcomes.END_OF_RESULTS_MESSAGE.encode() in (answer.body or b"")
        return outcomes.EXHAUSTED if past else outcomes.API_ERROR
    try:
        hits = json.loads(answer.body)["collection"]["items"]
    except (ValueError, KeyError, TypeError):
        return paging.UNREADABLE
    if not isinstance(hits, list):
        return paging.UNREADABLE
    return outcomes.OK if hits else outcomes.EXHAUSTED


def search_last_page(state_of: Callable[[int], str]) -> tuple[int | None, int, str]:
    """(last page with hits, requests sent, outcome).  The page is None, and
    the outcome not ``ok``, if an answer did not tell on which side it lies."""
    last, past, requests = 0, None, 0
    while past is None or past - last > 1:
        page = max(1, 2 * last) if past is None else (last + past) // 2
        state = state_of(page)
        requests += 1
        if state == outcomes.OK:
            last = page
        elif state == outcomes.EXHAUSTED:
            past = page
        else:
            return None, requests, state
    return last, requests, outcomes.OK


def page_url_patterns(runs: DataFrame, searches: DataFrame, base: str = paging.DEFAULT_SEARCH_BASE) -> DataFrame:
    """Each run's page request (``run_id``, ``url``) with ``PAGE_MARK`` for the page number."""
    return (runs.select("run_id", "search_id", "page_size").join(searches, "search_id")
            .select("run_id", paging.search_url(F.lit(base), F.col("q"), F.col("media_type"), F.lit(PAGE_MARK),
                                                F.col("page_size")).alias("url")))


def find_last_pages(patterns: DataFrame, fetcher: Fetcher | None = None, partitions: int | None = None) -> DataFrame:
    """``last_page`` of every run (0 if it has no hits), the ``requests`` it
    took and their ``outcome``.

    ``patterns`` has ``run_id`` and ``url``, see :func:`page_url_patterns`.
    The answers are stored once, so using the result twice sends nothing again."""
    fetcher = fetcher or Fetcher()
    ship_package(patterns.sparkSession)
    partitions = partitions or patterns.sparkSession.sparkContext.defaultParallelism

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with fetcher.asking(partitions) as ask:
            for batch in batches:
                found = [(run, *search_last_page(lambda page: page_state(ask(url.replace(PAGE_MARK, str(page))))))
                         for run, url in batch.itertuples(index=False)]
                yield (pd.DataFrame(found, columns=["run_id", "last_page", "requests", "outcome"])
                       .astype({"last_page": "Int64"}))

    return stage_table(patterns.select("run_id", "url").repartition(partitions).mapInPandas(
        search, "run_id bigint, last_page bigint, requests bigint, outcome string"))


def plan_to_last_page(runs: DataFrame, last_pages: DataFrame) -> DataFrame:
    """The sampled pages of every run up to its real end, in the shape of
    :func:`~pagemill.operators.paging.sampled_pages`; none for a run whose end was not found."""
    # The largest total that fits the last page; a multiple of the page size would plan one page more.
    total = F.col("last_page") * F.col("page_size") - 1
    return paging.sampled_pages(runs.join(last_pages.where(F.col("last_page") > 0), "run_id")
                                .withColumn("total_hits", total))
