"""The search API as a Spark data source: one row for each result page.

    spark.dataSource.register(search_pages(Fetcher(requests_per_hour=1000)))
    pages = spark.read.format("search_pages").option("q", "crater rim").load()
    pages.where("page_id between 3 and 5")    # sends three requests

Filters become requests.  ``q``, ``media_type``, ``page_size`` and ``page_id``
are columns as well as request parameters: an equality or ``IN`` on them sends
only the requests named, and bounds on ``page_id`` cut the range of pages.
Only if nothing bounds the pages from above is the API asked for its total.
Spark applies all other filters to the answers.  Filters reach the source only
if ``spark.sql.python.filterPushdown.enabled`` is on, as it is in sessions of
:func:`pagemill.session.build_session`; otherwise name the search by options.

Options: ``q``, ``media_type``, ``page_size`` (100), ``last_page``, ``base``
(the API's address) and ``partitions``, the requests sent at once (8).
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from urllib.parse import quote_plus

from pyspark.sql import datasource as ds
from pyspark.sql import types as T

from pagemill.operators.paging import DEFAULT_SEARCH_BASE
from pagemill.sources.http import Fetcher

PAGE = "page_id"
PAGE_SIZE = 100
SCHEMA = T.StructType([
    T.StructField("q", T.StringType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField(PAGE, T.LongType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])


@dataclass(frozen=True)
class Search:
    """The parameters that the requests of one search share."""

    q: str
    media_type: str | None
    page_size: int

    def url(self, base: str, page: int | None) -> str:
        parts = {"q": self.q, "media_type": self.media_type, "page": page, "page_size": self.page_size}
        return f"{base}?" + "&".join(f"{k}={quote_plus(str(v))}" for k, v in parts.items() if v is not None)


@dataclass
class Share(ds.InputPartition):
    """Every ``of``-th page of each search, beginning one page later with each search."""

    index: int
    of: int
    pages: list[tuple[Search, Sequence[int]]]

    def __iter__(self) -> Iterator[tuple[Search, int]]:
        for n, (search, pages) in enumerate(self.pages):
            yield from ((search, page) for page in pages[(self.index + n) % self.of::self.of])


class SearchReader(ds.DataSourceReader):
    def __init__(self, options: dict, fetcher: Fetcher):
        self.fetcher = fetcher
        self.base = options.get("base", DEFAULT_SEARCH_BASE)
        self.tasks = int(options.get("partitions", 8))
        self.first, self.last = 1, int(options["last_page"]) if "last_page" in options else None
        #: Values that each parameter may have; a parameter that is not here has no bound.
        self.allowed: dict[str, set] = {}
        self.defaults = {"q": options.get("q"), "media_type": options.get("media_type"),
                         "page_size": int(options["page_size"]) if "page_size" in options else None}

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for wanted in filters:
            if not self._takes(wanted):
                yield wanted

    def _takes(self, wanted: ds.Filter) -> bool:
        column = getattr(wanted, "attribute", (None,))
        name = column[0] if len(column) == 1 else None
        if name != PAGE and name not in self.defaults:
            return False
        if isinstance(wanted, ds.IsNotNull):
            return name != "media_type"
        if isinstance(wanted, (ds.EqualTo, ds.In)):
            values = {wanted.value} if isinstance(wanted, ds.EqualTo) else set(wanted.value)
            values.discard(None)
            self.allowed[name] = self.allowed.get(name, values) & values
            return True
        if name != PAGE:
            return False
        if isinstance(wanted, (ds.GreaterThan, ds.GreaterThanOrEqual)):
            self.first = max(self.first, wanted.value + isinstance(wanted, ds.GreaterThan))
            return True
        if isinstance(wanted, (ds.LessThan, ds.LessThanOrEqual)):
            bound = wanted.value - isinstance(wanted, ds.LessThan)
            self.last = bound if self.last is None else min(self.last, bound)
            return True
        return False

    def searches(self) -> list[Search]:
        """One search for each combination of parameters that is asked for.
        An option fixes its parameter; filters choose among its values."""
        choices = {}
        for name, default in self.defaults.items():
            allowed = self.allowed.get(name)
            if default is None:
                choices[name] = [None] if allowed is None else sorted(allowed)
            else:
                choices[name] = [default] if allowed is None or default in allowed else []
        if choices["q"] == [None]:
            raise ValueError("name a search by the option q or a filter on the column q")
        if choices["page_size"] == [None]:
            choices["page_size"] = [PAGE_SIZE]
        return [Search(*values) for values in product(*choices.values())]

    def _last_page(self, search: Search) -> int:
        with self.fetcher.asking() as ask:
            answer = ask(search.url(self.base, None))
        try:
            total = json.loads(answer.body)["collection"]["metadata"]["total_hits"]
            return int(total) // search.page_size + 1
        except (ValueError, KeyError, TypeError) as problem:
            raise RuntimeError(f"the API gave no total for {search.q!r}; bound page_id or set last_page") from problem

    def _pages(self, search: Search) -> Sequence[int]:
        chosen = self.allowed.get(PAGE)
        if chosen is not None:
            return sorted(p for p in chosen if p >= self.first and (self.last is None or p <= self.last))
        return range(self.first, (self._last_page(search) if self.last is None else self.last) + 1)

    def partitions(self) -> list[Share]:
        pages = [(search, self._pages(search)) for search in self.searches()]
        tasks = max(1, min(self.tasks, sum(len(p) for _, p in pages)))
        return [Share(i, tasks, pages) for i in range(tasks)]

    def read(self, share: Share) -> Iterator[tuple]:
        with self.fetcher.asking(share.of) as ask:
            for search, page in share:
                url = search.url(self.base, page)
                answer = ask(url)
                yield (search.q, search.media_type, search.page_size, page, url, answer.status, answer.body,
                       answer.error, answer.attempts, answer.fetched_at)


def search_pages(fetcher: Fetcher | None = None) -> type[ds.DataSource]:
    """The data source ``search_pages``, whose requests ``fetcher`` sends."""
    sender = fetcher or Fetcher()

    class SearchPages(ds.DataSource):
        @classmethod
        def name(cls) -> str:
            return "search_pages"

        def schema(self) -> T.StructType:
            return SCHEMA

        def reader(self, schema: T.StructType) -> SearchReader:
            return SearchReader(self.options, sender)

    return SearchPages
