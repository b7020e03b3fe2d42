"""The last page is found with few requests, and plans follow it."""

import json
import math

from pagemill.functions import outcomes
from pagemill.operators import last_pages


def test_every_last_page_is_found_within_the_bound():
    for last in [*range(300), 4095, 4096, 10**9]:
        found, requests, outcome = last_pages.search_last_page(
            lambda page: outcomes.OK if page <= last else outcomes.EXHAUSTED)
        assert (found, outcome) == (last, outcomes.OK)
        assert 1 <= requests <= 2 * math.floor(math.log2(max(last, 1))) + 2
