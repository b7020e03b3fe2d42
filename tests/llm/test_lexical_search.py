import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from pagemill.llm import lexical_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    """Every document scored for every query."""
    docs = [(i, Counter(terms(t))) for i, t in docs]
    total, words = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    ranked = []
    for item, wanted in asked.items():
        found = []
        for i, c in docs:
            length = 10 + 90 * sum(c.values()) * total // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in wanted if c[t])
            if score:
                found.append((-score, i is None, i or 0, i))
        ranked += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(ranked, key=repr)


def test_common_terms_make_no_accumulators(monkeypatch):
    # Twenty documents hold the rare term 0, all hold the common term 1.
    held = [[0, 1] if i < 20 else [1] for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({
        "n": [10] * 1000, "terms": [np.array(t, np.int32).tobytes() for t in held],
        "times": [np.ones(len(t), np.int32).tobytes() for t in held]})
    postings = search._Postings(batch, np.array([9000, 10]), 1000, 10_000)
    asked = []
    monkeypatch.setattr(search.np, "searchsorted", lambda a, v, f=np.searchsorted, **k: asked.append(len(v)) or f(a, v, **k))
    docs, scores = search.best_of_batch(postings, np.array([0, 1]), 10, 0)
    assert asked == [20] and docs.tolist() == list(range(10)) and len(set(scores.tolist())) == 1
