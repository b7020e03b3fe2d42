import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from pagemill.llm import packing


def test_limits_waste_least():
    rng = np.random.default_rng(1)
    for _ in range(30):
        cells = np.unique(rng.integers(0, 60, 8)).astype(float)
        counts = rng.integers(1, 9, len(cells)).astype(float)
        padded = lambda limits: sum(n * min(x for x in limits if x >= c) for c, n in zip(cells, counts))
        for buckets in (1, 2, 3, 20):
            got = packing.best_limits(cells, counts, buckets)
            best = min(padded([*some, cells[-1]]) for k in range(min(buckets, len(cells)))
                       for some in itertools.combinations(cells[:-1], k))
            assert len(got) <= buckets and padded(got) == best


def test_every_document_is_batched_once(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 3, 17, 250, 3000, 90_000]), "b") for i in range(3000)] + [(1, 5, "b"), (1, 5, "b"), (None, 7, "b")]
    df = spark.createDataFrame(rows, "doc_id long, words int, batch string")
    got = packing.pack_documents(df, F.col("words"), buckets=4, token_budget=10_000).collect()
    assert sorted((r["doc_id"] or -1, r["n_tokens"]) for r in got) == sorted((i or -1, n) for i, n, _ in rows)
    assert len({r["bucket_tokens"] for r in got}) <= 4
    batches = {}
    for r in got:
        assert r["n_tokens"] <= r["bucket_tokens"]
        batches.setdefault(r["batch"], []).append(r)
    for rows in batches.values():
        assert len({r["bucket_tokens"] for r in rows}) == 1
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        assert len(rows) == 1 or len(rows) * rows[0]["bucket_tokens"] <= 10_000


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, words int")
    assert packing.pack_documents(df, F.col("words")).count() == 0
