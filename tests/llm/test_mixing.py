import random

import pytest
from pyspark.sql import functions as F

from pagemill.llm import mixing


def fill(sizes, weights, budget, most):
    """Water-filling by repeated sharing of what is left."""
    targets, free = {}, {s for s in sizes if weights[s] > 0}
    while free:
        left, total = budget - sum(targets.values()), sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / total >= most * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total for s in free}
        targets |= {s: most * sizes[s] for s in over}
        free -= over
    return targets


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "c", "d", None]), rng.choice([0, 1, 5, 40, 300])) for i in range(900)]
    return rows + [(1000, "tiny", 1), (1001, "empty", 0), (1, rows[1][1], rows[1][2])]


def test_words_taken_reach_the_targets(spark, docs):
    weights = {"a": 1.0, "b": 5.0, "c": 2.0, "d": 0.0, None: 3.0, "tiny": 9.0, "empty": 1.0}
    df = spark.createDataFrame([(*r, "t") for r in docs], "doc_id long, source string, words int, target string")
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    mix = lambda: mixing.mix_sources(df, table, F.col("words"), 1.5).orderBy("doc_id", "words").collect()
    rows = mix()
    assert rows == mix() and len(rows) == len(docs)
    sizes = {s: sum(n for _, x, n in docs if x == s) for s in weights}
    want = fill(sizes, weights, 1.5 * sum(sizes.values()), 2.0)
    for source in weights:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sizes[source]
        assert own[0]["target"] == pytest.approx(want.get(source, 0.0))
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= (300 if source == docs[1][1] else 1)
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in own)


def test_copies_are_rows(spark):
    df = spark.createDataFrame([(i, "a", 10) for i in range(100)], "doc_id long, source string, words int")
    table = spark.createDataFrame([("a", 1)], "source string, weight int")
    mixed = mixing.mix_sources(df, table, F.col("words"), 1.5)
    assert mixing.repeat_documents(mixed).count() == 150


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, source string, words int")
    table = spark.createDataFrame([], "source string, weight int")
    assert mixing.mix_sources(df, table, F.col("words"), 1.5).count() == 0
