import math
import random

from pyspark.sql import functions as F

from pagemill.llm import topk


def vectors():
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(400)]
    rows += [(i, [0.5] * 6) for i in range(400, 700)]  # one vector many times
    return rows + [(701, None), (702, [1.0, None] * 3), (703, [math.nan] * 6), (704, [math.inf] * 6), (705, [1.0]),
                   (None, [9.0] * 6)]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "DATA_BLOCK", 50)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 20)
    rows = vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", topk.scaled(F.col("embedding")).alias("v"))
    got = topk.top_k(df, df.where(F.col("vec_id") % 10 == 0), pivots=8).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows[:700]}
    want = []
    for q in range(0, 700, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(tuple(r) for r in got) == want


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, v array<long>")
    assert [tuple(r) for r in topk.top_k(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 2)]
    assert topk.top_k(df.limit(0), df.limit(0)).count() == 0
