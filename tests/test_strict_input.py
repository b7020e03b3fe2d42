"""Bodies that are not one JSON document, long chains and late rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagemill.functions import envelope
from pagemill.operators.graph import connected_components
from pagemill.streaming import counts


@pytest.mark.parametrize("body, readable", [
    ('{"a": 1}', True), (' {"a": 1}\n', True), ('{"a": 1} trailing', False), ('{"a": 1}{"a": 2}', False),
    ('{"a": 1},"end"', False), ('{"a": 1}]', False), ("", False), ('{"a": 1', False), ('{"a": 0, "a": 1}', True),
])
def test_a_body_is_one_document(spark, body, readable):
    df = spark.createDataFrame([(bytearray(body.encode()),)], "body binary")
    got = df.select(F.try_variant_get(envelope.body_variant(F.col("body")), "$.a", "int").alias("a")).first().a
    assert got == (1 if readable else None)


def test_a_long_chain_is_one_group(spark, monkeypatch):
    # Small ids at both ends, large ones in the middle.
    ids = [i if i < 1000 else 3000 - i for i in range(2000)]
    nodes = [f"{n:05d}{'ab'[i < 1000]}" for i, n in enumerate(ids)]
    rounds = []
    from pagemill.operators import graph
    cut = graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: rounds.append(1) or cut(df))
    labels = connected_components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "src string, dst string"))
    assert [tuple(r) for r in labels.groupBy("label").count().collect()] == [(min(nodes), 2000)]
    assert len(rounds) < 30


def test_lateness_is_carried_through_a_large_partition(spark):
    start, rows = dt.datetime(2026, 3, 1), []
    for i in range(25_000):
        # Every third row was fetched ten days before it was captured; some share a capture time.
        captured = start + dt.timedelta(minutes=i // 2)
        rows.append((i, captured - dt.timedelta(days=10 if i % 3 == 0 else 0), captured))
    df = spark.createDataFrame(rows, "response_id long, fetched_at timestamp, captured_at timestamp").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = {r.response_id for r in counts._flag_late(df, None, dt.timedelta(days=4)).where("late").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want, largest = set(), None
    for i in range(0, len(rows), 2):
        pair = rows[i:i + 2]
        want |= {r[0] for r in pair if largest is not None and r[1] < largest - dt.timedelta(days=4)}
        largest = max([r[1] for r in pair] + ([largest] if largest else []))
    assert got == want and len(want) > 8000
