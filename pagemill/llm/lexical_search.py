"""Ranks all documents for each of a set of queries by the words they share.

Documents are read twice: once to count the queries' terms in them, which also
gives how rare each term is, and once, as those counts, to score them.  A task
scores its documents a batch at a time and term by term, rarest first.  A
document gets an accumulator when a term of the query first occurs in it.  Once
all terms left could not lift a new document to the k-th best partial score, no
more accumulators are made, and the terms left only add to those there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.session import ship_package, stage_table

#: Distinct terms of the queries that are answered in one pass over the documents.
BLOCK_TERMS = 100_000
#: All bytes but digits, letters and those of characters beyond ASCII part terms.
_PARTS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_COUNTED = [T.StructField("n", T.LongType()), T.StructField("terms", T.BinaryType()),
            T.StructField("times", T.BinaryType())]


def split_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, A-Z in lower case."""
    return text.lower().translate(_PARTS).split()


def _query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[tuple[list, list[list[int]], dict[bytes, int]]]:
    """Queries, as their ids and the numbers of their terms, and those
    numbers; the driver holds one block at a time."""
    ids, asked, numbers = [], [], {}
    rows = queries.select(key, text).orderBy(key).toLocalIterator()
    for name, same in groupby(rows, lambda row: row[0]):
        terms = {t for row in same for t in split_terms((row[1] or "").encode())}
        if asked and len(numbers) + len(terms) > BLOCK_TERMS:
            yield ids, asked, numbers
            ids, asked, numbers = [], [], {}
        ids.append(name)
        asked.append([numbers.setdefault(t, len(numbers)) for t in sorted(terms)])
    if asked:
        yield ids, asked, numbers


def _count_terms(docs: DataFrame, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms and, as packed integers, which of
    ``numbers`` it holds and how often."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)
    schema = T.StructType([docs.schema[0], *_COUNTED])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, terms, times = [], [], []
            for value in batch[1].cast(pa.binary()):
                words = split_terms(value.as_py() or b"")
                held, often = np.unique([n for n in map(number, words) if n is not None], return_counts=True)
                sizes.append(len(words))
                terms.append(held.astype(np.int32).tobytes())
                times.append(often.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()), pa.array(times, pa.binary())],
                names=schema.names)

    return docs.mapInArrow(count, schema)


def _unpack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int32)


def _statistics(counted: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and documents by term."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, words, held = 0, 0, np.zeros(terms, dtype=np.int64)
        for batch in batches:
            sizes = batch["n"].to_numpy()
            docs, words = docs + int((sizes > 0).sum()), words + int(sizes.sum())
            held += np.bincount(_unpack(batch["terms"]), minlength=terms)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *some]), pa.array([docs, words, *held[some]])],
                                         names=["term", "n"])

    held = np.zeros(terms, dtype=np.int64)
    rest = {-2: 0, -1: 0}
    sums = counted.select("n", "terms").mapInArrow(add, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    for term, n in sums.toLocalIterator():
        if term < 0:
            rest[term] = n
        else:
            held[term] = n
    return rest[-2], rest[-1], held


class _Postings:
    """What each term adds to the score of each document of a batch."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, docs: int, words: int):
        counts = pc.binary_length(batch["terms"]).to_numpy() // 4
        terms, times = _unpack(batch["terms"]), _unpack(batch["times"]).astype(np.int64)
        length = 10 + 90 * batch["n"].to_numpy() * docs // max(words, 1)
        order = np.argsort(terms, kind="stable")
        self.size = batch.num_rows
        self.doc = np.repeat(np.arange(batch.num_rows), counts)[order]
        times = times[order]
        self.adds = weights[terms[order]] * (1_000_000_000 * times // (1000 * times + 8 * length[self.doc]))
        self.cuts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), dtype=np.int64)
        some = np.flatnonzero(np.diff(self.cuts))
        if len(some):
            self.most[some] = np.maximum.reduceat(self.adds, self.cuts[some])

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.cuts[term], self.cuts[term + 1])
        return self.doc[part], self.adds[part]


def _kth(values: np.ndarray, k: int) -> int:
    """The k-th largest value, 0 if there are fewer."""
    return int(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else 0


def best_of_batch(postings: _Postings, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents for a query's ``terms``, rarest first, and
    their scores.  Documents below ``floor`` may be left out."""
    scores = np.zeros(postings.size, dtype=np.int64)
    left = np.cumsum(postings.most[terms][::-1])[::-1]
    live = None
    for term, reach in zip(terms.tolist(), left.tolist()):
        if live is None and reach < max(floor, int(scores.max(initial=0))) and reach < max(floor, _kth(scores, k)):
            live = np.flatnonzero(scores)
        docs, adds = postings.of(term)
        if live is None:
            scores[docs] += adds
        elif len(docs) and len(live):
            at = np.minimum(np.searchsorted(docs, live), len(docs) - 1)
            held = docs[at] == live
            scores[live[held]] += adds[at[held]]
    found = np.flatnonzero(scores >= max(1, floor, _kth(scores, k)))
    found = found[np.argsort(-scores[found], kind="stable")][:k]
    return found, scores[found]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id",
                   text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; fewer where fewer share a term with it.

    A term counts once per query.  Its weight falls with the number of
    documents that hold it, and repeats in a document count less and less, the
    more so in long documents.  Equal scores go by ascending ``doc_id``, a
    missing one last.  Queries with the same id are one query of all their
    terms; a query without terms gets no rows.  Each row of ``docs`` is a
    document, repeated or not; null and empty texts match nothing."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([T.StructField("item_id", queries.schema[item_id].dataType), docs.schema["doc_id"],
                           T.StructField("score", T.LongType())])
    found = spark.createDataFrame([], schema)
    for ids, asked, numbers in _query_blocks(queries, item_id, text):
        found = found.unionByName(_rank_block(docs, schema, ids, asked, numbers, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _rank_block(docs: DataFrame, schema: T.StructType, ids: list, asked: list[list[int]], numbers: dict[bytes, int],
                k: int) -> DataFrame:
    counted = stage_table(_count_terms(docs, "text", numbers))
    total, words, held = _statistics(counted, len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    rarest = [np.array(sorted(terms, key=lambda t: (held[t], t)), dtype=np.int64) for terms in asked]
    shared = docs.sparkSession.sparkContext.broadcast((ids, rarest, weights))
    id_type = docs.sparkSession.createDataFrame([], T.StructType([schema["item_id"]])).toArrow().schema.field(0).type

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rarest, weights = shared.value
        best = [np.zeros(0, dtype=np.int64)] * len(ids)
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch["doc_id"]))  # equal scores keep the order of ids, null last
            postings = _Postings(batch, weights, total, words)
            items, rows, scores = [], [], []
            for i, terms in enumerate(rarest):
                row, value = best_of_batch(postings, terms, k, _kth(best[i], k))
                if len(row):
                    best[i] = np.sort(np.concatenate([best[i], value]))[-k:]
                    items += [ids[i]] * len(row)
                    rows.append(row)
                    scores.append(value)
            if items:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items, id_type), batch["doc_id"].take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(scores))],
                    names=schema.names)

    return counted.mapInArrow(score, schema)
