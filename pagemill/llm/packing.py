"""Length buckets with the least padding, and token-budget batches in them.

The lengths of all documents are summed up in a histogram; dynamic
programming over it chooses the bucket limits that waste the fewest padding
tokens, and documents are batched with others of their bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Histogram cells per doubling of length; bounds the histogram at this many times log2 of the longest text.
CELLS = 128
#: Batches that are formed together; a bucket is dealt out in groups of about this many.
BATCHES_PER_GROUP = 64


def length_cell(length: Column) -> Column:
    """The histogram cell of a length: exact for short texts, rounded up by
    less than 1/``CELLS`` of itself for long ones."""
    step = F.pow(F.lit(2.0), F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double")))
                                        - int(np.log2(CELLS))))
    return (F.ceil(length / step) * step).cast("long")


def best_limits(cells: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper limits of at most ``buckets`` buckets over ascending ``cells``
    that minimise the padded size, limit * documents summed over the buckets."""
    n = len(cells)
    if n == 0:
        return []
    docs = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    best = cells * docs[1:]
    cuts = []
    for _ in range(1, min(buckets, n)):
        # Padded size when the last bucket starts after cell i - 1 and ends at cell j.
        ends, came = np.empty(n), np.zeros(n, dtype=int)
        for j in range(n):
            cost = np.concatenate([[0.0], best[:j]]) + cells[j] * (docs[j + 1] - docs[:j + 1])
            came[j] = int(np.argmin(cost))
            ends[j] = cost[came[j]]
        cuts.append(came)
        best = ends
    limits, j = [int(cells[-1])], n - 1
    for came in reversed(cuts):
        j = came[j] - 1
        if j < 0:
            break
        limits.append(int(cells[j]))
    return sorted(limits)


def bucket_limits(docs: DataFrame, length: Column, buckets: int) -> list[tuple[int, int]]:
    """(upper limit, documents) of the best buckets over all of ``docs``."""
    rows = (docs.select(length.cast("long").alias("n")).groupBy(length_cell(F.col("n")).alias("cell"))
            .agg(F.count("*").alias("docs")).orderBy("cell").collect())
    cells, counts = (np.array([r[i] for r in rows], dtype=float) for i in range(2))
    limits = best_limits(cells, counts, buckets)
    place = np.searchsorted(limits, cells) if limits else []
    return [(limit, int(counts[place == i].sum())) for i, limit in enumerate(limits)]


def pack_documents(docs: DataFrame, length: Column, buckets: int = 16, token_budget: int = 65_536,
                   seed: int = 7, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``n_tokens``, ``bucket_tokens`` (the length its row is
    padded to), ``batch`` and ``slot`` (its place there, from 0).

    A batch holds documents of one bucket whose padded size stays within
    ``token_budget``; a document longer than the budget is a batch of its
    own.  Columns of these names are replaced.  Empty documents are kept, in
    the shortest bucket.  Repeated rows are packed as often as they occur."""
    limits = bucket_limits(docs, length, buckets)
    n = F.col("n_tokens")
    limit = F.coalesce(*[F.when(n <= top, F.lit(top)) for top, _ in limits[:-1]],
                       F.lit(limits[-1][0] if limits else 0)).cast("long")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest("bucket_tokens", F.lit(1)))).cast("int")
    # Rows of a bucket are dealt into groups of a bounded number of batches, so that no bucket is sorted whole.
    groups = F.lit(1)
    for top, count in limits:
        size = BATCHES_PER_GROUP * max(1, token_budget // max(top, 1))
        groups = F.when(F.col("bucket_tokens") == top, F.lit(-(-count // size))).otherwise(groups)
    within = Window.partitionBy("bucket_tokens", "_group").orderBy("_draw", "n_tokens")
    return (docs.withColumn("n_tokens", length.cast("long")).withColumn("bucket_tokens", limit)
            .withColumn("_draw", F.xxhash64(F.lit(seed), F.col(key)))
            .withColumn("_group", F.pmod("_draw", groups))
            .withColumn("_row", F.row_number().over(within) - 1)
            .withColumn("batch", F.concat_ws("-", "bucket_tokens", "_group", F.floor(F.col("_row") / per_batch)))
            .withColumn("slot", (F.col("_row") % per_batch).cast("int"))
            .drop("_draw", "_group", "_row"))
