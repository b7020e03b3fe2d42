"""Approximate summaries stay within their stated error bounds."""

import math
import os

from pyspark.sql import functions as F
from pagemill.plans import records as record_jobs


def test_description_length_quantiles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lengths = sorted(r.n for r in record_jobs.search_records(spark, root)
                     .where(F.col("description").isNotNull())
                     .select(F.char_length("description").alias("n")).collect())
    n = len(lengths)
    rows = {r.q: r for r in record_jobs.approx_description_length_quantiles(spark, root).collect()}
    assert set(rows) == {0.5, 0.9, 0.99}
    for q, row in rows.items():
        assert row.n == n
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(lengths) if v == row.length]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
