"""Count page answers per UTC hour of fetch time and outcome as they land.

A row is too late, and ignored, when its ``fetched_at`` is more than the
lateness bound earlier than the largest ``fetched_at`` among rows captured
before it.  That rule is evaluated exactly, row by row in capture order,
without putting a batch in one task: each micro-batch is range-partitioned
by ``captured_at``, every partition's maximum is folded into a running
maximum (one value per partition), and each partition then scans its own
rows in order.  The state carried between batches is the running maximum and
the response ids counted so far whose ``fetched_at`` is still within the
bound; older ids can be forgotten because any later copy of them is too late.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.operators import responses
from pagemill.operators.runs import utc_hour
from pagemill.session import checkpoint_root, scratch_path, ship_package
from pagemill.sources import captured
from pagemill.streaming.common import batch_path, run_until_caught_up, write_batch

#: Below any fetch time, in microseconds.
NEVER = -(1 << 62)
LATENESS = dt.timedelta(days=4)

_SEEN = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())])
_MAX = T.StructType([T.StructField("max_fetched_micros", T.LongType())])
COUNTS = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("outcome", T.StringType()),
                       T.StructField("responses", T.LongType())])


def _flag_late(rows: DataFrame, carried_max: int | None, lateness: dt.timedelta) -> DataFrame:
    """Add ``late``: fetched_at more than ``lateness`` before the largest
    fetched_at of all rows captured strictly earlier (this batch and before).
    Instants are compared as epoch microseconds, whatever the session zone."""
    spark = rows.sparkSession
    ship_package(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = rows.withColumn("_f", F.unix_micros("fetched_at")).withColumn("_c", F.unix_micros("captured_at"))
    # The range boundaries come from sampling, so the partitioned rows are
    # checkpointed once and both passes below read the same partitions.
    ranged = keyed.repartitionByRange(parts, "_c").withColumn("_pid", F.spark_partition_id())
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    maxima = {r._pid: r.m for r in ranged.groupBy("_pid").agg(F.max("_f").alias("m")).collect()}
    before = {}
    running = carried_max
    for pid in range(parts):
        before[pid] = running
        if maxima.get(pid) is not None:
            running = maxima[pid] if running is None else max(running, maxima[pid])
    cut = int(lateness.total_seconds() * 1_000_000)

    def scan(batches):
        # The largest fetch time before the last capture time seen, that time, and the largest at it.
        done, last, at_last = None, None, None
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(late=pd.Series(dtype=bool)).drop(columns=["_pid", "_f", "_c"])
                continue
            if done is None:
                start = before.get(int(pdf["_pid"].iloc[0]))
                done = at_last = NEVER if start is None else start
            per_time = pdf.groupby("_c", sort=True)["_f"].max()
            largest = per_time.to_numpy(copy=True)
            if per_time.index[0] == last:
                largest[0] = max(largest[0], at_last)
            else:
                done = max(done, at_last)
            priors = np.maximum.accumulate(np.concatenate([[done], largest[:-1]]))
            done, last, at_last = priors[-1], per_time.index[-1], largest[-1]
            prior = pdf["_c"].map(pd.Series(priors, index=per_time.index))
            late = (prior > NEVER) & (pdf["_f"] < prior - cut)
            yield pdf.assign(late=late.astype(bool)).drop(columns=["_pid", "_f", "_c"])

    schema = T.StructType([f for f in ranged.schema.fields if f.name not in ("_pid", "_f", "_c")] +
                          [T.StructField("late", T.BooleanType())])
    return ranged.sortWithinPartitions("_c").mapInPandas(scan, schema)


def outcome_counts_writer(spark: SparkSession, root: str, out_dir: str, lateness: dt.timedelta = LATENESS,
                          max_files_per_trigger: int | None = None):
    """The stream adding each micro-batch's counts below ``out_dir``; read
    the totals with :func:`final_counts`."""
    stream = captured.read_stream(spark, root, "page_responses", max_files_per_trigger)
    narrow = responses.with_outcome(stream).select("response_id", "fetched_at", "captured_at", "outcome")

    def process(batch: DataFrame, batch_id: int) -> None:
        previous_max = None
        seen = spark.createDataFrame([], _SEEN)
        if batch_id > 0:
            prev = spark.read.schema(_MAX).parquet(batch_path(f"{out_dir}/_state_max", batch_id - 1)).collect()
            previous_max = prev[0].max_fetched_micros if prev else None
            seen = spark.read.schema(_SEEN).parquet(batch_path(f"{out_dir}/_state_seen", batch_id - 1))
        flagged = _flag_late(batch, previous_max, lateness)
        new_max = flagged.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
        if previous_max is not None and (new_max is None or previous_max > new_max):
            new_max = previous_max
        counted = (flagged.where(~F.col("late")).dropDuplicates(["response_id"])
                   .join(seen.select("response_id"), "response_id", "left_anti"))
        write_batch(counted.groupBy(utc_hour(F.col("fetched_at")).alias("hour"), "outcome")
                    .agg(F.count("*").alias("responses")), f"{out_dir}/counts", batch_id)
        kept_seen = seen.unionByName(counted.select("response_id", "fetched_at"))
        if new_max is not None:
            horizon = new_max - int(lateness.total_seconds() * 1_000_000)
            kept_seen = kept_seen.where(F.unix_micros("fetched_at") >= F.lit(horizon))
        write_batch(kept_seen, f"{out_dir}/_state_seen", batch_id)
        write_batch(spark.createDataFrame([(new_max,)], _MAX), f"{out_dir}/_state_max", batch_id)

    return narrow.writeStream.foreachBatch(process)


def outcome_counts_by_hour(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                           lateness: dt.timedelta = LATENESS, max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(outcome_counts_writer(spark, root, out_dir, lateness, max_files_per_trigger), checkpoint)
    return final_counts(spark, out_dir)


def final_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    import os
    base = f"{out_dir}/counts"
    local = base[len("file://"):] if base.startswith("file://") else base
    if "://" not in local and not os.path.isdir(local):
        return spark.createDataFrame([], COUNTS)
    return (spark.read.parquet(base).groupBy("hour", "outcome")
            .agg(F.sum("responses").cast("bigint").alias("responses")))


def stream_outcome_counts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-outcome-counts")
    return outcome_counts_by_hour(spark, root, f"{work}/out", f"{work}/checkpoint")
