"""A live per-run progress table of pages and downloads while captures land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions import outcomes
from pagemill.operators import responses
from pagemill.session import scratch_path
from pagemill.sources import captured
from pagemill.streaming.common import latest_per_key, run_until_caught_up, write_batch

PROGRESS = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("pages_ok", T.LongType()),
    T.StructField("pages_other", T.LongType()), T.StructField("downloads_ok", T.LongType()),
    T.StructField("downloads_other", T.LongType()), T.StructField("last_fetched_at", T.TimestampType())])


def capture_events(pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Both captures as one stream of narrow events, one per distinct row."""
    page_ok = F.col("outcome") == outcomes.OK
    is_page = F.col("page_id").isNotNull()
    p = responses.with_outcome(pages).select(
        F.lit("page").alias("kind"), F.col("response_id").alias("id"), "run_id", "fetched_at",
        (is_page & page_ok).alias("page_ok"), (is_page & ~page_ok).alias("page_other"),
        F.lit(False).alias("download_ok"), F.lit(False).alias("download_other"))
    asset_ok = outcomes.asset_outcome(F.col("status"), F.col("error")) == outcomes.OK
    d = downloads.select(
        F.lit("download").alias("kind"), F.col("download_id").alias("id"), "run_id", "fetched_at",
        F.lit(False).alias("page_ok"), F.lit(False).alias("page_other"),
        asset_ok.alias("download_ok"), (~asset_ok).alias("download_other"))
    return p.unionByName(d).dropDuplicates(["kind", "id"])


def progress_by_run(events: DataFrame) -> DataFrame:
    return events.groupBy("run_id").agg(
        F.count_if("page_ok").alias("pages_ok"), F.count_if("page_other").alias("pages_other"),
        F.count_if("download_ok").alias("downloads_ok"), F.count_if("download_other").alias("downloads_other"),
        F.max("fetched_at").alias("last_fetched_at"))


def run_progress_writer(spark: SparkSession, root: str, out_dir: str, max_files_per_trigger: int | None = None):
    """The stream keeping the progress table current: every micro-batch logs
    the rows of the runs it changed, and the table (:func:`progress_table`)
    is each run's latest logged row."""
    events = capture_events(captured.read_stream(spark, root, "page_responses", max_files_per_trigger),
                            captured.read_stream(spark, root, "asset_responses", max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)

    return progress_by_run(events).writeStream.outputMode("update").foreachBatch(write)


def run_progress(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(run_progress_writer(spark, root, out_dir, max_files_per_trigger), checkpoint)
    return progress_table(spark, out_dir)


def progress_table(spark: SparkSession, out_dir: str) -> DataFrame:
    import os
    base = f"{out_dir}/updates"
    local = base[len("file://"):] if base.startswith("file://") else base
    if "://" not in local and not os.path.isdir(local):
        return spark.createDataFrame([], PROGRESS)
    return latest_per_key(spark.read.parquet(base), ["run_id"]).select(*PROGRESS.fieldNames())


def stream_run_progress(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-run-progress")
    return run_progress(spark, root, f"{work}/out", f"{work}/checkpoint")
