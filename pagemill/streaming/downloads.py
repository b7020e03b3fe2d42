"""Pass captured downloads through once each as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import content
from pagemill.session import scratch_path
from pagemill.sources import captured
from pagemill.streaming.common import run_until_caught_up

COLUMNS = ["download_id", "run_id", "item_id", "url", "status", "error", "size", "fetched_at"]


def first_arrivals(downloads: DataFrame) -> DataFrame:
    """The first arrival of every ``download_id``; later deliveries of the same
    id are dropped whenever they land.  Seen ids live in the state store, so
    a restart still drops repeats delivered before the stop."""
    return (downloads.dropDuplicates(["download_id"])
            .select("download_id", "run_id", "item_id", "url", "status", "error",
                    content.byte_length(F.col("body")).alias("size"), "fetched_at"))


def dedupe_downloads_writer(spark: SparkSession, root: str, out_dir: str,
                            max_files_per_trigger: int | None = None):
    """The stream appending first arrivals to Parquet below ``out_dir``."""
    stream = captured.read_stream(spark, root, "asset_responses", max_files_per_trigger)
    return first_arrivals(stream).writeStream.format("parquet").option("path", out_dir).outputMode("append")


def dedupe_downloads(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(dedupe_downloads_writer(spark, root, out_dir, max_files_per_trigger), checkpoint)
    return spark.read.parquet(out_dir).select(*COLUMNS)


def stream_dedupe_downloads(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-dedupe-downloads")
    return dedupe_downloads(spark, root, f"{work}/out", f"{work}/checkpoint")
