"""Store image objects continuously as downloads land.

The records are a static table, taken when the stream starts: pages must be
captured before the downloads they lead to are read.  Each object URL of a run
has one chosen record (its smallest page and hit).  Downloads stream in; of those
for one object URL of a run, the preferred one (URL equal to the record's image
URL, then latest fetch, then larger id) is chosen.  When a micro-batch changes a
choice, the decision is logged with its rank, which later micro-batches have to
beat; the log holds no image bytes.  The final objects are the latest decisions
whose outcome is kept.  Runs can claim the same key: the store holds the bytes
of the latest run that has an object for it, in whatever order downloads land.
If that run's choice turns into a failed download, the next latest run's
object is put back; if no run is left, the stored object stays, as nothing is
ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions import content, outcomes, urls
from pagemill.operators import records as record_ops
from pagemill.session import scratch_path, stage_table
from pagemill.sinks.objects import register, write_objects
from pagemill.sources import captured
from pagemill.streaming.common import BATCH_COLUMN, batch_path, latest_per_key, run_until_caught_up, write_batch

OBJECTS = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("s3_url", T.StringType()),
                        T.StructField("size", T.LongType()), T.StructField("sha256", T.StringType())])


def chosen_records(records: DataFrame) -> DataFrame:
    """Per run and object URL, the record with the smallest (page, hit)."""
    order = F.struct(-F.col("page_id"), -F.col("hit_index"))
    return (records.where(F.col("image_s3_url").isNotNull())
            .groupBy("run_id", "image_s3_url")
            .agg(F.max_by(F.struct("item_id", "image_href"), order).alias("_r"))
            .select("run_id", F.col("image_s3_url").alias("s3_url"), "_r.*")
            .where(F.col("item_id").isNotNull()))


def object_data() -> Column:
    """The bytes a download stores: its body, nothing once its retries ran
    out, null if it is not kept."""
    outcome = outcomes.asset_outcome(F.col("status"), F.col("error"))
    return (F.when(outcome == outcomes.OK, F.col("body"))
            .when(outcome == outcomes.RETRIES_EXHAUSTED, F.lit(bytearray(b""))))


def best_downloads(downloads: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per run and object URL of ``chosen`` records, the preferred download
    with its ``rank`` and what it stores, without the bytes."""
    matches = F.coalesce(F.col("url") == F.col("image_href"), F.lit(False)).alias("matches")
    ranked = (downloads.select("run_id", "item_id", "download_id", "url", "fetched_at",
                               outcomes.asset_outcome(F.col("status"), F.col("error")).alias("asset_outcome"),
                               content.byte_length(object_data()).alias("size"),
                               content.sha256_hex(object_data()).alias("sha256"))
              .join(chosen, ["run_id", "item_id"])
              .withColumn("rank", F.struct(matches, "fetched_at", "download_id")))
    best = F.max_by(F.struct("download_id", "asset_outcome", "size", "sha256", "rank"), "rank")
    return ranked.groupBy("run_id", "s3_url").agg(best.alias("_b")).select(
        "run_id", "s3_url", "_b.*", urls.object_bucket(F.col("s3_url")).alias("bucket"))


def key_owners(decisions: DataFrame, starts: DataFrame) -> DataFrame:
    """``s3_url``, ``run_id`` and ``download_id`` of the object each URL
    holds: that of the run started last among those that keep one."""
    return (decisions.where(outcomes.asset_kept(F.col("asset_outcome")) & F.col("bucket").isNotNull())
            .join(starts, "run_id", "left").groupBy("s3_url")
            .agg(F.max_by(F.struct("run_id", "download_id"), F.struct("run_started", "run_id")).alias("_o"))
            .select("s3_url", "_o.*"))


def objects_writer(spark: SparkSession, root: str, store_uri: str, out_dir: str,
                   max_files_per_trigger: int | None = None):
    """The stream storing objects as their choices are made; the decisions
    are logged below ``out_dir`` (:func:`final_objects`)."""
    register(spark)  # here, as the sessions of micro-batches take over the formats of this one
    runs = captured.ingest_runs(spark, root)
    # Staged once, so that micro-batches do not parse the pages again.
    chosen = stage_table(chosen_records(record_ops.search_records(captured.page_responses(spark, root), runs)))
    starts = runs.groupBy("run_id").agg(F.max("started_at").alias("run_started"))
    downloads = captured.read_stream(spark, root, "asset_responses", max_files_per_trigger)
    log = f"{out_dir}/decisions"
    safe = F.lit(not store_uri.startswith("folder:")) | urls.unsafe_key_reason(F.col("s3_url")).isNull()

    def store(owned: DataFrame) -> None:
        write_objects(owned.where(safe).select(urls.object_bucket(F.col("s3_url")).alias("bucket"),
                                               urls.object_key(F.col("s3_url")).alias("key"), "data"), store_uri)

    def write(batch: DataFrame, batch_id: int) -> None:
        best = best_downloads(batch, chosen)
        if batch_id:
            # A batch that runs again after a failure must not meet its own decisions.
            kept = (spark.read.parquet(log).where(F.col(BATCH_COLUMN) < batch_id)
                    .groupBy("run_id", "s3_url").agg(F.max("rank").alias("_kept")))
            best = (best.join(kept, ["run_id", "s3_url"], "left")
                    .where(F.col("_kept").isNull() | (F.col("rank") > F.col("_kept"))).drop("_kept"))
        write_batch(best, log, batch_id)
        decisions = spark.read.schema(best.schema).parquet(batch_path(log, batch_id))
        current = latest_per_key(spark.read.parquet(log), ["run_id", "s3_url"])
        owners = stage_table(key_owners(current.join(decisions.select("s3_url"), "s3_url", "left_semi"), starts))
        owned = stage_table(decisions.join(owners, ["run_id", "s3_url", "download_id"]).select("s3_url", "download_id"))
        store(batch.select("download_id", object_data().alias("data")).join(owned, "download_id")
              .dropDuplicates(["s3_url"]))
        # A choice that failed may have replaced a stored one: put back what the URL's owner downloaded earlier.
        failed = decisions.where(~outcomes.asset_kept(F.col("asset_outcome"))).select("s3_url")
        lost = stage_table(owners.join(failed, "s3_url", "left_semi").select("s3_url", "download_id"))
        if not lost.isEmpty():
            earlier = captured.asset_responses(spark, root).select("download_id", object_data().alias("data"))
            store(earlier.join(lost, "download_id").dropDuplicates(["s3_url"]))

    return downloads.writeStream.foreachBatch(write)


def objects_from_downloads(spark: SparkSession, root: str, store_uri: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(objects_writer(spark, root, store_uri, out_dir, max_files_per_trigger), checkpoint)
    return final_objects(spark, out_dir)


def final_objects(spark: SparkSession, out_dir: str) -> DataFrame:
    import os
    base = f"{out_dir}/decisions"
    local = base[len("file://"):] if base.startswith("file://") else base
    if "://" not in local and not os.path.isdir(local):
        return spark.createDataFrame([], OBJECTS)
    latest = latest_per_key(spark.read.parquet(base), ["run_id", "s3_url"])
    return (latest.where(outcomes.asset_kept(F.col("asset_outcome")) & F.col("bucket").isNotNull())
            .select("run_id", "s3_url", "size", "sha256"))


def stream_objects_from_downloads(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-objects")
    return objects_from_downloads(spark, root, f"folder:{work}/store", f"{work}/out", f"{work}/checkpoint")
