"""Parse search answers continuously as they land and append records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import envelope as env
from pagemill.functions import hits as hit_rules
from pagemill.functions import outcomes
from pagemill.operators import hits as hit_ops
from pagemill.operators import responses
from pagemill.session import scratch_path
from pagemill.sources import captured
from pagemill.streaming.common import read_batches, run_until_caught_up, write_batch

RECORD_SCHEMA = ("response_id bigint, run_id bigint, page_id bigint, hit_index int, item_id string, "
                 "title string, description string, date_created timestamp, image_href string, "
                 "original_image_file_name string, image_s3_url string")
RECORD_COLUMNS = ["response_id", "run_id", "page_id", "hit_index", "item_id", "title", "description",
                  "date_created", "image_href", "original_image_file_name", "image_s3_url"]


def ok_page_answers(answers: DataFrame) -> DataFrame:
    """Distinct ok page answers (probes excluded), each response once however
    often it is delivered."""
    ok = responses.with_outcome(answers.where(F.col("page_id").isNotNull() & (F.col("status") == 200)))
    return ok.where(F.col("outcome") == outcomes.OK).dropDuplicates(["response_id"])


def parse_batch(batch: DataFrame, ingest_runs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records, malformed pages, malformed hits) of one batch of answers."""
    # Columns of their own, so that the body is parsed once; the explode comes in its own projection.
    parsed = (batch.withColumn("_env", env.body_variant(F.col("body")))
              .withColumn("_items", env.items(F.col("_env"))))
    checked = parsed.select("response_id", "run_id", "page_id",
                            env.envelope_problem(F.col("_env"), F.col("_items")).alias("reason"),
                            F.octet_length("body").cast("bigint").alias("size"), "_items")
    bad_pages = checked.where(F.col("reason").isNotNull()).select("response_id", "run_id", "page_id", "reason", "size")
    exploded = (checked.where(F.col("reason").isNull())
                .select("response_id", "run_id", "page_id", F.posexplode("_items").alias("hit_index", "item")))
    hits = hit_rules.with_parsed_hit(exploded, "item")
    bad_hits = hits.where(F.col("reason").isNotNull()).select(
        "response_id", "run_id", "page_id", "hit_index", F.col("string_item_id").alias("item_id"), "reason")
    good = hits.where(F.col("reason").isNull())
    records = hit_ops.assign_object_urls(good, ingest_runs).select(*RECORD_COLUMNS)
    return records, bad_pages, bad_hits


def records_writer(spark: SparkSession, root: str, out_dir: str, max_files_per_trigger: int | None = None):
    """The stream appending the records of every newly landed ok answer to
    ``out_dir/records``; malformed pages and hits go to their quarantine
    tables.  Each micro-batch writes its own folders, so a re-run batch
    replaces exactly what it wrote before."""
    ingest_runs = captured.ingest_runs(spark, root).select("run_id", "target_root")
    stream = ok_page_answers(captured.read_stream(spark, root, "page_responses", max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        records, bad_pages, bad_hits = parse_batch(batch, ingest_runs)
        write_batch(records, f"{out_dir}/records", batch_id)
        write_batch(bad_pages, f"{out_dir}/quarantine_pages", batch_id)
        write_batch(bad_hits, f"{out_dir}/quarantine_hits", batch_id)
        batch.unpersist()

    return stream.writeStream.foreachBatch(write)


def records_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records appended so far."""
    return read_batches(spark, f"{out_dir}/records", RECORD_SCHEMA).select(*RECORD_COLUMNS)


def records_from_responses(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(records_writer(spark, root, out_dir, max_files_per_trigger), checkpoint)
    return records_table(spark, out_dir)


def stream_records_from_responses(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-records")
    return records_from_responses(spark, root, f"{work}/out", f"{work}/checkpoint")
