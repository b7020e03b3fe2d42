"""Run-level reports: records per run, snapshots, request load and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill import schemas
from pagemill.functions import outcomes
from pagemill.operators import responses
from pagemill.session import stage

SUCCEEDED = "succeeded"


def count_search_hits(records: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Records per run, duplicates included; 0 for a run without records."""
    counts = records.groupBy("run_id").agg(F.count("*").alias("hits"))
    return (ingest_runs.select("run_id").join(counts, "run_id", "left")
            .select("run_id", F.coalesce("hits", F.lit(0).cast("bigint")).alias("hits")))


def description_defaults_per_run(hits: DataFrame) -> DataFrame:
    """Per run with records: default, null and empty descriptions, null titles.

    ``hits`` are the well-formed hits behind the records with their
    ``has_description`` flag."""
    return hits.groupBy("run_id").agg(
        F.count("*").alias("records"),
        F.count_if(~F.col("has_description")).alias("missing"),
        F.count_if(F.col("has_description") & F.col("description").isNull()).alias("null_description"),
        F.count_if(F.col("description") == "").alias("empty_description"),
        F.count_if(F.col("title").isNull()).alias("null_title"))


def extension_profile(parsed: DataFrame) -> DataFrame:
    """Hits, items and image URLs per derived file extension, case kept."""
    return parsed.groupBy("image_file_extension").agg(
        F.count("*").alias("hits"), F.countDistinct("item_id").alias("items"),
        F.countDistinct("image_href").alias("hrefs"))


def distinct_asset_downloads(records: DataFrame) -> DataFrame:
    """One planned download per distinct image URL, with the records, items
    and runs it serves."""
    return records.groupBy("image_href").agg(
        F.count("*").alias("records"), F.countDistinct("item_id").alias("items"),
        F.countDistinct("run_id").alias("runs"))


def latest_run(runs: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the run with the latest ``started_at`` (ties: larger ``run_id``)."""
    order = F.struct("started_at", "run_id")
    return runs.groupBy(key).agg(F.max_by("run_id", order).alias("run_id"))


def snapshot_runs(ingest_runs: DataFrame, searches: DataFrame) -> DataFrame:
    """Each search's latest succeeded run, with its start."""
    succeeded = ingest_runs.where(F.col("state") == SUCCEEDED).join(
        searches.select("search_id").distinct(), "search_id")
    return (succeeded.groupBy("search_id").agg(F.max(F.struct("started_at", "run_id")).alias("_r"))
            .select("search_id", "_r.*"))


def latest_search_snapshot(records: DataFrame, ingest_runs: DataFrame, searches: DataFrame) -> DataFrame:
    """Records of each search's latest succeeded run."""
    return (records.join(snapshot_runs(ingest_runs, searches), "run_id")
            .select("search_id", "run_id", "page_id", "hit_index", "item_id", "title",
                    "image_href", "image_s3_url"))


def records_folder_contents(records: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """What each root's records folder holds: the records of its latest
    succeeded run, since every run replaces the folder it writes."""
    latest = latest_run(ingest_runs.where(F.col("state") == SUCCEEDED), "target_root")
    return (records.join(latest, "run_id")
            .select("target_root", "run_id", "page_id", "hit_index", "item_id", "image_s3_url"))


EXISTING = "existing"
NEW = "new"


def upsert_records(image_records: DataFrame, records: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Merge the records of succeeded runs into the existing table by item id.

    For every non-null new item id the last new record by (run start, run,
    page, hit) replaces all rows; existing rows of other or null ids stay,
    repeats included; new records with a null id are added.  Write the result
    with :func:`pagemill.sinks.versions.write_version`."""
    runs = ingest_runs.where(F.col("state") == SUCCEEDED).select("run_id", "started_at")
    # The new records feed three branches; they are materialised once.
    new = stage(records.join(runs, "run_id").select("run_id", "page_id", "hit_index", "started_at",
                                                    *schemas.RECORD_COLUMNS))
    order = F.struct("started_at", "run_id", "page_id", "hit_index")
    cols = schemas.RECORD_COLUMNS
    winners = (new.where(F.col("item_id").isNotNull())
               .groupBy("item_id")
               .agg(F.max_by(F.struct(*cols), order).alias("_w"))
               .select("_w.*"))
    new_null = new.where(F.col("item_id").isNull()).select(*cols)
    kept = image_records.join(winners.select("item_id"), "item_id", "left_anti").select(*cols)
    return (kept.withColumn("source", F.lit(EXISTING))
            .unionByName(winners.select(*cols).withColumn("source", F.lit(NEW)))
            .unionByName(new_null.withColumn("source", F.lit(NEW))))


def page_outcome_summary(classified: DataFrame) -> DataFrame:
    """Distinct page answers (probes excluded) per run and outcome."""
    return (classified.where(F.col("page_id").isNotNull())
            .groupBy("run_id", "outcome").agg(F.countDistinct("response_id").alias("pages")))


def exhausted_depth_per_search(classified: DataFrame) -> DataFrame:
    """First page reported past the end and last ok page, per search and page size.

    ``classified`` holds classified page answers with search_id and page_size."""
    pages = classified.where(F.col("page_id").isNotNull())
    grouped = pages.groupBy("search_id", "page_size").agg(
        F.min(F.when(F.col("outcome") == outcomes.EXHAUSTED, F.col("page_id"))).alias("first_exhausted_page"),
        F.max(F.when(F.col("outcome") == outcomes.OK, F.col("page_id"))).alias("last_ok_page"))
    return grouped.where(F.col("first_exhausted_page").isNotNull())


def total_hits_drift(probe_totals: DataFrame, answers: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Reported total versus hits actually held by the readable ok pages of
    complete, unsampled runs (each page counted once, by its latest answer)."""
    runs = (ingest_runs.where((F.col("state") == SUCCEEDED) & (F.col("sampling_factor") == 1))
            .select("run_id"))
    totals = probe_totals.where(F.col("total_hits").isNotNull()).select("run_id", "total_hits").join(runs, "run_id")
    latest = responses.latest_page_answers(answers)
    seen = (latest.where(F.col("readable"))
            .groupBy("run_id").agg(F.sum("n_items").cast("bigint").alias("_seen")))
    joined = totals.join(seen, "run_id", "left")
    hits_seen = F.coalesce("_seen", F.lit(0).cast("bigint"))
    return joined.select("run_id", "total_hits", hits_seen.alias("hits_seen"),
                         (hits_seen - F.col("total_hits")).alias("drift"))


def utc_hour(ts):
    """Start of the UTC hour holding an instant, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3600)


def hourly_request_load(page_responses: DataFrame, asset_responses: DataFrame,
                        limit: int = 1000) -> DataFrame:
    """Requests per UTC hour, each captured row standing for its attempts."""
    pages = (page_responses.select("response_id", "attempts", "fetched_at").dropDuplicates(["response_id"])
             .select(utc_hour(F.col("fetched_at")).alias("hour"),
                     F.col("attempts").cast("bigint").alias("_p"), F.lit(0).cast("bigint").alias("_a")))
    assets = (asset_responses.select("download_id", "attempts", "fetched_at").dropDuplicates(["download_id"])
              .select(utc_hour(F.col("fetched_at")).alias("hour"),
                      F.lit(0).cast("bigint").alias("_p"), F.col("attempts").cast("bigint").alias("_a")))
    grouped = pages.unionByName(assets).groupBy("hour").agg(
        F.sum("_p").alias("page_requests"), F.sum("_a").alias("asset_requests"))
    total = F.col("page_requests") + F.col("asset_requests")
    return grouped.select("hour", "page_requests", "asset_requests", total.alias("total"),
                          (total > limit).alias("over_limit"))


def retry_cost_per_run(page_responses: DataFrame, asset_responses: DataFrame,
                       ingest_runs: DataFrame) -> DataFrame:
    """Rows, attempts, extra attempts, exhausted retries, throttling and
    transport errors per run, page answers and downloads together."""
    cols = ["run_id", "attempts", "error", "status"]
    rows = (page_responses.select("response_id", *cols).dropDuplicates(["response_id"]).select(*cols)
            .unionByName(asset_responses.select("download_id", *cols)
                         .dropDuplicates(["download_id"]).select(*cols)))
    agg = rows.groupBy("run_id").agg(
        F.count("*").alias("rows"), F.sum("attempts").cast("bigint").alias("attempts"),
        F.count_if(F.col("error") == outcomes.RETRIES_EXHAUSTED).alias("retries_exhausted"),
        F.count_if(outcomes.is_throttled(F.col("status"))).alias("throttled"),
        F.count_if(F.col("error") == outcomes.TRANSPORT_ERROR).alias("transport_errors"))
    joined = ingest_runs.select("run_id").join(agg, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    z = {c: F.coalesce(F.col(c), zero) for c in
         ["rows", "attempts", "retries_exhausted", "throttled", "transport_errors"]}
    return joined.select("run_id", z["rows"].alias("rows"), z["attempts"].alias("attempts"),
                         (z["attempts"] - z["rows"]).alias("extra_attempts"),
                         z["retries_exhausted"].alias("retries_exhausted"),
                         z["throttled"].alias("throttled"),
                         z["transport_errors"].alias("transport_errors"))
