"""Operators on captured image downloads (``asset_responses``) and on the
objects a run stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions import content
from pagemill.functions import outcomes
from pagemill.functions import urls
from pagemill.session import stage_table

MISSING = "missing"
NO_URL = "no_url"
INVALID_URL = "invalid_url"


def distinct_downloads(asset_responses: DataFrame, columns: list[str]) -> DataFrame:
    """Selected columns of every distinct download (copies share ``download_id``)."""
    cols = ["download_id", *[c for c in columns if c != "download_id"]]
    return asset_responses.select(*cols).dropDuplicates(["download_id"])


def classify_asset_responses(asset_responses: DataFrame) -> DataFrame:
    """Each distinct download with its outcome, whether the ingestion keeps it
    and its body size (0 without a body)."""
    outcome = outcomes.asset_outcome(F.col("status"), F.col("error"))
    return (asset_responses.select(
        "download_id", "run_id", "item_id", "url",
        outcome.alias("asset_outcome"),
        outcomes.asset_kept(outcome).alias("keep"),
        F.coalesce(content.byte_length(F.col("body")), F.lit(0).cast("bigint")).alias("size"))
        .dropDuplicates(["download_id"]))


def _download_choices(asset_responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For every (run, item): the preferred download overall, and per URL.

    Both are partial aggregates over narrow columns, so an item downloaded
    many times in one run never lands whole in one task."""
    downloads = (asset_responses.where(F.col("item_id").isNotNull())
                 .select("download_id", "run_id", "item_id", "url", "fetched_at"))
    order = F.struct("fetched_at", "download_id")
    by_item = (downloads.groupBy("run_id", "item_id")
               .agg(F.max_by("download_id", order).alias("any_download_id")))
    by_url = (downloads.groupBy("run_id", "item_id", "url")
              .agg(F.max_by("download_id", order).alias("url_download_id")))
    return by_item, by_url


def choose_downloads(records: DataFrame, asset_responses: DataFrame) -> DataFrame:
    """Add ``download_id``: the download of the same run and item id (null
    never matches), preferring a URL equal to ``image_href``, then the latest
    ``fetched_at``, then the larger ``download_id``.

    Records are looked up against one pre-aggregated choice per (run, item)
    and per (run, item, url); no record is ever paired with every download."""
    by_item, by_url = _download_choices(asset_responses)
    return (records
            .join(by_url.withColumnRenamed("url", "image_href"),
                  ["run_id", "item_id", "image_href"], "left")
            .join(by_item, ["run_id", "item_id"], "left")
            .withColumn("download_id", F.coalesce("url_download_id", "any_download_id"))
            .drop("url_download_id", "any_download_id"))


def download_outcomes(asset_responses: DataFrame) -> DataFrame:
    """Outcome of every distinct download, narrow (no body)."""
    return (asset_responses.select(
        "download_id", outcomes.asset_outcome(F.col("status"), F.col("error")).alias("_outcome"))
        .dropDuplicates(["download_id"]))


def ok_bodies(asset_responses: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Bodies of ok downloads only, one per ``download_id``.  Failed and
    throttled downloads never store their bytes (retries that ran out store
    empty bytes), so their bodies are filtered out at the scan and never
    cross a shuffle.

    With ``chosen``, a table staged by :func:`pagemill.session.stage_table`,
    only the downloads it names are kept.  Its size is known, so Spark can
    drop the other bodies before any shuffle."""
    ok = (asset_responses.where(F.col("status") == 200)
          .where(outcomes.asset_outcome(F.col("status"), F.col("error")) == outcomes.OK)
          .select("download_id", F.col("body").alias("_body")))
    if chosen is not None:
        ok = ok.join(chosen.select("download_id"), "download_id", "left_semi")
    return ok.dropDuplicates(["download_id"])


def filled_downloads(asset_responses: DataFrame) -> DataFrame:
    """Ids, URLs and fetch times of the ok downloads that hold bytes, one row each."""
    return (asset_responses.where((F.col("status") == 200) & (F.octet_length("body") > 0))
            .where(outcomes.asset_outcome(F.col("status"), F.col("error")) == outcomes.OK)
            .select("download_id", "url", "fetched_at").dropDuplicates(["download_id"]))


def stored_bytes(outcome, body):
    """Bytes a download stores: its body when ok, empty when retries ran out."""
    return (F.when(outcome == outcomes.OK, body)
            .when(outcome == outcomes.RETRIES_EXHAUSTED, F.lit(bytearray(b""))))


def attach_asset_outcomes(records: DataFrame, asset_responses: DataFrame) -> DataFrame:
    """Add ``download_id`` and ``asset_outcome`` (``missing`` without a
    download) to every record; no bytes move."""
    chosen = choose_downloads(records, asset_responses)
    return (chosen.join(download_outcomes(asset_responses), "download_id", "left")
            .withColumn("asset_outcome", F.when(F.col("download_id").isNull(), F.lit(MISSING))
                        .otherwise(F.col("_outcome")))
            .drop("_outcome"))


def attach_asset_bytes(records: DataFrame, asset_responses: DataFrame) -> DataFrame:
    """Attach to every record its download's outcome and bytes: the body for
    ``ok``, empty bytes when retries ran out, null otherwise (``missing``
    when no download exists)."""
    with_outcomes = attach_asset_outcomes(records, asset_responses)
    return (with_outcomes.join(ok_bodies(asset_responses), "download_id", "left")
            .withColumn("image_bytes", stored_bytes(F.col("asset_outcome"), F.col("_body")))
            .drop("_body"))


def choose_object_records(with_outcomes: DataFrame) -> DataFrame:
    """Per run and object URL, the record with the smallest (page_id,
    hit_index); its download decides the object.  Narrow columns only."""
    order = F.struct(-F.col("page_id"), -F.col("hit_index"))
    return (with_outcomes.where(F.col("image_s3_url").isNotNull())
            .groupBy("run_id", "image_s3_url")
            .agg(F.max_by(F.struct("asset_outcome", "download_id"), order).alias("_c"))
            .select("run_id", "image_s3_url", "_c.*"))


def _stores_object() -> Column:
    return outcomes.asset_kept(F.col("asset_outcome")) & urls.object_url_valid(F.col("image_s3_url"))


def choose_objects(with_outcomes: DataFrame) -> DataFrame:
    """One row per run and object URL that gets an object: the record with
    the smallest (page_id, hit_index) among the run's records with that URL
    decides, and only kept outcomes (ok, or retries ran out, stored empty)
    give an object.  Narrow columns only."""
    url = F.col("image_s3_url")
    return (choose_object_records(with_outcomes).where(_stores_object())
            .select("run_id", url.alias("s3_url"), urls.object_bucket(url).alias("bucket"),
                    urls.object_key(url).alias("key"), "asset_outcome", "download_id"))


def with_object_bytes(chosen: DataFrame, asset_responses: DataFrame) -> DataFrame:
    """Add ``size``, ``sha256`` and ``data`` to chosen objects.  The choice is
    staged first, so bytes move for chosen downloads only."""
    chosen = stage_table(chosen)
    return (chosen.join(ok_bodies(asset_responses, chosen), "download_id", "left")
            .withColumn("data", stored_bytes(F.col("asset_outcome"), F.col("_body")))
            .withColumn("size", content.byte_length(F.col("data")))
            .withColumn("sha256", content.sha256_hex(F.col("data")))
            .drop("_body"))


def store_search_objects(with_outcomes: DataFrame, asset_responses: DataFrame) -> DataFrame:
    """The objects of every run (:func:`choose_objects`) with their bytes."""
    return with_object_bytes(choose_objects(with_outcomes), asset_responses).select(
        "run_id", "s3_url", "bucket", "key", "size", "sha256", "data")


def quarantined_downloads(with_outcomes: DataFrame) -> DataFrame:
    """Records whose run stored no object at their URL, with the reason: no
    URL, an invalid one, or the outcome of the download that decides the
    object.  A record whose own download failed is left out when another
    record of its run stored an object at the same URL."""
    decided = choose_object_records(with_outcomes).select(
        "run_id", "image_s3_url", _stores_object().alias("_stored"), F.col("asset_outcome").alias("_decisive"))
    url = F.col("image_s3_url")
    reason = (F.when(url.isNull(), F.lit(NO_URL))
              .when(~urls.object_url_valid(url), F.lit(INVALID_URL))
              .otherwise(F.col("_decisive")))
    return (with_outcomes.join(decided, ["run_id", "image_s3_url"], "left")
            .where(~F.coalesce("_stored", F.lit(False)))
            .select("run_id", "page_id", "hit_index", "item_id", "image_href", "image_s3_url",
                    reason.alias("reason")))


def duplicate_asset_bodies(asset_responses: DataFrame) -> DataFrame:
    """Bodies downloaded under two or more URLs or item ids.

    Bodies are grouped by their SHA-256, so only 64 hex characters per
    download cross the shuffle, never the bytes."""
    good = (asset_responses
            .where((F.col("status") == 200) & F.col("error").isNull() & (F.octet_length("body") > 0))
            .select("download_id", "item_id", "url",
                    content.sha256_hex(F.col("body")).alias("sha256"),
                    content.byte_length(F.col("body")).alias("size"))
            .dropDuplicates(["download_id"]))
    grouped = good.groupBy("sha256").agg(
        F.max("size").alias("size"), F.count("*").alias("downloads"),
        F.countDistinct("item_id").alias("items"), F.countDistinct("url").alias("urls"))
    return (grouped.where((F.col("urls") >= 2) | (F.col("items") >= 2))
            .select("sha256", "size", "downloads", "items", "urls"))


def content_type_mismatch(asset_responses: DataFrame) -> DataFrame:
    """Ok downloads whose leading bytes contradict the declared content type."""
    good = (asset_responses
            .where((F.col("status") == 200) & F.col("error").isNull() & (F.octet_length("body") > 0))
            .select("download_id", "url", "content_type",
                    content.detected_type(F.col("body")).alias("detected")))
    declared = content.declared_type(F.col("content_type"))
    return (good.where(declared.isNull() | (declared != F.col("detected")))
            .dropDuplicates(["download_id"]))


def asset_host_health(asset_responses: DataFrame) -> DataFrame:
    """Per asset host: downloads, ok, throttled (403/429), other failures."""
    outcome = outcomes.asset_outcome(F.col("status"), F.col("error"))
    rows = (asset_responses.select(
        "download_id", urls.host(F.col("url")).alias("host"),
        (outcome == outcomes.OK).alias("_ok"),
        outcomes.is_throttled(F.col("status")).alias("_throttled"))
        .dropDuplicates(["download_id"]))
    agg = rows.groupBy("host").agg(
        F.count("*").alias("downloads"),
        F.count_if("_ok").alias("ok"),
        F.count_if(~F.col("_ok") & F.col("_throttled")).alias("throttled"),
        F.count_if(~F.col("_ok") & ~F.col("_throttled")).alias("failed"))
    return agg.select("host", "downloads", "ok", "throttled", "failed",
                      (F.col("ok") / F.col("downloads")).alias("ok_share"))


def approx_top_asset_urls(asset_responses: DataFrame, min_share: float = 0.01) -> DataFrame:
    """URLs holding at least ``min_share`` of all distinct downloads, with
    their download counts.  Counts are partial aggregates per URL, so a
    placeholder URL holding a tenth of all rows costs one row per task."""
    per_url = distinct_downloads(asset_responses, ["url"]).groupBy("url").agg(
        F.count("*").alias("downloads"))
    total = per_url.agg(F.sum("downloads")).scalar()
    return (per_url.where(F.col("downloads") >= F.lit(min_share) * total)
            .select("url", F.col("downloads").cast("double").alias("downloads_estimate")))
