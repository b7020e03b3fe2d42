"""Operators that parse exploded search hits into typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions import envelope as env
from pagemill.functions import hits as rules
from pagemill.functions import outcomes
from pagemill.functions import urls
from pagemill.operators import responses

PARSED_COLUMNS = ["item_id", "title", "description", "date_created", "image_href",
                  "original_image_file_name", "image_file_extension"]


def parsed_item_rows(page_responses: DataFrame, extra: list[str] | None = None,
                     keep_item: bool = False) -> DataFrame:
    """Every hit of every ok page answer (probes excluded), parsed, with the
    response columns; not yet de-duplicated."""
    extra = extra or []
    ok = responses.with_outcome(page_responses.where(F.col("page_id").isNotNull() & (F.col("status") == 200)))
    exploded = (ok.where(F.col("outcome") == outcomes.OK)
                .select("response_id", "run_id", "page_id", *extra,
                        F.posexplode(env.items(env.body_variant(F.col("body")))).alias("hit_index", "item")))
    return rules.with_parsed_hit(exploded, "item", keep_item)


def hit_rows(page_responses: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every hit of every distinct ok page answer, well formed or not, with
    ``reason`` null for well-formed hits.  Extra response columns are kept."""
    return parsed_item_rows(page_responses, extra).dropDuplicates(["response_id", "hit_index"])


def parsed_hits(page_responses: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Well-formed hits of every distinct readable ok page answer, with the
    response's ``run_id``, ``page_id`` and any extra response columns."""
    extra = extra or []
    return (hit_rows(page_responses, extra)
            .where(F.col("reason").isNull())
            .select("response_id", "run_id", "page_id", *extra, "hit_index", *PARSED_COLUMNS))


def parse_search_hits(page_responses: DataFrame) -> DataFrame:
    """Typed hit records of every readable ok page; malformed hits give no row."""
    return parsed_hits(page_responses).select("response_id", "hit_index", *PARSED_COLUMNS)


def quarantine_malformed_hits(page_responses: DataFrame) -> DataFrame:
    """Every hit the parser rejects, with the first rule it breaks."""
    return (hit_rows(page_responses)
            .where(F.col("reason").isNotNull())
            .select("response_id", "run_id", "page_id", "hit_index",
                    F.col("string_item_id").alias("item_id"), "reason"))


def quarantined_hits_with_json(page_responses: DataFrame) -> DataFrame:
    """Rejected hits with their raw JSON, the shape written to a quarantine table."""
    return (parsed_item_rows(page_responses, keep_item=True)
            .where(F.col("reason").isNotNull())
            .select("response_id", "run_id", "page_id", "hit_index", F.col("string_item_id").alias("item_id"),
                    "reason", F.to_json("item").alias("item_json"))
            .dropDuplicates(["response_id", "hit_index"]))


def assign_object_urls(parsed: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Add ``image_s3_url`` = run root + ``/images/`` + id + extension.

    ``parsed`` needs ``run_id``, ``item_id`` and ``image_file_extension``.
    The runs table is joined by key; Spark broadcasts it only when its
    measured size is under the broadcast threshold."""
    roots = ingest_runs.select("run_id", "target_root")
    return (parsed.join(roots, "run_id", "left")
            .withColumn("image_s3_url", urls.object_url(
                F.col("target_root"), F.col("item_id"), F.col("image_file_extension")))
            .drop("target_root"))
