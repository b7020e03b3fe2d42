"""Operators on captured search-API answers (``page_responses``).

Captured rows can arrive twice; rows that share a ``response_id`` are whole
copies.  Per-row work (outcome, body parsing) runs before any de-duplication
so that only narrow columns cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions import envelope as env
from pagemill.functions import outcomes

ANSWER_COLUMNS = ["response_id", "run_id", "search_id", "page_id", "page_size",
                  "request_url", "status", "error", "attempts", "fetched_at"]


def with_outcome(page_responses: DataFrame) -> DataFrame:
    return page_responses.withColumn(
        "outcome", outcomes.page_outcome(F.col("status"), F.col("body"), F.col("error")))


def classify_page_responses(page_responses: DataFrame) -> DataFrame:
    """One row per distinct response, probes included, with its outcome."""
    return (with_outcome(page_responses)
            .select("response_id", "run_id", "page_id", "status", "outcome")
            .dropDuplicates(["response_id"]))


def answers(page_responses: DataFrame) -> DataFrame:
    """One narrow row per distinct response: its ids, outcome and, for ok
    answers, whether the body is a readable envelope, its reported total and
    its ``next`` link.  The body itself never crosses the shuffle."""
    parsed = with_outcome(page_responses).withColumn(
        "_env", F.when(F.col("outcome") == outcomes.OK, env.body_variant(F.col("body"))))
    is_ok = F.col("outcome") == outcomes.OK
    return (parsed.select(
        *ANSWER_COLUMNS, "outcome",
        F.when(is_ok, env.envelope_problem(F.col("_env"))).alias("envelope_problem"),
        (is_ok & env.envelope_problem(F.col("_env")).isNull()).alias("readable"),
        F.when(is_ok, env.total_hits(F.col("_env"))).alias("total_hits"),
        F.when(is_ok, env.next_link(F.col("_env"))).alias("next_href"),
        F.when(is_ok, F.size(env.items(F.col("_env")))).alias("n_items"),
        F.octet_length("body").cast("bigint").alias("size"),
    ).dropDuplicates(["response_id"]))


def skip_failed_pages(page_responses: DataFrame) -> DataFrame:
    """Pages answered ok, bytes unchanged.  End-of-results and API errors
    drop silently; transport failures are listed by :func:`failed_pages`."""
    ok = with_outcome(page_responses.where(F.col("page_id").isNotNull() & (F.col("status") == 200)))
    return (ok.where(F.col("outcome") == outcomes.OK)
            .select("response_id", "run_id", "page_id", "body")
            .dropDuplicates(["response_id"]))


def failed_pages(page_responses: DataFrame) -> DataFrame:
    """Page answers whose retries ran out or whose transport failed; the
    source job treats these as fatal, so they are reported, not dropped."""
    return (with_outcome(page_responses.where(F.col("page_id").isNotNull()))
            .where(F.col("outcome").isin(*outcomes.TRANSPORT_ERRORS))
            .select("response_id", "run_id", "page_id", "status", "error", "attempts", "fetched_at")
            .dropDuplicates(["response_id"]))


def quarantine_malformed_pages(page_responses: DataFrame) -> DataFrame:
    """Ok answers (probes included) whose body is not a readable envelope:
    ``not_json`` when not UTF-8 JSON, ``no_items`` when items is not an array."""
    ok = with_outcome(page_responses.where(F.col("status") == 200)).where(
        F.col("outcome") == outcomes.OK)
    return (ok.withColumn("_env", env.body_variant(F.col("body"))).select(
        "response_id", "run_id", "page_id",
        env.envelope_problem(F.col("_env")).alias("reason"),
        F.octet_length("body").cast("bigint").alias("size"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["response_id"]))


def exploded_items(page_responses: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per element of ``collection.items`` of every ok page answer
    (probes excluded), not yet de-duplicated: response columns, ``hit_index``
    from 0 and the element as a VARIANT ``item``."""
    extra = extra or []
    ok = with_outcome(page_responses.where(F.col("page_id").isNotNull() & (F.col("status") == 200)))
    return (ok.where(F.col("outcome") == outcomes.OK)
            .select("response_id", "run_id", "page_id", *extra,
                    env.items(env.body_variant(F.col("body"))).alias("_items"))
            .select("response_id", "run_id", "page_id", *extra,
                    F.posexplode("_items").alias("hit_index", "item")))


def explode_page_hits(page_responses: DataFrame) -> DataFrame:
    """Each ok page flattened to one row per hit, the hit kept as JSON text."""
    return (exploded_items(page_responses)
            .select("response_id", "run_id", "page_id", "hit_index",
                    F.to_json("item").alias("item_json"))
            .dropDuplicates(["response_id", "hit_index"]))


def latest_page_answers(answers_df: DataFrame) -> DataFrame:
    """The answer of every (run, page): its latest distinct response by
    ``fetched_at``, ties to the larger ``response_id``.  A partial aggregate,
    so a page captured many times never lands whole in one task."""
    order = F.struct("fetched_at", "response_id")
    cols = [c for c in answers_df.columns if c not in ("run_id", "page_id")]
    return (answers_df.where(F.col("page_id").isNotNull())
            .groupBy("run_id", "page_id")
            .agg(F.max_by(F.struct(*cols), order).alias("_a"))
            .select("run_id", "page_id", "_a.*"))


def latest_probes(answers_df: DataFrame) -> DataFrame:
    """Each run's probe (the request sent without a page): its latest distinct
    response by ``fetched_at``, ties to the larger ``response_id``."""
    order = F.struct("fetched_at", "response_id")
    cols = [c for c in answers_df.columns if c != "run_id"]
    return (answers_df.where(F.col("page_id").isNull())
            .groupBy("run_id")
            .agg(F.max_by(F.struct(*cols), order).alias("_a"))
            .select("run_id", "_a.*"))
