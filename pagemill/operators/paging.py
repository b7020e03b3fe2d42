"""Planning the requests of a run: probe totals, result pages, sampling,
request URLs, request budgets and resumption.

Page lists are generated in bounded chunks so that a run whose reported
total is huge never materialises one giant array in a single task, and the
budget computations use closed forms instead of enumerating pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions import outcomes
from pagemill.functions import urls
from pagemill.operators import responses
from pagemill.session import stage, stage_table

DEFAULT_SEARCH_BASE = "https://api.imgarchive.example/search"
# Rate limit the search API states, in requests per hour.
REQUESTS_PER_HOUR_LIMIT = 1000
PAGE_CHUNK = 4096

MISSING = "missing"
UNREADABLE = "unreadable"


def probe_search_totals(ingest_runs: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Each run's reported total from its latest probe answer.

    ``probe_outcome`` is ``missing`` without a probe, ``unreadable`` for an
    ok probe without an integer total, else the probe's outcome."""
    probes = responses.latest_probes(
        responses.answers(page_responses.where(F.col("page_id").isNull())))
    joined = ingest_runs.select("run_id", "search_id", "page_size", "sampling_factor").join(
        probes.select("run_id", "outcome", F.col("total_hits").alias("_total")), "run_id", "left")
    probe_outcome = (
        F.when(F.col("outcome").isNull(), F.lit(MISSING))
        .when((F.col("outcome") == outcomes.OK) & F.col("_total").isNull(), F.lit(UNREADABLE))
        .otherwise(F.col("outcome")))
    return joined.select(
        "run_id", "search_id", "page_size", "sampling_factor",
        F.when(probe_outcome == outcomes.OK, F.col("_total")).alias("total_hits"),
        probe_outcome.alias("probe_outcome"))


def page_count(total_hits: Column, page_size: Column) -> Column:
    """Pages implied by a total: ``total // page_size + 1``, so an exact
    multiple gets one extra page, as the source computes it."""
    return F.floor(total_hits / page_size).cast("bigint") + F.lit(1)


def _explode_progression(df: DataFrame, count: Column, first: Column, step: Column,
                         name: str) -> DataFrame:
    """Add column ``name`` = first, first+step, ... (``count`` values), one row
    each.  Values are generated in chunks of ``PAGE_CHUNK`` spread over tasks."""
    # Chunk rows are few and small; spreading them by (run, chunk) lets a run
    # with a huge reported total generate its pages in many tasks.
    chunks = (df.withColumn("_n", count)
              .where(F.col("_n") > 0)
              .withColumn("_chunk", F.explode(F.sequence(
                  F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / PAGE_CHUNK).cast("bigint"))))
              .repartition("run_id", "_chunk"))
    start = F.col("_chunk") * PAGE_CHUNK
    stop = F.least(F.col("_n"), start + PAGE_CHUNK) - 1
    return (chunks
            .withColumn("_j", F.explode(F.sequence(start, stop)))
            .withColumn(name, first + F.col("_j") * step)
            .drop("_n", "_chunk", "_j"))


def plan_result_pages(probe_totals: DataFrame) -> DataFrame:
    """Every page a run must request, 1 .. ``total // page_size + 1``."""
    usable = probe_totals.where(F.col("total_hits").isNotNull() & (F.col("page_size") >= 1))
    pages = _explode_progression(
        usable, page_count(F.col("total_hits"), F.col("page_size")),
        F.lit(1).cast("bigint"), F.lit(1).cast("bigint"), "page_id")
    return pages.select("run_id", "page_id", "page_size")


def sample_result_pages(planned: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Keep pages 1, 1+k, 1+2k, ...: whole pages, deterministic, never rows."""
    k = F.col("sampling_factor")
    return (planned.join(ingest_runs.select("run_id", "sampling_factor"), "run_id")
            .where((k >= 1) & (F.pmod(F.col("page_id") - 1, k) == 0))
            .select("run_id", "page_id", "page_size", "sampling_factor"))


def sampled_pages(probe_totals: DataFrame) -> DataFrame:
    """The sampled pages of every usable run, generated directly as the
    progression 1, 1+k, ... (same rows as planning then sampling)."""
    usable = probe_totals.where(F.col("total_hits").isNotNull() & (F.col("page_size") >= 1)
                                & (F.col("sampling_factor") >= 1))
    n = page_count(F.col("total_hits"), F.col("page_size"))
    k = F.col("sampling_factor").cast("bigint")
    pages = _explode_progression(usable, F.floor((n - 1) / k).cast("bigint") + 1,
                                 F.lit(1).cast("bigint"), k, "page_id")
    return pages.select("run_id", "page_id", "page_size", "sampling_factor")


def _budget_terms(total: Column, size: Column, k: Column) -> tuple[Column, Column]:
    """(sampled pages, hits on them) for total T, page size s, factor k.

    With q = T // s and r = T % s, pages 1..q are full and page q+1 holds r
    hits.  Sampled full pages: (q-1)//k + 1 when q >= 1; the partial page is
    sampled when q % k == 0."""
    q = F.floor(total / size).cast("bigint")
    r = total - q * size
    pages = F.floor(q / k).cast("bigint") + 1
    full = F.when(q >= 1, F.floor((q - 1) / k).cast("bigint") + 1).otherwise(F.lit(0).cast("bigint"))
    partial = F.when(F.pmod(q, k) == 0, r).otherwise(F.lit(0).cast("bigint"))
    return pages, full * size + partial


def requests_for(total: Column, size: Column, k: Column) -> Column:
    """Requests of a run: the probe, one per sampled page, one download per hit."""
    pages, hits = _budget_terms(total, size, k)
    return 1 + pages + hits


def request_budget_per_run(probe_totals: DataFrame) -> DataFrame:
    usable = probe_totals.where(F.col("total_hits").isNotNull() & (F.col("page_size") >= 1)
                                & (F.col("sampling_factor") >= 1))
    pages, hits = _budget_terms(F.col("total_hits"), F.col("page_size").cast("bigint"),
                                F.col("sampling_factor").cast("bigint"))
    return usable.select(
        "run_id", pages.alias("pages"), hits.alias("hits"),
        (1 + pages + hits).alias("requests"),
        ((1 + pages + hits) / F.lit(float(REQUESTS_PER_HOUR_LIMIT))).alias("hours"))


def schedule_requests_by_hour(probe_totals: DataFrame, ingest_runs: DataFrame,
                              limit: int = REQUESTS_PER_HOUR_LIMIT) -> DataFrame:
    """The hours in which each sampled page and its downloads are requested
    when all runs share one queue of ``limit`` requests an hour.

    Runs queue by start, and a run's pages in order, each followed by its
    downloads.  All pages before a sampled one are full, so its place within
    the run is a product.  The place of a run is a running total over runs,
    taken over days first and then within each day, so no task sorts all runs."""
    usable = probe_totals.where((F.col("total_hits") >= 0) & (F.col("page_size") >= 1)
                                & (F.col("sampling_factor") >= 1))
    size, k = F.col("page_size").cast("bigint"), F.col("sampling_factor").cast("bigint")
    pages, hits = _budget_terms(F.col("total_hits"), size, k)
    queue = stage_table(usable.join(ingest_runs.select("run_id", "started_at"), "run_id").select(
        "run_id", "total_hits", "page_size", "sampling_factor", "started_at",
        F.to_date("started_at").alias("_day"), (pages + hits).alias("_n")))
    days = queue.groupBy("_day").agg(F.sum("_n").alias("_of_day"))
    before_day = days.select("_day", (F.sum("_of_day").over(Window.orderBy("_day")) - F.col("_of_day")).alias("_d"))
    within = Window.partitionBy("_day").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    places = (queue.withColumn("_r", F.sum("_n").over(within) - F.col("_n")).join(before_day, "_day")
              .select("run_id", "total_hits", (F.col("_d") + F.col("_r")).alias("_place")))
    before = (F.col("page_id") - 1)
    requests = 1 + F.least(size, F.greatest(F.lit(0).cast("bigint"), F.col("total_hits") - before * size))
    first = F.col("_place") + F.call_function("div", before, k) * (1 + size)
    hour_limit = F.lit(limit).cast("bigint")
    return (sampled_pages(queue).join(places, "run_id")
            .withColumn("requests", requests).withColumn("_first", first)
            .select("run_id", "page_id", "requests",
                    F.call_function("div", "_first", hour_limit).alias("first_hour"),
                    F.call_function("div", F.col("_first") + F.col("requests") - 1, hour_limit).alias("last_hour")))


def choose_sampling_factor(probe_totals: DataFrame, budget: int = REQUESTS_PER_HOUR_LIMIT) -> DataFrame:
    """Smallest factor k >= 1 whose requests fit ``budget``, null when none does.

    Requests are ``g(k) + r * [q % k == 0]`` where ``g`` never grows with k.
    Two fixed 64-step bisections find the smallest k with ``g(k) <= B`` and
    with ``g(k) + r <= B``; between them the answer is the first k that does
    not divide q, and runs of consecutive divisors are far shorter than 64."""
    usable = probe_totals.where(F.col("total_hits").isNotNull() & (F.col("page_size") >= 1))
    t = F.col("total_hits")
    s = F.col("page_size").cast("bigint")
    q = F.floor(t / s).cast("bigint")
    r = t - q * s
    top = F.greatest(q, F.lit(1).cast("bigint")) + 1
    b = F.lit(budget).cast("bigint")

    def g(k: Column) -> Column:
        full = F.when(q >= 1, F.floor((q - 1) / k).cast("bigint") + 1).otherwise(F.lit(0).cast("bigint"))
        return 1 + F.floor(q / k).cast("bigint") + 1 + full * s

    def smallest(extra: Column) -> Column:
        start = F.struct(F.lit(1).cast("bigint").alias("lo"), top.alias("hi"))
        def step(acc, _):
            mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("bigint")
            fits = g(mid) + extra <= b
            return F.when(acc["lo"] >= acc["hi"], acc).when(
                fits, F.struct(acc["lo"].alias("lo"), mid.alias("hi"))).otherwise(
                F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi")))
        found = F.aggregate(F.sequence(F.lit(1), F.lit(64)), start, step)["hi"]
        return F.when(g(found) + extra <= b, found)

    # Each bisection is computed once, as a column, and only referenced after.
    bounds = usable.select("run_id", "total_hits", "page_size",
                           q.alias("_q"), r.alias("_r"), top.alias("_top"),
                           smallest(F.lit(0).cast("bigint")).alias("_k0"), smallest(r).alias("_k1"))
    k0, k1, qc, rc = F.col("_k0"), F.col("_k1"), F.col("_q"), F.col("_r")
    limit = F.coalesce(k1, F.col("_top") + 1)
    window = F.sequence(k0, F.greatest(k0, F.least(k0 + 63, limit - 1)))
    candidates = F.filter(window, lambda k: (k < limit) & ((rc == 0) | (F.pmod(qc, k) != 0)))
    factor = F.when(k0.isNotNull(), F.coalesce(F.get(candidates, 0), k1))
    chosen = bounds.select("run_id", "total_hits", "page_size", factor.alias("_k"))
    return chosen.select(
        "run_id", F.col("_k").cast("int").alias("factor"),
        F.when(F.col("_k").isNotNull(), requests_for(
            F.col("total_hits"), F.col("page_size").cast("bigint"), F.col("_k"))).alias("requests"))


def search_url(base: Column, q: Column, media_type: Column, page_id: Column, page_size: Column) -> Column:
    """``base?q=..&media_type=..&page=..&page_size=..``; the probe (null page)
    leaves out ``page`` and a null media type leaves out its parameter."""
    return F.concat(
        base, F.lit("?q="), urls.form_encode(q),
        F.coalesce(F.concat(F.lit("&media_type="), urls.form_encode(media_type)), F.lit("")),
        F.coalesce(F.concat(F.lit("&page="), page_id.cast("string")), F.lit("")),
        F.lit("&page_size="), page_size.cast("string"))


def build_search_request_urls(sampled: DataFrame, ingest_runs: DataFrame, searches: DataFrame,
                              base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """URL of each run's probe (page_id null) and of each sampled page."""
    runs = ingest_runs.select("run_id", "search_id", "page_size").join(
        searches.select("search_id", "q", "media_type"), "search_id")
    probes = runs.select("run_id", F.lit(None).cast("bigint").alias("page_id"), "q", "media_type", "page_size")
    pages = sampled.select("run_id", "page_id").join(
        runs.select("run_id", "q", "media_type", "page_size"), "run_id")
    both = probes.unionByName(pages.select("run_id", "page_id", "q", "media_type", "page_size"))
    return both.select("run_id", "page_id", search_url(
        F.lit(base), F.col("q"), F.col("media_type"), F.col("page_id"), F.col("page_size")).alias("url"))


UNFINISHED_STATES = ("stopped", "running", "failed")
PROBE_PENDING = "probe"


def pending_pages(planned: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Planned pages that still need a request, with the reason: no answer,
    an unreadable one, or a request that failed on the way."""
    latest = responses.latest_page_answers(responses.answers(
        page_responses.where(F.col("page_id").isNotNull())))
    done = (F.col("outcome").isin(outcomes.EXHAUSTED, outcomes.API_ERROR)
            | ((F.col("outcome") == outcomes.OK) & F.col("readable")))
    return (planned.select("run_id", "page_id")
            .join(latest.select("run_id", "page_id", "outcome", "readable"), ["run_id", "page_id"], "left")
            .where(~F.coalesce(done, F.lit(False)))
            .select("run_id", "page_id", page_result(F.col("outcome"), F.col("readable")).alias("reason")))


def page_result(outcome: Column, readable: Column) -> Column:
    """The outcome of a planned page: ``missing`` without an answer,
    ``unreadable`` for an ok answer that is no page, else the answer's own."""
    return (F.when(outcome.isNull(), F.lit(MISSING))
            .when((outcome == outcomes.OK) & ~readable, F.lit(UNREADABLE))
            .otherwise(outcome))


def resume_stopped_run(ingest_runs: DataFrame, page_responses: DataFrame, searches: DataFrame,
                       base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """Sampled pages of unfinished runs that still need a request, with the
    reason and URL; pages already answered for good never appear."""
    unfinished = ingest_runs.where(F.col("state").isin(*UNFINISHED_STATES))
    started = page_responses.join(unfinished.select("run_id"), "run_id", "left_semi")
    totals = stage(probe_search_totals(unfinished, started))
    pending = pending_pages(sampled_pages(totals), started)
    probes = (totals.where(F.col("probe_outcome") != outcomes.OK)
              .select("run_id", F.lit(None).cast("bigint").alias("page_id"),
                      F.lit(PROBE_PENDING).alias("reason")))
    runs = unfinished.select("run_id", "search_id", "page_size").join(
        searches.select("search_id", "q", "media_type"), "search_id", "left")
    return (pending.unionByName(probes).join(runs, "run_id", "left")
            .select("run_id", "page_id", "reason", search_url(
                F.lit(base), F.col("q"), F.col("media_type"), F.col("page_id"),
                F.col("page_size")).alias("url")))


VALIDATION_FACTOR = "factor"
VALIDATION_PAGE_SIZE = "page_size"
VALIDATION_SEARCH = "search"
VALIDATION_ROOT = "root"


def validate_run_settings(ingest_runs: DataFrame, searches: DataFrame) -> DataFrame:
    """One row per run and broken rule: a factor or page size below 1, an
    unknown search, or a root under which no valid object URL can be made."""
    known = searches.select("search_id", F.lit(True).alias("_known")).dropDuplicates(["search_id"])
    probe_url = F.concat(F.col("target_root"), F.lit("/images/x"))
    bad_root = ~urls.object_url_valid(probe_url) | F.coalesce(
        urls.object_bucket(probe_url) == F.lit(""), F.lit(True))
    checked = ingest_runs.join(known, "search_id", "left").select(
        "run_id", F.array_compact(F.array(
            F.when(F.coalesce(F.col("sampling_factor") < 1, F.lit(False)), F.lit(VALIDATION_FACTOR)),
            F.when(F.coalesce(F.col("page_size") < 1, F.lit(False)), F.lit(VALIDATION_PAGE_SIZE)),
            F.when(F.col("_known").isNull(), F.lit(VALIDATION_SEARCH)),
            F.when(bad_root, F.lit(VALIDATION_ROOT)))).alias("_rules"))
    return checked.select("run_id", F.explode("_rules").alias("rule"))
