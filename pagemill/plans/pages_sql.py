"""Reference SQL (DuckDB) for the jobs in :mod:`pagemill.plans.pages`."""

from pagemill.plans.sql_fragments import ANSWERS, PAGE_OUTCOME

CLASSIFY_PAGE_RESPONSES = f"""
SELECT DISTINCT response_id, run_id, page_id, status, {PAGE_OUTCOME} AS outcome
FROM page_responses"""

SKIP_FAILED_PAGES = f"""
SELECT DISTINCT response_id, run_id, page_id, body FROM page_responses
WHERE page_id IS NOT NULL AND {PAGE_OUTCOME} = 'ok'"""

QUARANTINE_MALFORMED_PAGES = f"""
WITH {ANSWERS}
SELECT response_id, run_id, page_id,
  CASE WHEN txt IS NULL THEN 'not_json' ELSE 'no_items' END AS reason,
  CAST(octet_length(body) AS BIGINT) AS size
FROM answers WHERE outcome = 'ok' AND NOT readable"""

EXPLODE_PAGE_HITS = f"""
WITH {ANSWERS}
SELECT response_id, run_id, page_id, k AS hit_index,
       CAST(json_extract(txt, '$.collection.items[*]')[k + 1] AS VARCHAR) AS item_json
FROM answers, range(CAST(CASE WHEN readable AND page_id IS NOT NULL
                              THEN json_array_length(txt, '$.collection.items') ELSE 0 END AS BIGINT)) AS r(k)"""

PAGE_OUTCOME_SUMMARY = f"""
SELECT run_id, outcome, count(DISTINCT response_id) AS pages
FROM (SELECT response_id, run_id, page_id, {PAGE_OUTCOME} AS outcome FROM page_responses)
WHERE page_id IS NOT NULL GROUP BY run_id, outcome"""

EXHAUSTED_DEPTH_PER_SEARCH = f"""
WITH c AS (SELECT DISTINCT response_id, search_id, page_size, page_id, {PAGE_OUTCOME} AS outcome
           FROM page_responses WHERE page_id IS NOT NULL)
SELECT search_id, page_size,
       min(page_id) FILTER (WHERE outcome = 'exhausted') AS first_exhausted_page,
       max(page_id) FILTER (WHERE outcome = 'ok') AS last_ok_page
FROM c GROUP BY search_id, page_size
HAVING count(*) FILTER (WHERE outcome = 'exhausted') > 0"""

HOURLY_REQUEST_LOAD = """
WITH p AS (SELECT DISTINCT response_id, attempts, fetched_at FROM page_responses),
     a AS (SELECT DISTINCT download_id, attempts, fetched_at FROM asset_responses),
     u AS (SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour, attempts AS pr, 0 AS ar FROM p
           UNION ALL
           SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC'), 0, attempts FROM a)
SELECT hour AT TIME ZONE 'UTC' AS hour, CAST(sum(pr) AS BIGINT) AS page_requests,
       CAST(sum(ar) AS BIGINT) AS asset_requests, CAST(sum(pr) + sum(ar) AS BIGINT) AS total,
       sum(pr) + sum(ar) > 1000 AS over_limit
FROM u GROUP BY hour"""

RETRY_COST_PER_RUN = """
WITH u AS (SELECT run_id, attempts, error, status FROM (SELECT DISTINCT response_id, run_id, attempts, error, status FROM page_responses)
           UNION ALL
           SELECT run_id, attempts, error, status FROM (SELECT DISTINCT download_id, run_id, attempts, error, status FROM asset_responses)),
     g AS (SELECT run_id, count(*) AS n, sum(attempts) AS att,
                  count(*) FILTER (WHERE error = 'retries_exhausted') AS rex,
                  count(*) FILTER (WHERE status IN (403, 429)) AS thr,
                  count(*) FILTER (WHERE error = 'transport_error') AS tre
           FROM u GROUP BY run_id)
SELECT r.run_id, coalesce(g.n, 0) AS rows, CAST(coalesce(g.att, 0) AS BIGINT) AS attempts,
       CAST(coalesce(g.att, 0) - coalesce(g.n, 0) AS BIGINT) AS extra_attempts,
       coalesce(g.rex, 0) AS retries_exhausted, coalesce(g.thr, 0) AS throttled,
       coalesce(g.tre, 0) AS transport_errors
FROM ingest_runs r LEFT JOIN g USING (run_id)"""
