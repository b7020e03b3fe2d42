"""Reference SQL (DuckDB) for the jobs in :mod:`pagemill.plans.paging`."""

from pagemill.plans.sql_fragments import PROBE_TOTALS, SAMPLED, split_columns

PROBE_SEARCH_TOTALS = f"""
WITH {PROBE_TOTALS}
SELECT * FROM probe_totals"""

PLAN_RESULT_PAGES = f"""
WITH {SAMPLED}
SELECT run_id, page_id, page_size FROM planned"""

SAMPLE_RESULT_PAGES = f"""
WITH {SAMPLED}
SELECT * FROM sampled"""

_FORM_ENCODE_QUERY = "url_encode"


def _enc(expr: str) -> str:
    # DuckDB's url_encode leaves letters, digits and -_.~ alone and escapes
    # every other byte as %XX; form encoding turns an escaped blank into '+'.
    return f"replace(url_encode({expr}), '%20', '+')"


BUILD_SEARCH_REQUEST_URLS = f"""
WITH {SAMPLED},
runs AS (SELECT r.run_id, r.page_size, s.q, s.media_type FROM ingest_runs r JOIN searches s USING (search_id)),
req AS (SELECT run_id, CAST(NULL AS BIGINT) AS page_id FROM runs
        UNION ALL SELECT run_id, page_id FROM sampled)
SELECT req.run_id, req.page_id,
  'https://api.imgarchive.example/search?q=' || {_enc('runs.q')}
  || coalesce('&media_type=' || {_enc('runs.media_type')}, '')
  || coalesce('&page=' || CAST(req.page_id AS VARCHAR), '')
  || '&page_size=' || CAST(runs.page_size AS VARCHAR) AS url
FROM req JOIN runs USING (run_id)"""

REQUEST_BUDGET_PER_RUN = f"""
WITH {SAMPLED},
per_page AS (
  SELECT s.run_id, least(s.page_size, greatest(0, t.total_hits - (s.page_id - 1) * s.page_size)) AS hits
  FROM sampled s JOIN probe_totals t USING (run_id))
SELECT t.run_id, count(p.run_id) AS pages, CAST(coalesce(sum(p.hits), 0) AS BIGINT) AS hits,
       CAST(1 + count(p.run_id) + coalesce(sum(p.hits), 0) AS BIGINT) AS requests,
       (1 + count(p.run_id) + coalesce(sum(p.hits), 0)) / 1000.0 AS hours
FROM probe_totals t LEFT JOIN per_page p USING (run_id)
WHERE t.total_hits IS NOT NULL AND t.page_size >= 1 AND t.sampling_factor >= 1
GROUP BY t.run_id"""

# Brute force over every factor 1 .. page count + 1.
CHOOSE_SAMPLING_FACTOR = f"""
WITH {PROBE_TOTALS},
usable AS (SELECT run_id, total_hits AS t, page_size AS s, total_hits // page_size + 1 AS n
           FROM probe_totals WHERE total_hits IS NOT NULL AND page_size >= 1),
ks AS (SELECT run_id, t, s, n, unnest(generate_series(1, n + 1)) AS k FROM usable),
pages AS (SELECT run_id, k, t, s, unnest(generate_series(1, n, k)) AS p FROM ks),
cost AS (SELECT run_id, k, 1 + count(*) + sum(least(s, greatest(0, t - (p - 1) * s))) AS requests
         FROM pages GROUP BY run_id, k),
best AS (SELECT run_id, min(k) AS k FROM cost WHERE requests <= 1000 GROUP BY run_id)
SELECT u.run_id, CAST(b.k AS INT) AS factor, CAST(c.requests AS BIGINT) AS requests
FROM usable u LEFT JOIN best b USING (run_id) LEFT JOIN cost c ON c.run_id = u.run_id AND c.k = b.k"""

RESUME_STOPPED_RUN = f"""
WITH {SAMPLED},
latest AS (
  SELECT * FROM (SELECT run_id, page_id, outcome, readable,
         row_number() OVER (PARTITION BY run_id, page_id ORDER BY fetched_at DESC, response_id DESC) AS rn
         FROM answers WHERE page_id IS NOT NULL) WHERE rn = 1),
unfinished AS (SELECT r.run_id, r.page_size, s.q, s.media_type FROM ingest_runs r LEFT JOIN searches s USING (search_id)
               WHERE r.state IN ('stopped', 'running', 'failed')),
pending AS (
  SELECT s.run_id, s.page_id,
    CASE WHEN l.outcome IS NULL THEN 'missing' WHEN l.outcome = 'ok' THEN 'unreadable' ELSE l.outcome END AS reason
  FROM sampled s JOIN unfinished u USING (run_id) LEFT JOIN latest l USING (run_id, page_id)
  WHERE NOT coalesce(l.outcome IN ('exhausted', 'api_error') OR (l.outcome = 'ok' AND l.readable), false)
  UNION ALL
  SELECT t.run_id, NULL, 'probe' FROM probe_totals t JOIN unfinished u USING (run_id) WHERE t.probe_outcome <> 'ok')
SELECT p.run_id, p.page_id, p.reason,
  'https://api.imgarchive.example/search?q=' || replace(url_encode(u.q), '%20', '+')
  || coalesce('&media_type=' || replace(url_encode(u.media_type), '%20', '+'), '')
  || coalesce('&page=' || CAST(p.page_id AS VARCHAR), '')
  || '&page_size=' || CAST(u.page_size AS VARCHAR) AS url
FROM pending p JOIN unfinished u USING (run_id)"""

VALIDATE_RUN_SETTINGS = f"""
WITH r AS (SELECT run_id, sampling_factor, page_size, search_id, {split_columns("target_root || '/images/x'")}
           FROM ingest_runs)
SELECT run_id, 'factor' AS rule FROM r WHERE sampling_factor < 1
UNION ALL SELECT run_id, 'page_size' FROM r WHERE page_size < 1
UNION ALL SELECT run_id, 'search' FROM r WHERE search_id IS NULL OR search_id NOT IN (SELECT search_id FROM searches WHERE search_id IS NOT NULL)
UNION ALL SELECT run_id, 'root' FROM r WHERE NOT valid OR bucket = ''"""

TOTAL_HITS_DRIFT = f"""
WITH {PROBE_TOTALS},
latest AS (
  SELECT * FROM (SELECT run_id, page_id, readable, txt,
         row_number() OVER (PARTITION BY run_id, page_id ORDER BY fetched_at DESC, response_id DESC) AS rn
         FROM answers WHERE page_id IS NOT NULL) WHERE rn = 1),
seen AS (SELECT run_id, sum(json_array_length(txt, '$.collection.items')) AS n FROM latest WHERE readable GROUP BY run_id)
SELECT t.run_id, t.total_hits, CAST(coalesce(s.n, 0) AS BIGINT) AS hits_seen,
       CAST(coalesce(s.n, 0) - t.total_hits AS BIGINT) AS drift
FROM probe_totals t JOIN ingest_runs r USING (run_id) LEFT JOIN seen s USING (run_id)
WHERE r.state = 'succeeded' AND r.sampling_factor = 1 AND t.total_hits IS NOT NULL"""

DEDUPE_SEARCH_REQUESTS = r"""
WITH n AS (SELECT search_id, created_at,
                  lower(regexp_replace(q, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS q_norm,
                  lower(media_type) AS media_type_norm FROM searches)
SELECT q_norm, media_type_norm, list_sort(list(search_id)) AS search_ids,
       arg_min(search_id, (created_at, search_id)) AS first_search_id
FROM n GROUP BY q_norm, media_type_norm HAVING count(*) >= 2"""

SCHEDULE_REQUESTS_BY_HOUR = f"""
WITH {SAMPLED},
queue AS (
  SELECT s.run_id, s.page_id, r.started_at,
         1 + least(s.page_size, greatest(0, t.total_hits - (s.page_id - 1) * s.page_size)) AS requests
  FROM sampled s JOIN probe_totals t USING (run_id) JOIN ingest_runs r USING (run_id)),
placed AS (SELECT *, CAST(sum(requests) OVER (ORDER BY started_at, run_id, page_id
                                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS upto FROM queue)
SELECT run_id, page_id, requests, (upto - requests) // 1000 AS first_hour, (upto - 1) // 1000 AS last_hour
FROM placed"""

WALK_NEXT_LINKS_VS_PLAN = f"""
WITH RECURSIVE {SAMPLED},
linked AS (
  SELECT run_id, response_id, page_id, request_url, fetched_at,
         CASE WHEN outcome = 'ok' AND readable THEN json_extract_string(
           list_filter(json_extract(txt, '$.collection.links[*]'),
                       lambda l: json_extract_string(l, '$.rel') = 'next')[1], '$.href') END AS href
  FROM answers),
by_url AS (SELECT run_id, request_url, arg_max(response_id, (fetched_at, response_id)) AS response_id
           FROM linked GROUP BY run_id, request_url),
walk AS (
  SELECT l.run_id, l.response_id, l.page_id, l.href FROM linked l JOIN probe p USING (response_id)
  UNION
  SELECT l.run_id, l.response_id, l.page_id, l.href
  FROM walk w JOIN by_url u ON u.run_id = w.run_id AND u.request_url = w.href
  JOIN linked l ON l.response_id = u.response_id),
chain AS (
  SELECT run_id, coalesce(page_id, 1) AS page_id FROM walk
  UNION
  SELECT run_id, CAST(regexp_extract(href, '[?&]page=([0-9]+)(&|#|$)', 1) AS BIGINT) FROM walk
  WHERE regexp_matches(href, '[?&]page=([0-9]+)(&|#|$)')
    AND NOT EXISTS (SELECT 1 FROM by_url u WHERE u.run_id = walk.run_id AND u.request_url = walk.href))
SELECT run_id, page_id, CASE WHEN s.run_id IS NULL THEN 'chain_only' ELSE 'plan_only' END AS side
FROM chain c FULL JOIN (SELECT run_id, page_id FROM sampled) s USING (run_id, page_id)
WHERE (s.run_id IS NULL OR c.run_id IS NULL) AND run_id IN (SELECT run_id FROM sampled)"""
