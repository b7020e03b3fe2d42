"""Reference SQL (DuckDB) for the report of :func:`pagemill.plans.ingest.ingest_search_dataset`."""

from pagemill.plans.assets_sql import BYTES_ONLY, OBJECTS_ONLY
from pagemill.plans.sql_fragments import (ANSWERS, HITS_ONLY, PROBE_TOTALS_ONLY, RECORDS_ONLY,
                                          SAMPLED_ONLY)

INGEST_SEARCH_DATASET = f"""
WITH {ANSWERS},
{PROBE_TOTALS_ONLY},
{SAMPLED_ONLY},
{HITS_ONLY},
{RECORDS_ONLY},
{BYTES_ONLY},
{OBJECTS_ONLY},
page_counts AS (
  SELECT run_id,
    count(*) FILTER (WHERE outcome = 'ok' AND readable) AS pages_ok,
    count(*) FILTER (WHERE outcome IN ('exhausted', 'api_error')) AS pages_skipped,
    count(*) FILTER (WHERE outcome IN ('retries_exhausted', 'transport_error')
                     OR (outcome = 'ok' AND NOT readable)) AS pages_failed
  FROM latest_answer GROUP BY run_id),
planned_n AS (SELECT run_id, count(*) AS n FROM sampled GROUP BY run_id),
missing_n AS (SELECT s.run_id, count(*) AS n FROM sampled s LEFT JOIN latest_answer l USING (run_id, page_id)
              WHERE l.run_id IS NULL GROUP BY s.run_id),
hits_n AS (SELECT run_id, count(*) AS n FROM records GROUP BY run_id),
object_n AS (SELECT run_id, count(*) FILTER (WHERE coalesce(size, 0) > 0) AS stored,
                    count(*) FILTER (WHERE coalesce(size, 0) = 0) AS empty
             FROM objects WHERE valid GROUP BY run_id),
failed_n AS (SELECT r.run_id, count(*) AS n
             FROM (SELECT DISTINCT run_id, image_s3_url FROM records WHERE image_s3_url IS NOT NULL) r
             WHERE NOT EXISTS (SELECT 1 FROM objects o WHERE o.valid AND o.run_id = r.run_id
                               AND o.s3_url = r.image_s3_url)
             GROUP BY r.run_id),
bad_n AS (SELECT h.run_id, count(*) AS n FROM hits h
          JOIN latest_answer a ON a.response_id = h.response_id AND a.outcome = 'ok' AND a.readable
          WHERE h.reason IS NOT NULL GROUP BY h.run_id)
SELECT r.run_id,
  coalesce(p.n, 0) AS pages_planned, coalesce(c.pages_ok, 0) AS pages_ok,
  coalesce(c.pages_skipped, 0) AS pages_skipped, coalesce(c.pages_failed, 0) AS pages_failed,
  coalesce(m.n, 0) AS pages_missing, coalesce(h.n, 0) AS hits,
  coalesce(o.stored, 0) AS objects_stored, coalesce(o.empty, 0) AS objects_empty,
  coalesce(f.n, 0) AS objects_failed, coalesce(b.n, 0) AS bad_hits
FROM ingest_runs r
LEFT JOIN planned_n p USING (run_id) LEFT JOIN page_counts c USING (run_id) LEFT JOIN missing_n m USING (run_id)
LEFT JOIN hits_n h USING (run_id) LEFT JOIN object_n o USING (run_id) LEFT JOIN failed_n f USING (run_id)
LEFT JOIN bad_n b USING (run_id)"""
