"""Reference SQL (DuckDB) for the jobs in :mod:`pagemill.plans.datasets`."""

from pagemill.plans.assets_sql import BYTES_ONLY, OBJECTS_ONLY
from pagemill.plans.sql_fragments import RECORDS, split_columns

STORE_OBJECTS_KEEPING_IMAGES = f"""
WITH {RECORDS},
{BYTES_ONLY},
{OBJECTS_ONLY},
ranked AS (
  SELECT o.*, coalesce(o.size, 0) > 0 AS filled,
         row_number() OVER (PARTITION BY o.bucket, o.key
                            ORDER BY coalesce(o.size, 0) > 0 DESC, r.started_at DESC, o.run_id DESC) AS rn
  FROM objects o JOIN ingest_runs r USING (run_id) WHERE o.valid),
held AS (SELECT DISTINCT bucket, key, size FROM stored_objects WHERE size > 0)
SELECT w.bucket, w.key,
       CASE WHEN w.filled OR h.size IS NULL THEN w.run_id END AS run_id,
       CASE WHEN w.filled THEN w.size ELSE coalesce(h.size, 0) END AS size,
       CASE WHEN w.filled OR h.size IS NULL THEN w.sha256 END AS sha256
FROM ranked w LEFT JOIN held h ON h.bucket = w.bucket AND h.key = w.key WHERE w.rn = 1"""

REPAIR_IMAGE_OBJECTS = f"""
WITH pointers AS (SELECT DISTINCT image_href, {split_columns('image_s3_url')} FROM image_records),
gaps AS (SELECT * FROM pointers p WHERE valid AND NOT EXISTS (
  SELECT 1 FROM stored_objects o WHERE o.bucket = p.bucket AND o.key = p.key AND o.size > 0)),
good AS (SELECT DISTINCT download_id, url, fetched_at, body FROM asset_responses
         WHERE status = 200 AND (error IS NULL OR error NOT IN ('retries_exhausted', 'transport_error'))
           AND octet_length(body) > 0)
SELECT bucket, key, download_id, CAST(octet_length(body) AS BIGINT) AS size, sha256(body) AS sha256
FROM (SELECT g.bucket, g.key, d.download_id, d.body,
             row_number() OVER (PARTITION BY g.bucket, g.key
                                ORDER BY d.fetched_at DESC NULLS LAST, d.download_id DESC NULLS LAST) AS rn
      FROM gaps g LEFT JOIN good d ON d.url = g.image_href)
WHERE rn = 1"""

BUILD_COMBINED_DATASET = f"""
WITH {RECORDS},
{BYTES_ONLY},
snapshot AS (
  SELECT * FROM (SELECT run_id, search_id, started_at,
                        row_number() OVER (PARTITION BY search_id ORDER BY started_at DESC, run_id DESC) AS rn
                 FROM ingest_runs WHERE state = 'succeeded' AND search_id IN (SELECT search_id FROM searches))
  WHERE rn = 1),
found AS (SELECT b.*, s.search_id AS found_by, s.started_at FROM with_bytes b JOIN snapshot s USING (run_id)),
ids AS (SELECT item_id, list_sort(list(DISTINCT found_by)) AS search_ids FROM found GROUP BY item_id),
best AS (SELECT *, row_number() OVER (PARTITION BY item_id
                                      ORDER BY started_at DESC, run_id DESC, page_id, hit_index) AS rn
         FROM found WHERE item_id IS NOT NULL AND asset_outcome = 'ok' AND octet_length(image_bytes) > 0)
SELECT b.item_id, b.title, b.description, b.date_created, b.image_href, b.original_image_file_name,
       's3://imgarchive-lake/combined/images/' || b.item_id || b.image_file_extension AS image_s3_url,
       CAST(octet_length(b.image_bytes) AS BIGINT) AS size, sha256(b.image_bytes) AS sha256, i.search_ids
FROM best b JOIN ids i USING (item_id) WHERE b.rn = 1"""

UPLOAD_CHANGED_OBJECTS = f"""
WITH {RECORDS},
{BYTES_ONLY},
{OBJECTS_ONLY},
written AS (
  SELECT o.run_id, o.bucket, o.key, coalesce(o.data, ''::BLOB) AS data,
         lag(coalesce(o.data, ''::BLOB)) OVER (PARTITION BY o.bucket, o.key ORDER BY r.started_at, o.run_id) AS before
  FROM objects o JOIN ingest_runs r USING (run_id) WHERE o.valid)
SELECT w.run_id, w.bucket, w.key, CAST(octet_length(w.data) AS BIGINT) AS size,
       CASE WHEN w.before IS NOT NULL THEN w.before <> w.data
            ELSE NOT EXISTS (SELECT 1 FROM stored_objects s WHERE s.bucket = w.bucket AND s.key = w.key
                             AND s.size = octet_length(w.data) AND s.etag = md5(w.data)) END AS uploaded
FROM written w"""
