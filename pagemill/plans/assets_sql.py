"""Reference SQL (DuckDB) for the jobs in :mod:`pagemill.plans.assets`."""

from pagemill.plans.sql_fragments import ASSET_OUTCOME, RECORDS, split_columns

CLASSIFY_ASSET_RESPONSES = f"""
SELECT DISTINCT download_id, run_id, item_id, url, {ASSET_OUTCOME} AS asset_outcome,
       {ASSET_OUTCOME} IN ('ok', 'retries_exhausted') AS keep,
       CAST(coalesce(octet_length(body), 0) AS BIGINT) AS size
FROM asset_responses"""

BYTES_ONLY = """dl AS (SELECT DISTINCT download_id, run_id, item_id, url, fetched_at, status, error, body FROM asset_responses),
choice AS (
  SELECT * FROM (
    SELECT x.run_id, x.page_id, x.hit_index, d.download_id,
           row_number() OVER (PARTITION BY x.run_id, x.page_id, x.hit_index
                              ORDER BY (d.url = x.image_href) DESC, d.fetched_at DESC, d.download_id DESC) AS rn
    FROM records x JOIN dl d ON d.run_id = x.run_id AND d.item_id = x.item_id) WHERE rn = 1),
with_bytes AS (
  SELECT x.*, CASE WHEN c.download_id IS NULL THEN 'missing'
                   ELSE CASE WHEN d.error IN ('retries_exhausted', 'transport_error') THEN d.error
                             WHEN d.status = 200 THEN 'ok' ELSE 'api_error' END END AS asset_outcome,
         CASE WHEN d.error IN ('retries_exhausted', 'transport_error') THEN
                   CASE WHEN d.error = 'retries_exhausted' THEN ''::BLOB END
              WHEN d.status = 200 THEN d.body END AS image_bytes
  FROM records x LEFT JOIN choice c USING (run_id, page_id, hit_index)
  LEFT JOIN dl d ON d.download_id = c.download_id)"""

_WITH_BYTES = f"""{RECORDS},
{BYTES_ONLY}"""

ATTACH_ASSET_BYTES = f"""
WITH {_WITH_BYTES}
SELECT run_id, page_id, CAST(hit_index AS INT) AS hit_index, item_id, asset_outcome, image_bytes FROM with_bytes"""

OBJECTS_ONLY = f"""chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, image_s3_url ORDER BY page_id, hit_index) AS rn
                          FROM with_bytes WHERE image_s3_url IS NOT NULL) WHERE rn = 1),
objects AS (
  SELECT run_id, image_s3_url AS s3_url, {split_columns('image_s3_url')},
         CAST(octet_length(image_bytes) AS BIGINT) AS size, sha256(image_bytes) AS sha256, image_bytes AS data
  FROM chosen WHERE asset_outcome IN ('ok', 'retries_exhausted'))"""

_OBJECTS = f"""{_WITH_BYTES},
{OBJECTS_ONLY}"""

STORE_SEARCH_OBJECTS = f"""
WITH {_OBJECTS}
SELECT run_id, s3_url, bucket, key, size, sha256, data FROM objects WHERE valid"""

APPLY_OBJECT_WRITES = f"""
WITH {_OBJECTS},
w AS (SELECT o.bucket, o.key, arg_max(o.size, (r.started_at, o.run_id)) AS size
      FROM objects o JOIN ingest_runs r USING (run_id) WHERE o.valid GROUP BY o.bucket, o.key)
SELECT coalesce(w.bucket, s.bucket) AS bucket, coalesce(w.key, s.key) AS key,
       CASE WHEN w.bucket IS NOT NULL THEN w.size ELSE s.size END AS size, w.bucket IS NOT NULL AS written
FROM w FULL OUTER JOIN (SELECT DISTINCT bucket, key, size FROM stored_objects) s
  ON s.bucket = w.bucket AND s.key = w.key"""

DUPLICATE_ASSET_BODIES = """
WITH d AS (SELECT DISTINCT download_id, item_id, url, body FROM asset_responses
           WHERE status = 200 AND error IS NULL AND octet_length(body) > 0)
SELECT sha256(body) AS sha256, CAST(any_value(octet_length(body)) AS BIGINT) AS size, count(*) AS downloads,
       count(DISTINCT item_id) AS items, count(DISTINCT url) AS urls
FROM d GROUP BY body HAVING count(DISTINCT url) >= 2 OR count(DISTINCT item_id) >= 2"""

CONTENT_TYPE_MISMATCH = """
WITH d AS (SELECT DISTINCT download_id, url, content_type, body FROM asset_responses
           WHERE status = 200 AND error IS NULL AND octet_length(body) > 0),
t AS (SELECT download_id, url, content_type,
        CASE WHEN starts_with(hex(body), 'FFD8FF') THEN 'image/jpeg'
             WHEN starts_with(hex(body), '89504E470D0A1A0A') THEN 'image/png'
             WHEN starts_with(hex(body), '474946383761') OR starts_with(hex(body), '474946383961') THEN 'image/gif'
             WHEN starts_with(hex(body), '49492A00') OR starts_with(hex(body), '4D4D002A') THEN 'image/tiff'
             ELSE 'unknown' END AS detected,
        trim(split_part(lower(content_type), ';', 1)) AS declared
      FROM d)
SELECT download_id, url, content_type, detected FROM t WHERE declared IS NULL OR declared <> detected"""

ASSET_HOST_HEALTH = f"""
WITH d AS (SELECT DISTINCT download_id, url, status, error FROM asset_responses),
h AS (SELECT CASE WHEN position('://' IN url) > 0
                  THEN lower(regexp_extract(substr(url, position('://' IN url) + 3), '^[^/?]*')) END AS host,
             {ASSET_OUTCOME} = 'ok' AS ok, coalesce(status IN (403, 429), false) AS thr FROM d)
SELECT host, count(*) AS downloads, count(*) FILTER (WHERE ok) AS ok,
       count(*) FILTER (WHERE NOT ok AND thr) AS throttled, count(*) FILTER (WHERE NOT ok AND NOT thr) AS failed,
       count(*) FILTER (WHERE ok) / count(*) AS ok_share
FROM h GROUP BY host"""

INCREMENTAL_INGEST_NEW_OBJECTS = f"""
WITH {RECORDS},
s AS (SELECT image_s3_url, image_href, item_id, {split_columns('image_s3_url')} FROM records WHERE image_s3_url IS NOT NULL),
p AS (SELECT image_s3_url, image_href, bucket, key, min(item_id) AS item_id FROM s WHERE valid
      GROUP BY image_s3_url, image_href, bucket, key)
SELECT p.image_s3_url, p.image_href, p.item_id, CASE WHEN o.size IS NULL THEN 'absent' ELSE 'empty' END AS reason
FROM p LEFT JOIN stored_objects o ON o.bucket = p.bucket AND o.key = p.key
WHERE o.size IS NULL OR o.size = 0"""

INGEST_QUARANTINED_DOWNLOADS = f"""
WITH {_OBJECTS},
urls AS (SELECT *, {split_columns('image_s3_url')} FROM records)
SELECT r.run_id, r.page_id, CAST(r.hit_index AS INT) AS hit_index, r.item_id, r.image_href, r.image_s3_url,
       CASE WHEN r.image_s3_url IS NULL THEN 'no_url' WHEN NOT r.valid THEN 'invalid_url'
            ELSE c.asset_outcome END AS reason
FROM urls r LEFT JOIN chosen c ON c.run_id = r.run_id AND c.image_s3_url = r.image_s3_url
WHERE NOT EXISTS (SELECT 1 FROM objects o WHERE o.valid AND o.run_id = r.run_id AND o.s3_url = r.image_s3_url)"""
