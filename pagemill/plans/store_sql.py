"""Reference SQL (DuckDB) for the jobs in :mod:`pagemill.plans.store`."""

from pagemill.plans.sql_fragments import split_columns

SPLIT_OBJECT_URLS = f"""
SELECT image_s3_url, {split_columns('image_s3_url')}
FROM (SELECT DISTINCT image_s3_url FROM image_records WHERE image_s3_url IS NOT NULL)"""

_POINTERS = f"""pointers AS (SELECT item_id, image_href, title, date_created, image_s3_url, {split_columns('image_s3_url')} FROM image_records)"""

ORPHAN_OBJECTS = f"""
WITH {_POINTERS}
SELECT o.bucket, o.key, o.size, o.last_modified FROM stored_objects o
WHERE split_part(o.key, '/', 2) = 'images'
  AND NOT EXISTS (SELECT 1 FROM pointers p WHERE p.valid AND p.bucket = o.bucket AND p.key = o.key)"""

RECORDS_WITHOUT_OBJECTS = f"""
WITH {_POINTERS}
SELECT item_id, image_s3_url,
  CASE WHEN image_s3_url IS NULL THEN 'no_url' WHEN NOT valid THEN 'invalid_url' ELSE 'absent' END AS reason
FROM pointers p
WHERE image_s3_url IS NULL OR NOT valid
   OR NOT EXISTS (SELECT 1 FROM stored_objects o WHERE o.bucket = p.bucket AND o.key = p.key)"""

DATASET_MANIFEST = f"""
WITH {_POINTERS}
SELECT p.item_id, p.title, p.date_created, p.image_s3_url, o.size, o.etag
FROM pointers p JOIN stored_objects o ON o.bucket = p.bucket AND o.key = p.key
WHERE p.valid AND o.size > 0"""

EMPTY_OBJECTS_TO_REFETCH = f"""
WITH {_POINTERS}
SELECT DISTINCT o.bucket, o.key, p.item_id, p.image_href
FROM stored_objects o LEFT JOIN pointers p ON p.valid AND p.bucket = o.bucket AND p.key = o.key
WHERE split_part(o.key, '/', 2) = 'images' AND o.size = 0"""

OBJECT_KEY_COLLISIONS = """
SELECT image_s3_url, count(DISTINCT item_id) AS items, count(DISTINCT image_href) AS hrefs, count(*) AS rows
FROM image_records WHERE image_s3_url IS NOT NULL GROUP BY image_s3_url
HAVING count(DISTINCT item_id) >= 2 OR count(DISTINCT image_href) >= 2"""

UNSAFE_OBJECT_KEYS = f"""
WITH u AS (SELECT image_s3_url, {split_columns('image_s3_url')}
           FROM (SELECT DISTINCT image_s3_url FROM image_records WHERE image_s3_url IS NOT NULL)),
r AS (SELECT image_s3_url, key,
        CASE WHEN NOT valid THEN 'invalid'
             WHEN key = '' THEN 'empty'
             WHEN starts_with(key, '/') THEN 'absolute'
             WHEN list_has_any(string_split(key, '/'), ['.', '..']) THEN 'dot_segment'
             WHEN contains(key, '//') THEN 'empty_segment'
             WHEN ends_with(key, '/') THEN 'trailing_slash'
             WHEN regexp_matches(key, '[\\x00-\\x1f]') THEN 'control' END AS reason
      FROM u)
SELECT * FROM r WHERE reason IS NOT NULL"""

STORE_USAGE_BY_PREFIX = """
SELECT bucket, split_part(key, '/', 1) AS prefix, count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE size = 0) AS empty_objects,
       count(*) FILTER (WHERE split_part(key, '/', 2) = 'images') AS image_objects,
       max(last_modified) AS last_modified
FROM stored_objects GROUP BY bucket, split_part(key, '/', 1)"""

DUPLICATE_RECORDS_REPORT = """
SELECT item_id, count(*) AS rows,
       count(DISTINCT (item_id, title, description, date_created, image_href, original_image_file_name, image_s3_url)) AS distinct_rows,
       count(DISTINCT title) AS titles
FROM image_records WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) >= 2"""
