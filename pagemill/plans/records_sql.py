"""Reference SQL (DuckDB) for the jobs in :mod:`pagemill.plans.records`."""

from pagemill.plans.sql_fragments import RECORDS

WRITE_SEARCH_RECORDS = f"""
WITH {RECORDS}
SELECT run_id, page_id, CAST(hit_index AS INT) AS hit_index, item_id, title, description,
       date_created AT TIME ZONE 'UTC' AS date_created, image_href, original_image_file_name, image_s3_url
FROM records"""

COUNT_SEARCH_HITS = f"""
WITH {RECORDS}
SELECT r.run_id, count(x.run_id) AS hits FROM ingest_runs r LEFT JOIN records x USING (run_id) GROUP BY r.run_id"""

DESCRIPTION_DEFAULTS_PER_RUN = f"""
WITH {RECORDS}
SELECT run_id, count(*) AS records,
       count(*) FILTER (WHERE NOT has_description) AS missing,
       count(*) FILTER (WHERE has_description AND description IS NULL) AS null_description,
       count(*) FILTER (WHERE description = '') AS empty_description,
       count(*) FILTER (WHERE title IS NULL) AS null_title
FROM records GROUP BY run_id"""

DISTINCT_ASSET_DOWNLOADS = f"""
WITH {RECORDS}
SELECT image_href, count(*) AS records, count(DISTINCT item_id) AS items, count(DISTINCT run_id) AS runs
FROM records GROUP BY image_href"""

PAGINATION_DRIFT_DUPLICATES = f"""
WITH {RECORDS}
SELECT run_id, item_id, count(*) AS occurrences, list_sort(list(DISTINCT page_id)) AS pages
FROM records WHERE item_id IS NOT NULL GROUP BY run_id, item_id HAVING count(*) >= 2"""

LATEST_SEARCH_SNAPSHOT = f"""
WITH {RECORDS},
latest_run AS (SELECT search_id, arg_max(run_id, (started_at, run_id)) AS run_id
               FROM ingest_runs WHERE state = 'succeeded' AND search_id IN (SELECT search_id FROM searches)
               GROUP BY search_id)
SELECT l.search_id, x.run_id, x.page_id, CAST(x.hit_index AS INT) AS hit_index, x.item_id, x.title,
       x.image_href, x.image_s3_url
FROM records x JOIN latest_run l USING (run_id)"""

RECORDS_FOLDER_CONTENTS = f"""
WITH {RECORDS},
latest_run AS (SELECT target_root, arg_max(run_id, (started_at, run_id)) AS run_id
               FROM ingest_runs WHERE state = 'succeeded' GROUP BY target_root)
SELECT l.target_root, x.run_id, x.page_id, CAST(x.hit_index AS INT) AS hit_index, x.item_id, x.image_s3_url
FROM records x JOIN latest_run l USING (run_id)"""

UPSERT_RECORDS_INTO_DATASET = f"""
WITH {RECORDS},
new AS (SELECT x.*, r.started_at FROM records x JOIN ingest_runs r USING (run_id) WHERE r.state = 'succeeded'),
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id
                   ORDER BY started_at DESC, run_id DESC, page_id DESC, hit_index DESC) AS rn
                   FROM new WHERE item_id IS NOT NULL) WHERE rn = 1)
SELECT item_id, title, description, date_created, image_href, original_image_file_name, image_s3_url, 'existing' AS source
FROM image_records WHERE item_id IS NULL OR item_id NOT IN (SELECT item_id FROM winners)
UNION ALL
SELECT item_id, title, description, date_created AT TIME ZONE 'UTC', image_href, original_image_file_name, image_s3_url, 'new'
FROM winners
UNION ALL
SELECT item_id, title, description, date_created AT TIME ZONE 'UTC', image_href, original_image_file_name, image_s3_url, 'new'
FROM new WHERE item_id IS NULL"""
