"""Reference SQL (DuckDB) for the jobs in :mod:`pagemill.plans.hits`."""

from pagemill.plans.sql_fragments import HITS

PARSE_SEARCH_HITS = f"""
WITH {HITS}
SELECT response_id, CAST(hit_index AS INT) AS hit_index, item_id, title, description,
       date_created AT TIME ZONE 'UTC' AS date_created, image_href,
       original_image_file_name, image_file_extension
FROM parsed"""

QUARANTINE_MALFORMED_HITS = f"""
WITH {HITS}
SELECT response_id, run_id, page_id, CAST(hit_index AS INT) AS hit_index, string_item_id AS item_id, reason
FROM hits WHERE reason IS NOT NULL"""

ASSIGN_OBJECT_URLS = f"""
WITH {HITS}
SELECT p.response_id, CAST(p.hit_index AS INT) AS hit_index, p.run_id, p.item_id,
       r.target_root || '/images/' || p.item_id || p.image_file_extension AS image_s3_url
FROM parsed p LEFT JOIN ingest_runs r USING (run_id)"""

DEDUPE_HITS_BY_ITEM = f"""
WITH {HITS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, response_id DESC, hit_index ASC) AS rn,
                  count(*) OVER (PARTITION BY item_id) AS occurrences
           FROM parsed WHERE item_id IS NOT NULL)
SELECT item_id, response_id, CAST(hit_index AS INT) AS hit_index, fetched_at, title, description,
       date_created AT TIME ZONE 'UTC' AS date_created, image_href, occurrences
FROM ranked WHERE rn = 1"""

EXTENSION_PROFILE = f"""
WITH {HITS}
SELECT image_file_extension, count(*) AS hits, count(DISTINCT item_id) AS items,
       count(DISTINCT image_href) AS hrefs
FROM parsed GROUP BY image_file_extension"""

SEARCH_OVERLAP_ITEMS = f"""
WITH {HITS}
SELECT item_id, count(DISTINCT search_id) AS searches, list_sort(list(DISTINCT search_id)) AS search_ids
FROM parsed WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(DISTINCT search_id) >= 2"""

NEW_ITEMS = f"""
WITH {HITS}
SELECT item_id, min(fetched_at) AS first_seen, count(DISTINCT run_id) AS runs
FROM parsed WHERE item_id IS NOT NULL
  AND item_id NOT IN (SELECT item_id FROM image_records WHERE item_id IS NOT NULL)
GROUP BY item_id"""

UNSEEN_ITEMS = f"""
WITH {HITS}
SELECT item_id, min(image_s3_url) AS image_s3_url, count(*) AS rows
FROM image_records WHERE item_id IS NOT NULL
  AND item_id NOT IN (SELECT item_id FROM parsed WHERE item_id IS NOT NULL)
GROUP BY item_id"""

CHANGED_RECORDS = f"""
WITH {HITS},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, response_id DESC, hit_index ASC) AS rn
                          FROM parsed WHERE item_id IS NOT NULL) WHERE rn = 1),
d AS (SELECT e.item_id,
             bool_or(e.title IS DISTINCT FROM l.title) AS dt,
             bool_or(e.description IS DISTINCT FROM l.description) AS dd,
             bool_or(e.image_href IS DISTINCT FROM l.image_href) AS dh,
             any_value(l.title) AS new_title, any_value(l.image_href) AS new_image_href
      FROM image_records e JOIN latest l USING (item_id) GROUP BY e.item_id)
SELECT item_id,
       list_filter(['title', 'description', 'image_href'], lambda c, i: [dt, dd, dh][i]) AS changed,
       new_title, new_image_href
FROM d WHERE dt OR dd OR dh"""

TRACK_RECORD_REVISIONS = f"""
WITH {HITS},
seen AS (
  SELECT item_id, fetched_at, response_id, hit_index, date_created AT TIME ZONE 'UTC' AS date_created,
         title, description, image_href
  FROM parsed WHERE item_id IS NOT NULL),
marked AS (
  SELECT *, hash(title, description, date_created, image_href) AS h,
         row_number() OVER w AS n, lag(hash(title, description, date_created, image_href)) OVER w AS before
  FROM seen WINDOW w AS (PARTITION BY item_id ORDER BY fetched_at, response_id, hit_index)),
begun AS (
  SELECT item_id, n = 1 AS is_first, fetched_at AS valid_from, title, description, date_created, image_href,
         lead(fetched_at) OVER (PARTITION BY item_id ORDER BY fetched_at, response_id, hit_index) AS valid_to
  FROM marked WHERE n = 1 OR h <> before),
held AS (
  SELECT DISTINCT item_id, title, description, date_created, image_href FROM image_records WHERE item_id IS NOT NULL),
held_marked AS (
  SELECT h.*, b.valid_from AS first_from, b.valid_to AS first_to,
         h.title IS NOT DISTINCT FROM b.title AND h.description IS NOT DISTINCT FROM b.description
         AND h.date_created IS NOT DISTINCT FROM b.date_created AND h.image_href IS NOT DISTINCT FROM b.image_href
         AND b.item_id IS NOT NULL AS same
  FROM held h LEFT JOIN begun b ON b.item_id = h.item_id AND b.is_first)
SELECT item_id, NULL AS valid_from, CASE WHEN same THEN first_to ELSE first_from END AS valid_to,
       title, description, date_created, image_href
FROM held_marked
UNION ALL
SELECT item_id, valid_from, valid_to, title, description, date_created, image_href
FROM begun b WHERE NOT (is_first AND EXISTS (SELECT 1 FROM held_marked h WHERE h.same AND h.item_id = b.item_id))"""
