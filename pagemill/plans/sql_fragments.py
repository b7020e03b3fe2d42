"""Shared pieces of the reference SQL (DuckDB dialect) that restates what
the jobs compute, directly from the captured tables.  The reference SQL is
used to test the Spark jobs; it is written from the field rules, not from
the Spark plans.  Table names are the captured tables' names."""

# Text the search API puts in the body when no further page can be shown.
END_OF_RESULTS_MESSAGE = "Maximum number of search results have been displayed"

# Outcome of a page answer, tested on the body's bytes (hex, byte aligned).
PAGE_OUTCOME = f"""CASE
  WHEN error IN ('retries_exhausted', 'transport_error') THEN error
  WHEN status = 200 THEN 'ok'
  WHEN body IS NOT NULL AND regexp_matches(hex(body), '^(..)*' || hex('{END_OF_RESULTS_MESSAGE}'::BLOB)) THEN 'exhausted'
  ELSE 'api_error' END"""

ASSET_OUTCOME = """CASE
  WHEN error IN ('retries_exhausted', 'transport_error') THEN error
  WHEN status = 200 THEN 'ok'
  ELSE 'api_error' END"""

# Distinct answers with outcome, body text (null unless UTF-8) and readability.
ANSWERS = f"""answers AS (
  SELECT *, outcome = 'ok' AND coalesce(json_type(txt, '$.collection.items') = 'ARRAY', false) AS readable
  FROM (SELECT *, CASE WHEN coalesce(json_valid(raw_txt), false) THEN raw_txt END AS txt
        FROM (SELECT DISTINCT response_id, run_id, search_id, page_id, page_size, request_url, status,
                     error, attempts, fetched_at, body, {PAGE_OUTCOME} AS outcome, try(decode(body)) AS raw_txt
              FROM page_responses)))"""

PROBE_TOTALS_ONLY = """probe AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, response_id DESC) AS rn
                 FROM answers WHERE page_id IS NULL) WHERE rn = 1),
probe_totals AS (
  SELECT r.run_id, r.search_id, r.page_size, r.sampling_factor,
    CASE WHEN p.outcome = 'ok'
              AND coalesce(json_type(p.txt, '$.collection.metadata.total_hits') IN ('BIGINT', 'UBIGINT'), false)
         THEN CAST(json_extract(p.txt, '$.collection.metadata.total_hits') AS BIGINT) END AS total_hits,
    CASE WHEN p.run_id IS NULL THEN 'missing'
         WHEN p.outcome = 'ok'
              AND NOT coalesce(json_type(p.txt, '$.collection.metadata.total_hits') IN ('BIGINT', 'UBIGINT'), false)
         THEN 'unreadable'
         ELSE p.outcome END AS probe_outcome
  FROM ingest_runs r LEFT JOIN probe p USING (run_id))"""

PROBE_TOTALS = f"""{ANSWERS},
{PROBE_TOTALS_ONLY}"""

SAMPLED_ONLY = """planned AS (
  SELECT run_id, unnest(generate_series(1, total_hits // page_size + 1)) AS page_id, page_size
  FROM probe_totals WHERE total_hits IS NOT NULL AND page_size >= 1),
sampled AS (
  SELECT p.run_id, p.page_id, p.page_size, r.sampling_factor
  FROM planned p JOIN ingest_runs r USING (run_id)
  WHERE r.sampling_factor >= 1 AND (p.page_id - 1) % r.sampling_factor = 0)"""

SAMPLED = f"""{PROBE_TOTALS},
{SAMPLED_ONLY}"""

DATE_REGEX = (r"(\d{4})-(1[0-2]|0[1-9]|[1-9])-(3[01]|[12]\d|0[1-9]|[1-9]| [1-9])"
              r"[Tt](2[0-3]|[01]\d|\d):([0-5]\d|\d):([0-5]\d|\d)[Zz]")

# Every element of collection.items of every distinct readable ok page answer
# (probes excluded), with the hit rules applied.
_HIT_COLUMNS = f"""
    json_type(item, '$.data') = 'ARRAY' AND json_array_length(item, '$.data') >= 1 AS has_data,
    json_extract(item, '$.data[0]') AS d0,
    json_type(item, '$.links') = 'ARRAY' AS has_links,
    list_filter(json_extract(item, '$.links[*]'), lambda l: json_extract_string(l, '$.render') = 'image') AS imgs"""

HITS_ONLY = f"""items AS (
  SELECT response_id, run_id, search_id, page_id, fetched_at, k AS hit_index,
         json_extract(txt, '$.collection.items[*]')[k + 1] AS item
  FROM answers, range(CAST(CASE WHEN readable AND page_id IS NOT NULL
                                THEN json_array_length(txt, '$.collection.items') ELSE 0 END AS BIGINT)) AS r(k)),
h1 AS (SELECT *, {_HIT_COLUMNS} FROM items),
h2 AS (
  SELECT *,
    json_extract_string(d0, '$.date_created') AS date_text,
    json_extract_string(imgs[1], '$.href') AS href
  FROM h1),
h3 AS (
  SELECT *,
    CASE WHEN json_type(d0, '$.date_created') = 'VARCHAR'
              AND regexp_full_match(date_text, '{DATE_REGEX}')
              AND CAST(regexp_extract(date_text, '{DATE_REGEX}', 1) AS INT) >= 1
         THEN try(make_timestamp(
              CAST(regexp_extract(date_text, '{DATE_REGEX}', 1) AS BIGINT),
              CAST(regexp_extract(date_text, '{DATE_REGEX}', 2) AS BIGINT),
              CAST(trim(regexp_extract(date_text, '{DATE_REGEX}', 3)) AS BIGINT),
              CAST(regexp_extract(date_text, '{DATE_REGEX}', 4) AS BIGINT),
              CAST(regexp_extract(date_text, '{DATE_REGEX}', 5) AS BIGINT),
              CAST(regexp_extract(date_text, '{DATE_REGEX}', 6) AS DOUBLE))) END AS parsed_date
  FROM h2),
hits AS (
  SELECT response_id, run_id, search_id, page_id, fetched_at, hit_index, item,
    CASE WHEN NOT coalesce(has_data, false) THEN 'no_data'
         WHEN NOT coalesce(json_exists(d0, '$.item_id'), false) THEN 'no_item_id_key'
         WHEN NOT coalesce(json_exists(d0, '$.title'), false) THEN 'no_title_key'
         WHEN NOT coalesce(json_exists(d0, '$.date_created'), false) THEN 'no_date_key'
         WHEN parsed_date IS NULL THEN 'bad_date'
         WHEN NOT coalesce(has_links, false) THEN 'no_links'
         WHEN len(imgs) = 0 THEN 'no_image_link'
         WHEN list_bool_or(list_transform(imgs, lambda l: NOT json_exists(l, '$.href'))) OR href IS NULL THEN 'null_href'
    END AS reason,
    CASE WHEN json_type(d0, '$.item_id') = 'VARCHAR' THEN json_extract_string(d0, '$.item_id') END AS string_item_id,
    coalesce(json_exists(d0, '$.description'), false) AS has_description,
    json_extract_string(d0, '$.item_id') AS item_id,
    json_extract_string(d0, '$.title') AS title,
    CASE WHEN json_exists(d0, '$.description') THEN json_extract_string(d0, '$.description')
         ELSE 'MISSING DESCRIPTION' END AS description,
    parsed_date AS date_created,
    href AS image_href,
    string_split(href, '/')[-1] AS original_image_file_name,
    '.' || string_split(href, '.')[-1] AS image_file_extension
  FROM h3),
parsed AS (SELECT * FROM hits WHERE reason IS NULL)"""

HITS = f"""{ANSWERS},
{HITS_ONLY}"""

# Records: per run and page the latest distinct answer; readable ok pages
# contribute their well-formed hits with the object URL.
RECORDS_ONLY = """latest_answer AS (
  SELECT * FROM (SELECT response_id, run_id, page_id, outcome, readable,
         row_number() OVER (PARTITION BY run_id, page_id ORDER BY fetched_at DESC, response_id DESC) AS rn
         FROM answers WHERE page_id IS NOT NULL) WHERE rn = 1),
records AS (
  SELECT h.run_id, h.page_id, h.hit_index, h.response_id, h.item_id, h.title, h.description,
         h.date_created, h.image_href, h.original_image_file_name, h.image_file_extension,
         h.has_description,
         r.target_root || '/images/' || h.item_id || h.image_file_extension AS image_s3_url
  FROM parsed h
  JOIN latest_answer a ON a.response_id = h.response_id AND a.outcome = 'ok' AND a.readable
  LEFT JOIN ingest_runs r ON r.run_id = h.run_id)"""

RECORDS = f"""{HITS},
{RECORDS_ONLY}"""

# Object URL split: at '/' into at most four parts, valid when the first is 's3:'.
def split_columns(url: str) -> str:
    return f"""
    (len(string_split({url}, '/')) >= 4 AND string_split({url}, '/')[1] = 's3:') AS valid,
    CASE WHEN len(string_split({url}, '/')) >= 4 AND string_split({url}, '/')[1] = 's3:'
         THEN string_split({url}, '/')[3] END AS bucket,
    CASE WHEN len(string_split({url}, '/')) >= 4 AND string_split({url}, '/')[1] = 's3:'
         THEN array_to_string(string_split({url}, '/')[4:], '/') END AS key"""
