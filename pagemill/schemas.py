"""Declared schemas of the captured tables and of the produced records.

Tables are always read with these schemas, never inferred, so a file with an
extra or renamed column fails loudly instead of changing a query's meaning.
"""

from pyspark.sql import types as T

SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("q", T.StringType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

INGEST_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("search_id", T.LongType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("sampling_factor", T.IntegerType()),
    T.StructField("target_root", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
])

PAGE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("search_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("retry_after", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("captured_at", T.TimestampType()),
])

ASSET_RESPONSES = T.StructType([
    T.StructField("download_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("captured_at", T.TimestampType()),
])

STORED_OBJECTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("etag", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("storage_class", T.StringType()),
])

# The seven record columns, in the order the records table stores them.
RECORD_COLUMNS = [
    "item_id",
    "title",
    "description",
    "date_created",
    "image_href",
    "original_image_file_name",
    "image_s3_url",
]

IMAGE_RECORDS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("date_created", T.TimestampType()),
    T.StructField("image_href", T.StringType()),
    T.StructField("original_image_file_name", T.StringType()),
    T.StructField("image_s3_url", T.StringType()),
])

TABLES = {
    "searches": SEARCHES,
    "ingest_runs": INGEST_RUNS,
    "page_responses": PAGE_RESPONSES,
    "asset_responses": ASSET_RESPONSES,
    "stored_objects": STORED_OBJECTS,
    "image_records": IMAGE_RECORDS,
}
