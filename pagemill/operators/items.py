"""Item-level views over parsed hits and the existing records table.

Item ids compare exactly (case and blanks matter); null ids never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemill.session import stage_table


def dedupe_hits_by_item(parsed: DataFrame) -> DataFrame:
    """The current version of every item: its latest occurrence by
    ``fetched_at``, ties larger ``response_id`` then smaller ``hit_index``.

    ``parsed`` holds parsed hits with ``fetched_at``.  The choice is a
    partial aggregate, so an item seen very often costs one row per task."""
    order = F.struct("fetched_at", "response_id", -F.col("hit_index"))
    latest = F.struct("response_id", "hit_index", "fetched_at", "title", "description",
                      "date_created", "image_href")
    return (parsed.where(F.col("item_id").isNotNull())
            .groupBy("item_id")
            .agg(F.max_by(latest, order).alias("_l"), F.count("*").alias("occurrences"))
            .select("item_id", "_l.*", "occurrences"))


COMPARED_COLUMNS = ["title", "description", "image_href"]


def changed_records(image_records: DataFrame, latest_hits: DataFrame) -> DataFrame:
    """Items whose latest hit differs from an existing record row in title,
    description or image URL (exact, null equal to null)."""
    latest = latest_hits.select("item_id", *[F.col(c).alias(f"new_{c}") for c in COMPARED_COLUMNS])
    joined = image_records.where(F.col("item_id").isNotNull()).join(latest, "item_id")
    flags = [F.bool_or(~F.col(c).eqNullSafe(F.col(f"new_{c}"))).alias(f"_d_{c}") for c in COMPARED_COLUMNS]
    grouped = joined.groupBy("item_id").agg(
        *flags, F.first("new_title").alias("new_title"), F.first("new_image_href").alias("new_image_href"))
    changed = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in COMPARED_COLUMNS]))
    return (grouped.select("item_id", changed.alias("changed"), "new_title", "new_image_href")
            .where(F.size("changed") > 0))


def new_items(parsed: DataFrame, image_records: DataFrame) -> DataFrame:
    """Items the runs returned that the records table does not hold yet."""
    known = image_records.where(F.col("item_id").isNotNull()).select("item_id").distinct()
    return (parsed.where(F.col("item_id").isNotNull())
            .join(known, "item_id", "left_anti")
            .groupBy("item_id")
            .agg(F.min("fetched_at").alias("first_seen"), F.countDistinct("run_id").alias("runs")))


def unseen_items(image_records: DataFrame, parsed: DataFrame) -> DataFrame:
    """Record items that no parsed hit returned again."""
    seen = parsed.where(F.col("item_id").isNotNull()).select("item_id").distinct()
    return (image_records.where(F.col("item_id").isNotNull())
            .join(seen, "item_id", "left_anti")
            .groupBy("item_id")
            .agg(F.min("image_s3_url").alias("image_s3_url"), F.count("*").alias("rows")))


def search_overlap_items(parsed: DataFrame) -> DataFrame:
    """Items parsed under two or more distinct searches.

    Pairs (item, search) are de-duplicated first, so the per-item arrays hold
    each search once and their size is bounded by the number of searches."""
    pairs = parsed.where(F.col("item_id").isNotNull()).select("item_id", "search_id").distinct()
    grouped = pairs.groupBy("item_id").agg(
        F.count("*").alias("searches"), F.array_sort(F.collect_list("search_id")).alias("search_ids"))
    return grouped.where(F.col("searches") >= 2)


def pagination_drift_duplicates(records: DataFrame) -> DataFrame:
    """Items a run received at two or more positions, with the pages involved."""
    grouped = (records.where(F.col("item_id").isNotNull())
               .groupBy("run_id", "item_id")
               .agg(F.count("*").alias("occurrences"),
                    F.array_sort(F.collect_set("page_id")).alias("pages")))
    return grouped.where(F.col("occurrences") >= 2)


def duplicate_records_report(image_records: DataFrame) -> DataFrame:
    """Item ids the records table holds on two or more rows."""
    whole = F.struct(*[F.col(c) for c in image_records.columns])
    grouped = (image_records.where(F.col("item_id").isNotNull())
               .groupBy("item_id")
               .agg(F.count("*").alias("rows"),
                    F.countDistinct(whole).alias("distinct_rows"),
                    F.countDistinct("title").alias("titles")))
    return grouped.where(F.col("rows") >= 2)


REVISED_COLUMNS = ["title", "description", "date_created", "image_href"]


def track_record_revisions(parsed: DataFrame, image_records: DataFrame) -> DataFrame:
    """Every revision of every item's values with the time it held.

    ``parsed`` holds parsed hits with ``fetched_at``; ``image_records`` is the
    state before all of them, so its revisions have no ``valid_from``, and
    each ends with the first hit that has other values.

    Hits are compared with the one before first within each day, then across
    days among those left, so an item that is returned all the time never
    lands in one task with all its hits."""
    values = F.struct(*REVISED_COLUMNS)
    hits = (parsed.where(F.col("item_id").isNotNull())
            .select("item_id", "fetched_at", "response_id", "hit_index", values.alias("_values"),
                    F.to_date("fetched_at").alias("_day")))
    in_order = ["fetched_at", "response_id", "hit_index"]

    def changes(rows: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*in_order)
        return (rows.withColumn("_n", F.row_number().over(window))
                .withColumn("_before", F.lag("_values").over(window))
                .where((F.col("_n") == 1) | ~F.col("_values").eqNullSafe(F.col("_before"))))

    begun = changes(changes(hits, "item_id", "_day"), "item_id")
    found = begun.select("item_id", F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(Window.partitionBy("item_id").orderBy(*in_order)).alias("valid_to"),
                         "_values", (F.col("_n") == 1).alias("_first"))
    found = stage_table(found)
    first = found.where("_first").select("item_id", "valid_from", "valid_to", F.col("_values").alias("_found"))
    held = (image_records.where(F.col("item_id").isNotNull()).select("item_id", values.alias("_values")).distinct())
    same = F.col("_values").eqNullSafe(F.col("_found"))
    before = held.join(first, "item_id", "left").select(
        "item_id", F.lit(None).cast("timestamp").alias("valid_from"),
        F.when(same, F.col("valid_to")).otherwise(F.col("valid_from")).alias("valid_to"), "_values")
    known = held.select(F.col("item_id").alias("_item"), F.col("_values").alias("_held"))
    later = found.join(known, F.col("_first") & (F.col("item_id") == F.col("_item"))
                       & F.col("_values").eqNullSafe(F.col("_held")), "left_anti")
    return (before.unionByName(later.drop("_first"))
            .select("item_id", "valid_from", "valid_to", *[F.col(f"_values.{c}").alias(c) for c in REVISED_COLUMNS]))
