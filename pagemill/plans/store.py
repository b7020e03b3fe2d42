"""Jobs over the object store listing and the existing records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators import items, store
from pagemill.sources import captured


def split_object_urls(spark: SparkSession, root: str) -> DataFrame:
    return store.distinct_object_urls(captured.image_records(spark, root)).select(
        "image_s3_url", "valid", "bucket", "key")


def orphan_objects(spark: SparkSession, root: str) -> DataFrame:
    return store.orphan_objects(captured.stored_objects(spark, root), captured.image_records(spark, root))


def records_without_objects(spark: SparkSession, root: str) -> DataFrame:
    return store.records_without_objects(captured.image_records(spark, root),
                                         captured.stored_objects(spark, root))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    return store.dataset_manifest(captured.image_records(spark, root), captured.stored_objects(spark, root))


def empty_objects_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    return store.empty_objects_to_refetch(captured.stored_objects(spark, root),
                                          captured.image_records(spark, root))


def object_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return store.object_key_collisions(captured.image_records(spark, root))


def unsafe_object_keys(spark: SparkSession, root: str) -> DataFrame:
    return store.unsafe_object_keys(captured.image_records(spark, root))


def store_usage_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    return store.store_usage_by_prefix(captured.stored_objects(spark, root))


def duplicate_records_report(spark: SparkSession, root: str) -> DataFrame:
    return items.duplicate_records_report(captured.image_records(spark, root))
