"""Readers for the captured tables of an ingestion run.

A folder (local, HDFS or object store URI) holds one Parquet dataset per
table, named ``{table}.parquet``.  Every reader applies the declared schema
from :mod:`pagemill.schemas`, so column pruning and filter pushdown reach the
Parquet scan and a schema drift is caught at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagemill import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one captured table below ``root`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def searches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "searches")


def ingest_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_runs")


def page_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_responses")


def asset_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asset_responses")


def stored_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_objects")


def image_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_records")


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one captured table as a stream of files landing in its folder.

    A table stored as a folder of Parquet files is streamed file by file; a
    table stored as one Parquet file is picked out of its parent folder."""
    import os
    schema = schemas.TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    local = path[len("file://"):] if path.startswith("file://") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)
