"""Jobs over the records each run produces."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import approx, hits, items, records, responses, runs
from pagemill.session import scratch_path, stage_table
from pagemill.sinks.records import publish_versions, write_records, write_table
from pagemill.sinks.versions import Version, write_version, write_versions
from pagemill.sources import captured


def search_records(spark: SparkSession, root: str) -> DataFrame:
    return records.search_records(captured.page_responses(spark, root), captured.ingest_runs(spark, root))


def write_search_records(spark: SparkSession, root: str, store_uri: str | None = None) -> DataFrame:
    """Parse every run's pages into records, publish those of each dataset
    root's latest run and return all of them.

    Unreadable pages and rejected hits go to ``quarantine`` below the work
    folder.  Without ``store_uri`` the datasets are stored there too."""
    work_dir = scratch_path(spark, "records")
    answers, settings = captured.page_responses(spark, root), captured.ingest_runs(spark, root)
    found = stage_table(records.write_search_records(answers, settings))
    latest = runs.latest_run(settings, "target_root").select("run_id", "target_root")
    write_records(found.join(latest, "run_id"), store_uri or f"folder:{work_dir}/store",
                  [r.target_root for r in latest.collect()])
    write_table(responses.quarantine_malformed_pages(answers), f"{work_dir}/quarantine/pages")
    write_table(hits.quarantine_malformed_hits(answers), f"{work_dir}/quarantine/hits")
    return found


def count_search_hits(spark: SparkSession, root: str) -> DataFrame:
    return runs.count_search_hits(search_records(spark, root), captured.ingest_runs(spark, root))


def description_defaults_per_run(spark: SparkSession, root: str) -> DataFrame:
    good = records.page_hits(captured.page_responses(spark, root)).where(F.col("reason").isNull())
    return runs.description_defaults_per_run(good)


def distinct_asset_downloads(spark: SparkSession, root: str) -> DataFrame:
    return runs.distinct_asset_downloads(search_records(spark, root))


def pagination_drift_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return items.pagination_drift_duplicates(search_records(spark, root))


def latest_search_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return runs.latest_search_snapshot(search_records(spark, root), captured.ingest_runs(spark, root),
                                       captured.searches(spark, root))


def records_folder_contents(spark: SparkSession, root: str) -> DataFrame:
    return runs.records_folder_contents(search_records(spark, root), captured.ingest_runs(spark, root))


def upsert_records_into_dataset(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge new records into the existing ones, make the result the current
    version of ``table`` (by default below the session's checkpoint folder) in
    one commit, and return its rows with their ``source``."""
    merged = stage_table(runs.upsert_records(captured.image_records(spark, root), search_records(spark, root),
                                             captured.ingest_runs(spark, root)))
    write_version(merged.drop("source"), table or scratch_path(spark, "image-records"))
    return merged


def write_run_versions(rows: DataFrame, table: str, runs: list[str]) -> list[Version]:
    """Write the rows of each run as a version of ``table``, all in one job."""
    return write_versions(rows, table, runs, "run_id")


def publish_dataset_versions(spark: SparkSession, root: str, store_uri: str | None = None,
                             write_all: Callable[[DataFrame, str, list[str]], list[Version]] = write_run_versions,
                             ) -> DataFrame:
    """Publish every run's records, in the order the runs started, each as a
    new version of its dataset, and report what readers find after each."""
    return publish_versions(stage_table(search_records(spark, root)), captured.ingest_runs(spark, root),
                            store_uri or f"folder:{scratch_path(spark, 'store')}", write_all=write_all)


def approx_description_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_description_length_quantiles(search_records(spark, root))
