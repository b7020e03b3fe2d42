"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def start(writer, checkpoint: str, processing_time: str | None = None):
    """Start a stream with its checkpoint.  With ``processing_time`` (such as
    ``"1 minute"``) it keeps following new captures until stopped; without,
    it processes everything available and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available, then stop; calling it again with the
    same checkpoint resumes where it stopped."""
    query = start(writer, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_path(base: str, batch_id: int) -> str:
    return f"{base}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, replacing it: a
    re-run of the same batch after a failure writes the same folder again."""
    df.write.mode("overwrite").parquet(batch_path(base, batch_id))


def read_batches(spark: SparkSession, base: str, schema) -> DataFrame:
    """All micro-batch folders of a log table, with their ``batch_id``."""
    import os
    local = base[len("file://"):] if base.startswith("file://") else base
    if "://" not in local and not os.path.isdir(local):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(base)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The current row of every key of a log table: the one of its latest batch."""
    cols = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    return (log.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.col(BATCH_COLUMN)).alias("_r"))
            .select(*keys, "_r.*"))
