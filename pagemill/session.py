"""Session helpers: a configured SparkSession and a shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "pagemill",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the Spark UI off.

    On a cluster, pass no master and let ``spark-submit`` decide; the
    checkpoint folder must then come from ``spark.checkpoint.dir``."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               # Lets filters on the search API's pages choose the requests.
               .config("spark.sql.python.filterPushdown.enabled", "true")
               # Stream state (seen ids, chosen downloads) can outgrow the heap; keep it in RocksDB.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def runs_locally(master: str) -> bool:
    """Whether driver and executors are one process."""
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only when neither the setting nor the context names one in a local
    session, as in tests, is a fresh local folder created; on a cluster the
    executors could not share it, so that is an error there."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = context.getCheckpointDir() if runs_locally(context.master) else None
        if not root and not runs_locally(context.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = root or tempfile.mkdtemp(prefix="pagemill-checkpoint-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one job's
    intermediate tables or streaming checkpoints."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str | None:
    """The file-system path of a ``file:`` URI or a plain path, else None."""
    if uri.startswith("file:"):
        return os.path.abspath(uri[len("file:"):].replace("///", "/", 1))
    if "://" in uri:
        return None
    return os.path.abspath(uri)


def stage(df):
    """Materialise a DataFrame that a plan uses more than once.

    The rows are written once to the shared checkpoint folder (a reliable
    checkpoint, so a lost executor does not force recomputing the parse
    behind them) and every later use reads them back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df):
    """Like :func:`stage`, but as a Parquet table, whose measured size lets
    Spark choose how to join it and which columns to read again."""
    path = scratch_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python on executors (object writes, HTTP fetches, the
    ordered scan of a stream, stateful stream operators) call this; when the
    package is already installed on the executors the shipped copy is just
    a second path entry.  The archive is written next to the checkpoints when
    they are local, else beside the driver's other files."""
    import shutil
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = local_path(checkpoint_root(spark)) or tempfile.mkdtemp(prefix="pagemill-code-")
    folder = os.path.join(base, f"code-{uuid.uuid4().hex[:12]}")
    os.makedirs(folder, exist_ok=True)
    archive = shutil.make_archive(os.path.join(folder, "pagemill"), "zip",
                                  os.path.dirname(package_dir), os.path.basename(package_dir))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)
