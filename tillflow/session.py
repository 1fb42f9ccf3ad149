"""Spark session settings and shared scratch space for the retail jobs."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime sizes, and splits skewed join
# partitions (one product may carry a large share of all sales).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Model fits solve many tiny systems per task; one BLAS thread per Python
    # worker keeps tasks from oversubscribing the executor's cores.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def sized_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of Parquet on ``total_cores``.

    Scans are split into ``partition_bytes`` pieces. Shuffles start with
    enough partitions that each holds about ``partition_bytes`` of the input
    (never fewer than three per core), and adaptive execution coalesces them
    toward the same target once real sizes are known, so a task's share of a
    shuffle fits in executor memory without spilling. At 100 TiB this gives
    409,600 initial shuffle partitions.
    """
    initial = max(3 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(
    app_name: str = "tillflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this library to the executors, once for each Spark application.

    Jobs whose Python functions run there need it, unless it is installed on
    every machine.
    """
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="tillflow-library-"), "tillflow")
        parent, name = os.path.split(package)
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", parent, name))
        _shipped.add(application)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set, a folder of its own in the home folder of the cluster's
    default file system is registered, or a local temporary one where that file
    system is the local disk, as in a test session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        context = spark.sparkContext
        home = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration()).getHomeDirectory().toString()
        if home.startswith("file:"):
            root = tempfile.mkdtemp(prefix="tillflow-ckpt-")
        else:
            root = f"{home}/tillflow-checkpoints/{uuid.uuid4().hex}"
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tillflow/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove a query's shuffle files when it ends instead of when its DataFrame is forgotten.

    For results that are written: nothing reads their shuffles again, and the
    disk that they take would otherwise add up over the steps of a job.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint root and read it back.

    Use it where several branches of one job need the same intermediate
    result: they then read the written table instead of recomputing it, and
    lineage is cut at that point, so a lost executor does not rerun the
    work before it.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
