"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins and coalesces small
# shuffle partitions at run time; skew-join splitting protects joins on hot
# keys (one vessel or one file can hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Arrow batches sent to Python workers are bounded by bytes as well as
    # rows, so a batch of large archives never exceeds a worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(256 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL options the jobs expect (UTC, AQE, dynamic overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let the shuffle files of each job run inside go as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage, so jobs in a row fill the disk.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, streaming checkpoints and default outputs
    below it, so every executor can reach them.  On a cluster the setting is
    required.  Only a local-mode session (one machine, as in tests) without
    the setting gets a fresh temporary folder of its own.
    """
    value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        value = tempfile.mkdtemp(prefix="aistrail-checkpoint-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir() or value
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/aistrail/{name}/{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    files, location = _file_system(spark, path)
    return files.exists(location)


def finished_outputs(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders right below ``root`` that a Spark job has finished writing, in order."""
    files, location = _file_system(spark, f"{root}/*/_SUCCESS")
    return sorted(status.getPath().getParent().getName() for status in files.globStatus(location) or [])


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run, at a new path such as those of ``scratch_path``."""
    files, location = _file_system(spark, path)
    files.delete(location, True)
