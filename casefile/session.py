"""Session settings and the shared folders a job writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a cluster session should carry for these jobs: adaptive execution re-plans
# joins from measured sizes, coalesces small shuffle partitions and splits skewed ones
# (one city may hold a large share of all incidents). Shuffle partitions are sized by
# bytes rather than by count, so the same settings hold from gigabytes to hundreds of
# terabytes: scans split at 256 MB, shuffles aim at 256 MB per partition, and a
# partition five times the median and above 512 MB counts as skewed and is split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "casefile",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``shuffle_partitions`` is the initial shuffle width; adaptive execution coalesces it
    by the advisory size. On a cluster, set it to at least the total executor cores
    (for example 4,000 on 1,000 four-core executors), so that the largest shuffles start
    wide and are coalesced down rather than spilling.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their tables, quarantines and stream progress below it, so that a lost
    executor never takes a result with it. The folder must be set on the session
    (``spark.checkpoint.dir``); it is never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder for one job's outputs under the checkpoint root.

    With ``fresh`` the folder name carries a new unique suffix, for runs that must not
    see an earlier run's progress.
    """
    path = f"{checkpoint_root(spark)}/casefile/{job}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path
