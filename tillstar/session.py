"""Session helpers: the shared folder for written tables and the recommended settings."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins and
# shuffle sizes at runtime (broadcast only after measuring a side, skew splitting,
# partition coalescing); a UTC session keeps wall-clock timestamps unshifted. Shuffle files
# go when their query ends, or the many steps of one job would fill the disk together.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# A shuffle of the warehouse jobs is dealt out to at least so many parts, which adaptive execution joins
# again up to PART_SIZE. Shuffled lines compress to about a fourteenth of what they take in memory, so the
# memory of a task would otherwise grow with the feeds until it spills. Up to 200 parts need no sort.
LEAST_PARTS = 200
PART_SIZE = "24m"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "tillstar") -> SparkSession:
    """A local session for development and tests, with the recommended settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs rely on (session time zone, AQE, dynamic overwrite, disk space)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def apply_warehouse_conf(spark: SparkSession) -> None:
    """The recommended settings, and shuffles in parts whose size does not grow with the feeds."""
    apply_recommended_conf(spark)
    parts = max(LEAST_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", PART_SIZE)


def shared_folder(spark: SparkSession) -> str:
    """The folder shared by all executors where jobs may write tables and checkpoints.

    It is the checkpoint folder named by ``spark.checkpoint.dir``. When the setting is
    missing, a local session gets a fresh private folder; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        named = tempfile.mkdtemp(prefix="tillstar-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir().rstrip("/")
