"""Session helpers: the shared work folder and a session builder for local use."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session configured the way the jobs expect (AQE on, UTC, no web UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName("amaka")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. On a cluster that setting must
    name a folder every executor can reach; only a local-mode session without
    it gets a private temporary folder.
    """
    root = _conf(spark, CHECKPOINT_KEY)
    if root is None:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            return os.path.dirname(existing.rstrip("/"))
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="amaka-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared work folder."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts lineage (deep plans stop growing, and a lost executor re-reads
    the written files instead of recomputing the whole plan) and pins derived
    values: doubles such as means or sums can differ in their last bits
    between two evaluations of the same plan, because aggregation order
    depends on task timing. Anything later compared for equality (ranks,
    bins, trim thresholds) is materialised once through this function. Unlike
    an eager ``checkpoint``, the plan runs once.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
