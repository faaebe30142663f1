"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs need for correct answers (UTC wall clock, ANSI casts) and
# for good plans at scale (adaptive execution with skew splitting).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Parts that shuffles of large tables begin with, at least. Adaptive execution joins
# small ones again. With more than 200, tasks would sort their rows to write them.
MIN_SHUFFLE_PARTS = 200


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def configure_tables(spark: SparkSession) -> SparkSession:
    """Also apply the settings for work on large event tables."""
    parts = max(MIN_SHUFFLE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    return configure(spark)


def build_session(master: str = "local[*]", app: str = "shoplake", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings, for command-line runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from the session; jobs never pick a machine-local folder themselves.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not found and sc.master.startswith("local"):
        # A local-mode session runs every task in this one process, so a folder
        # of this machine is shared by all of them.
        found = tempfile.mkdtemp(prefix="shoplake-")
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "No checkpoint folder is set: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return found.rstrip("/")


def cut_lineage(df: DataFrame, tag: str) -> DataFrame:
    """Write `df` once as Parquet under the shared checkpoint folder and read it back.

    Later steps start from the written files: the plan above is computed once
    (a reliable RDD checkpoint would compute it twice without a cache), lost
    executors do not trigger recomputation, and filters cannot be pushed back
    into the expensive expressions that produced the columns. The files are
    deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/shoplake-cuts/{tag}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(made)
    return spark.read.parquet(path)
