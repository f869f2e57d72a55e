"""Session helpers: sensible defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Of stored tables: about a third smaller than with Spark's default.
TABLE_COMPRESSION = "zstd"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "supplyscope") -> SparkSession:
    """A session configured the way the jobs expect.

    ANSI mode stays on so a bad cast fails instead of turning into NULL,
    adaptive execution re-plans joins and partition counts at runtime, and the
    session time zone is UTC so load stamps and dates do not move.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  Only when the setting is absent (a local run or
    a test) is a fresh temporary folder created and registered.
    """
    existing = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not existing:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="supplyscope-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that several
    steps can read it without computing it again."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", TABLE_COMPRESSION).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
