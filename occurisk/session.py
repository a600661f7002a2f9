"""Session helpers: a local session for development and tests, and the shared
folder where jobs put checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "occurisk", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on,
    UTC session time, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings.

    Jobs that cut lineage or keep streaming state write beneath it; it must
    be on storage every executor can reach. A session with a local master may
    leave it unset and gets a fresh temporary folder; on a cluster an unset
    folder is an error."""
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a shared folder")
        value = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write `df` as a Parquet table under the shared folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation, and it
    gives the planner the table's true size, so that a later join broadcasts
    it only when it is small enough."""
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
