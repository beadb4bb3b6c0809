"""Spark session settings and the shared scratch folder.

Jobs that cut lineage or stage data write under the folder the cluster
names in `spark.checkpoint.dir`.  Only a local-mode session that names no
folder gets a fresh one on the local disk, which there is the shared disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions; Spark removes
# checkpoint files it no longer references; streaming state lives in RocksDB,
# off the JVM heap, so large keyed state does not pressure executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


#: Rows that a task may have to sort; see `gathered`.
ROWS_PER_TASK = 1_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "orderlake", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a fresh one in local mode if unset.

    In local mode the machine's own disk is the only (and so the shared)
    storage.  On a cluster an unset folder is an error: a machine-local
    path would not be visible to the executors or survive their loss.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage data need a shared folder")
    root = tempfile.mkdtemp(prefix="orderlake-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return checkpoint_root(spark) or root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return os.path.join(ensure_checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def repartitioned(df: DataFrame, *keys: str) -> DataFrame:
    """`df` dealt by `keys` to all shuffle partitions, however few bytes they hold.

    For rows that are small but take long to work on: adaptive execution would gather them in a few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """`df` moved so that the rows of `keys` meet in one task, for work that sorts all rows of a task.

    More rows get more tasks, as Spark's own number is fixed and each would need ever more memory.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = 0 if df.isStreaming else -(-df.count() // ROWS_PER_TASK)
    return df.repartition(needed, *keys) if needed > usual else df.repartition(*keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    ensure_checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet below the shared checkpoint folder and read it back.

    For large results that several steps read: columns take a fraction of a checkpoint's room, and each
    step reads only those that it needs.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
