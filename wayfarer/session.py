"""Spark session defaults and the shared checkpoint folder.

Jobs read `spark.checkpoint.dir` from the running session so that lineage cuts
and streaming state land in the folder the cluster shares.  Only a session that
has none (a laptop or a test run) gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "wayfarer",
                  driver_memory: str = "16g") -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a scratch one only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="wayfarer-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write `df` to the shared checkpoint folder and continue from the stored copy.

    Used where one derived table feeds several later steps, so it is computed
    once, and where a long lineage should not be replayed after an executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffled(df):
    """The same rows, joined by dealing both sides out by key instead of copying one side whole to every task.

    Spark guesses the size of a derived table, also of a materialized one, from the
    compressed files it came from.  So it takes tables that grow with the input for small ones.
    """
    return df.hint("merge")


def stored_table(df, name: str, out_dir: str | None = None):
    """Write `df` as table `name` to `out_dir`, or to a fresh folder below the checkpoint folder, and return the stored rows."""
    path = f"{out_dir.rstrip('/')}/{name}" if out_dir else scratch_path(df.sparkSession, name)
    df.write.mode("overwrite" if out_dir else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
