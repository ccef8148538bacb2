"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Session settings the engine relies on. UTC keeps zone-less text and grid
# minutes identical on every executor; AQE coalesces small shuffles and splits
# skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "myoflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Stores, models and stream checkpoints that a job creates on its own go
    below it, so they survive the loss of any executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        os.makedirs(fallback, exist_ok=True)
        sc.setCheckpointDir(fallback)
    return work_dir(spark)


def sub_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_dir(spark).rstrip("/"), *parts])


def state_dir(spark: SparkSession, *parts: str) -> str:
    """Where stores, quarantines, stream progress and models lie: below the folder
    ``myoflow.state.dir``, where the next application finds them, or if that is
    unset below the checkpoint folder, which every application has anew."""
    configured = spark.conf.get("myoflow.state.dir", None)
    return "/".join([(configured or work_dir(spark)).rstrip("/"), *parts])


_WRITTEN: list[str] = []


def materialize(df, label: str):
    """Write ``df`` once as Parquet below the shared work folder and read it
    back: later steps read the stored rows instead of recomputing (and
    re-sampling) the lineage, and a lost executor cannot lose them."""
    import uuid
    spark = df.sparkSession
    path = sub_dir(spark, "tables", f"{label}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    _WRITTEN.append(path)
    return spark.read.parquet(path)


def release_tables(spark: SparkSession) -> int:
    """Delete the intermediate tables this process wrote with ``materialize``.

    Call it once the results that read them have been collected or written.
    Only folders created here are removed. Returns how many were removed.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    removed = 0
    while _WRITTEN:
        path = jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop())
        if path.getFileSystem(conf).delete(path, True):
            removed += 1
    return removed
