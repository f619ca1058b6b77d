"""Session settings and materialisation helpers shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew-join splitting), UTC timestamps, and Arrow for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A Python worker holds two batches at a time; rows with blocks of vectors or long texts are large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.showConsoleProgress": "false",
    # Repeated keys in a JSON object: the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM's own Unicode case mapping; loading ICU's tables costs seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Noting the Python line of every column expression more than doubles the time to build large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "shelfmark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_sql_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings of ``RECOMMENDED_CONF`` to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and key != "spark.sql.execution.arrow.pyspark.enabled":
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage (iterative deduplication, id assignment) or stage
    streaming state write only below this folder.  It must be set on the
    session; the engine never picks a machine-local folder by itself.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job's state."""
    return f"{checkpoint_root(spark)}/shelfmark-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once, write it below the checkpoint root and read it back.

    Cuts lineage between rounds of iterative jobs: plans stay short, a lost
    executor recomputes from the written table rather than from the first
    round, and nondeterministic columns (such as partition-local ids) are
    fixed once.  Parquet is written in one job, where a reliable RDD
    checkpoint would compute an unpersisted plan twice.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
