"""Spark session helpers shared by the jobs and the tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock arithmetic and adaptive execution
# (coalescing of small shuffle partitions, skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "geomarts", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings the marts need to an existing session.

    Only SQL settings that can change at runtime are touched; the session time
    zone is pinned to UTC because every event time is a UTC wall-clock value.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # The JVM never compiles methods above 8,000 bytes. Joins that judge pairs by long conditions would
    # be generated as one such method; below this limit Spark splits them into methods that run fast.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    base = checkpoint_base(spark, required=False)
    if base and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)


def checkpoint_base(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    On a cluster the setting is required: staged files and checkpoints must live
    on storage every executor can reach. A local-mode session without the
    setting (a developer's machine) gets a fresh scratch folder instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that cut lineage or stage files need a shared folder"
            )
        base = tempfile.mkdtemp(prefix="geomarts-local-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/") if base else None


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint folder."""
    base = checkpoint_base(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan would otherwise grow round after round (iterative
    algorithms) or where an estimator needs a stable row order over several passes.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_base(spark))
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` to the shared work folder and read it back.

    Spark knows the size of stored rows, so it sends a short table to every task of a join and leaves
    the other side where it is.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
