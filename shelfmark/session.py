"""Session settings and the shared work folder.

Jobs that need to cut lineage or keep state (checkpoints, versioned tables, streaming
progress) write under the folder the cluster names in ``spark.checkpoint.dir``.  It is
read from the running session; :func:`build_session` only fills it in when unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution (coalescing, skew-join
# splitting, broadcast conversion at runtime), UTC days and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "shelfmark",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is used only when the cluster names none of its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when none is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def shared_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder under the shared checkpoint folder, new for this run when ``unique``."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    path = "/".join([root, "shelfmark", *parts])
    return f"{path}/{uuid.uuid4().hex}" if unique else path


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and return it read
    back.  This cuts the lineage like a reliable checkpoint, but computes the plan only
    once (a checkpoint of an uncached plan runs it a second time to write the files), and
    a lost executor re-reads the written files instead of recomputing the inputs."""
    spark = df.sparkSession
    path = shared_dir(spark, "materialized", name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
