"""Session construction and shared scratch locations.

Jobs that need to cut lineage or stage output write below the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, unlike a machine-local temporary directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every emporia job relies on: adaptive execution re-plans joins and
# shuffle partition counts from measured sizes, and skewed join partitions are
# split at run time (a single product or customer can hold a large share of
# the rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of DataFrames that are no longer referenced are
    # removed by Spark's cleaner.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "emporia",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with emporia's defaults applied.

    ``master`` is left to the cluster manager when None.  ``conf`` entries
    override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session.

    Reads ``spark.checkpoint.dir`` and falls back to the folder set with
    ``SparkContext.setCheckpointDir``.  Raises when neither is set, because a
    machine-local default would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the configured root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/emporia-{name}-{uuid.uuid4().hex[:12]}"
