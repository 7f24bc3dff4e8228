"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "logwell", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI.

    Shuffles start at 2,000 partitions, merged at run time towards 256 MB each;
    a full-history run over a very large table should raise
    ``spark.sql.shuffle.partitions`` to about its shuffled bytes / 256 MB. Extra
    ``conf`` entries override the defaults.
    """
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # Start shuffles wide and let adaptive execution merge small partitions
        # towards the advisory size; it cannot split a partition that is too big.
        "spark.sql.shuffle.partitions": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Sketches and quantiles stay hashed for as many groups as a task meets.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Checkpoint files of merged batches are removed once nothing references them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(conf)
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs keep their stream checkpoints and intermediate tables below it, so a
    lost executor or a restarted driver finds them again.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_DIR_CONF} is not set; point it at a shared folder")
    return root.rstrip("/")


def use_checkpoint_root(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the session's ``spark.checkpoint.dir``.

    The context takes the setting when it starts; a value set on the session
    later is applied here. Returns the folder in use.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def fresh_subdir(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder name under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
