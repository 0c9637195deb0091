"""Session helpers: a tuned local session and shared scratch locations.

Scratch output (staged tables, saved models, stream checkpoints) goes under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach.  Only a local session, whose executors share the machine, gets a folder
of its own when none is named; a cluster session without one is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "railyard") -> SparkSession:
    """A local session configured the way the library expects to run."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(named: str | None, current: str | None, master: str) -> str:
    """The folder for shared intermediate data.

    The configured folder wins, then the one the context already uses.  With
    neither, a local master gets a temporary folder and any other master
    raises, because its executors could not read a folder of this machine.
    """
    if named or current:
        return named or current
    if master.startswith("local") and not master.startswith("local-cluster"):
        return tempfile.mkdtemp(prefix="railyard-ckpt-")
    raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors of {master} share")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for a local session without any."""
    context = spark.sparkContext
    current = context.getCheckpointDir()
    root = checkpoint_root(spark.conf.get(CHECKPOINT_KEY, None), current, context.master)
    if not current:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
