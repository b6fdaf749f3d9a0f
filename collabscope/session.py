"""Session helpers: shared work folders and a local session for trying things out.

Jobs that write files (stages, exports, Arrow files, streaming checkpoints)
need a folder that every executor can reach. On a cluster that is the folder
named by ``spark.checkpoint.dir``; jobs create their own sub-folders under it.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for this session, from ``spark.checkpoint.dir``.

    In local mode an unset checkpoint folder is replaced by a new temporary
    folder (and registered as the checkpoint folder). On a cluster an unset
    value is an error, since a machine-local folder is not visible to all
    executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir adds a per-application sub-folder; its parent is the
        # folder the cluster configured.
        return current.rstrip("/").rsplit("/", 1)[0]
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        sc.setCheckpointDir(conf_value)
        return conf_value.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "so that stages and checkpoints survive executor loss"
        )
    folder = tempfile.mkdtemp(prefix="collabscope-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has somewhere to write."""
    shared_dir(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "collabscope") -> SparkSession:
    """A local session with the settings the library is tested with."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark
