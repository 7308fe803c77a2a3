"""Session-level helpers: the shared work folder and a session for local runs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir`` (the cluster's setting).

    Every job that needs scratch space (staging copies, streaming checkpoints,
    lineage cuts) writes below this folder, so lost executors never take
    intermediate results with them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/reconspark/{name}-{uuid.uuid4().hex[:12]}"


def shared_files(path: str):
    """File system of a shared folder and the path in it, for tasks that read or write single files."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri("/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path)


def local_session(cores: int = 8, app: str = "reconspark") -> SparkSession:
    """A local session with settings sized for a few cores (tests, small runs)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
        # Small files are split too, so that all cores read and parse them.
        .config("spark.sql.files.openCostInBytes", "256k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
