"""Session helpers and the shared scratch folder used by multi-step jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Scratch folders made by this process and not yet removed.
_made: set[str] = set()


def build_session(app_name: str = "plume", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def job_session(app_name: str) -> SparkSession:
    """The session of a submitted job: master, partitions and resources are those given to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config("spark.sql.session.timeZone", "UTC").getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without one gets a fresh private folder; a cluster
    session must name shared storage, because executors can be lost and state
    written to one machine's disk would be lost with them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running multi-step jobs")
    root = tempfile.mkdtemp(prefix="plume-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    _made.add(path)
    return path


def remove_scratch_dir(spark: SparkSession, path: str) -> None:
    """Removes a folder that :func:`new_scratch_dir` made in this process, once no result reads from it."""
    _made.remove(path)  # any other path is an error
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def table_path(base: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"
