"""Session settings and shared working folders.

Jobs that write intermediate tables, or cut lineage with ``checkpoint()``,
need a folder every executor can reach.  That is the cluster's
``spark.checkpoint.dir``.  Only a session on a ``local`` master may fall back
to a private temporary folder, since there driver and executors share one
machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs on a cluster: adaptive execution coalesces
# the many small shuffle partitions of the report stages and splits skewed
# ones (one country carries a large share of the rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # Streaming de-duplication state lives on executor disks, not in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "waterbalance",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads the session's checkpoint folder.  When none is set and the master is
    local, a private temporary folder is created and registered; on a cluster
    the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext rely on the setting alone.
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors can reach")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder all executors can reach")
    folder = tempfile.mkdtemp(prefix="waterbalance-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


_work_dirs: list[str] = []  # handed out by this process


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    path = f"{shared_dir(spark)}/work/{label}-{uuid.uuid4().hex}"
    _work_dirs.append(path)
    return path


def release_work(spark: SparkSession) -> None:
    """Delete the work folders this process made: staged tables, and what jobs
    over a tables folder wrote.  Call it once their results have been read or
    written elsewhere; tables still read from those folders stop working."""
    while _work_dirs:
        delete_folder(spark, _work_dirs[-1])
        _work_dirs.pop()


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this process made, on any file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint files live in the shared folder, so a lost executor does
    not force the upstream scan to run again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared folder and
    return the table read back: an intermediate table that later stages can
    read (more than once) without recomputing it, and that survives the loss
    of the executors that computed it."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = [
    "RECOMMENDED_CONF", "build_session", "delete_folder", "shared_dir", "new_work_dir",
    "materialize", "path_exists", "release_work", "stage",
]
