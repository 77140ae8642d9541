"""Session settings and the shared work folder.

Jobs that materialise intermediate results (checkpoints, stream state,
snapshot tables created for a run) put them under the folder the cluster names
in ``spark.checkpoint.dir``. On a cluster that folder is shared storage; a
machine-local temporary folder is only used when the setting is missing and
Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "horizonlog",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing.

    The cluster's ``spark.checkpoint.dir`` wins. Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so that checkpoints survive the loss of an executor")
        configured = tempfile.mkdtemp(prefix="horizonlog-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/horizonlog-work/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Cut lineage by writing ``df`` as Parquet under the shared checkpoint folder.

    Unlike an eager ``checkpoint()``, which runs the plan once to count and
    again to write, this computes the plan once; the result is read back
    with its schema, so losing an executor later never recomputes it.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def fresh_name(prefix: str) -> str:
    """A unique catalog identifier, for tables a run creates for itself."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
