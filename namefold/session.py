"""Session helpers: a tuned local session and the shared folder for stored stages."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and splits
# skewed partitions at run time; UTC keeps calendar days stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "namefold",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the recommended settings (for tests and small runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("NAMEFOLD_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a shared file system).
    A local session without the setting uses a folder in its warehouse
    (``spark.sql.warehouse.dir``).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/namefold-stages"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path
