"""Where jobs keep durable state and written tables.

Jobs write their tables and streaming progress under the folder that the
cluster names in ``spark.checkpoint.dir``: a shared file system that every
executor and the driver can reach, so written tables and checkpoints survive
the loss of any executor. A local session without that setting gets a fresh
scratch folder of its own; a cluster session without it is refused, because a
machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session has none."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a shared folder such as an HDFS or "
                "object-store path before running jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="shoplens-")
        spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_root(spark: SparkSession) -> str:
    """Folder that holds the tables written by jobs of this library."""
    return f"{checkpoint_root(spark)}/shoplens-tables"


def table_path(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """Location of the written table ``name``: inside ``output_dir`` if given."""
    base = output_dir.rstrip("/") if output_dir else table_root(spark)
    return f"{base}/{name}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system object and ``Path`` for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` on the same file system."""
    fs, src = hadoop_fs(spark, source)
    _, dst = hadoop_fs(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {source} to {target}")
