"""Session-level helpers: where a job may write its intermediate and published tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def setting(spark: SparkSession, name: str, default: str = "") -> str:
    """A setting of this library: ``spark.ledgerline.<name>``, or ``ledgerline.<name>`` set in the session.

    ``spark-submit --conf`` passes on only names that begin with ``spark.``.
    """
    return spark.conf.get(f"spark.ledgerline.{name}", None) or spark.conf.get(f"ledgerline.{name}", None) or default


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep state write below this folder, never to a machine-local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder every executor can reach")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/ledgerline/{name}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, name: str) -> str:
    """Where a job keeps what its next run continues from.

    With the setting ``state_root``, that is the same folder each time; otherwise a fresh one.
    """
    root = setting(spark, "state_root")
    return f"{root.rstrip('/')}/{name}" if root else new_run_dir(spark, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists. A fault of the file system is raised, never taken for a no."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())
