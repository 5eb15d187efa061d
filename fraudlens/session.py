"""Session-level helpers: table paths and the shared folder for job outputs.

Jobs write feature tables, models, stores and stream checkpoints under the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can reach. Only
when no such folder is configured and Spark runs in local mode does a job create
one of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder from ``spark.checkpoint.dir``.

    Local sessions without the setting get a fresh folder, which is then also
    registered as the checkpoint folder. Cluster sessions without it fail, since a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="fraudlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, uniquely named path for one run of ``job`` under the shared folder.

    The folder itself appears with the first table Spark writes below it.
    """
    return shared_dir(spark).rstrip("/") + f"/runs/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return it read back.

    Everything computed from the result sees the same rows in the same partitions.
    """
    path = new_run_dir(df.sparkSession, job) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
