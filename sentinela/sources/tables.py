"""Typed access to the input tables and to the job's scratch and output zones.

Input tables are Parquet datasets named after the table under one root folder
(``<root>/<name>.parquet``).  Reads are lazy: Catalyst prunes the columns a job
uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sites",
    "patients",
    "readings",
    "sensor_feed",
    "visits",
    "weather_payloads",
    "weather_hourly",
    "air_quality",
    "flu_notifications",
    "fever_cases",
    "public_visits",
    "reviews",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster the setting is required because executors cannot see a machine's
    local disk.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="sentinela-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf)
    return conf


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared folder for one run."""
    return os.path.join(shared_dir(spark), "sentinela", f"{label}-{uuid.uuid4().hex}")


def written_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that several uses compute it once.

    The rows, and ids that depend on how they were split, then stay as they are
    when an executor is lost.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
