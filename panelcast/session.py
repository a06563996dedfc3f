"""Where jobs read their tables and write their own.

Jobs read input tables as Parquet from a data folder passed in by the
caller. Tables that a job writes go under the shared folder the cluster
names in ``spark.checkpoint.dir``, so every executor sees them and a lost
executor never loses a finished table. Only a local session without that
setting gets a scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    When neither is set, a local session gets a fresh scratch folder, which
    is also registered as its checkpoint folder; any other session must set
    the shared folder, since a machine-local one is not visible to executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="panelcast-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def lake_root(spark: SparkSession, data_dir: str) -> str:
    """The root of the layered tables built from one data folder.

    It depends on the shared folder and the data folder only, so a later
    session finds the tables, models and track record of the sessions before.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/lake-{tag}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
