"""Spark session defaults and the shared work folder.

Jobs never pick a machine-local scratch folder: intermediate tables, report
files and versioned tables of a run live under the folder the cluster names in
``spark.checkpoint.dir`` (or one passed explicitly).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app_name: str = "caleta", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs are written for.

    AQE re-plans at runtime (partition coalescing, skew-join splitting); the
    session time zone is UTC because every stored timestamp is UTC. Streams keep
    their state in RocksDB, since it is never dropped and may outgrow memory.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, one is set under the session's warehouse
    folder (the cluster's shared table store), never in a machine-local
    temporary folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    try:
        configured = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        configured = None
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/caleta-checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one run's outputs."""
    base = checkpoint_folder(spark)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/caleta-{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The rows are written to the shared checkpoint folder, so they survive the
    loss of the executors that computed them.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame) -> DataFrame:
    """Compute a large ``df`` once and read it back from Parquet files in the shared checkpoint folder.

    Those take a small part of the disk that ``materialize`` needs, and later steps read only their own columns.
    """
    folder = run_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def utc_now() -> _dt.datetime:
    """Current UTC time, truncated to microseconds (Spark's timestamp precision)."""
    return _dt.datetime.now(_dt.timezone.utc)
