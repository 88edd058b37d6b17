"""Session-level helpers: where tables and checkpoints live, and listings fixed on shared storage."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    """The session's table folder (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``). Only a local session may
    leave it unset: all its tasks share one disk, so a folder below the warehouse will do."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or f"{warehouse_dir(spark)}/_codeshelf_checkpoints")
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused table folder below the warehouse."""
    return f"{warehouse_dir(spark)}/codeshelf/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, surviving executor loss."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def freeze(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Evaluate a table once, so that later writes cannot change it.

    It is written to shared storage and read back, so the planner knows its true size: joins
    broadcast it while it is small and shuffle beyond that. Readers share out whole files best if these
    hold few rows: ``rows_per_file`` limits them."""
    path = f"{checkpoint_dir(df.sparkSession)}/listings/{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(tasks: dict, max_workers: int = 6) -> dict:
    """Run independent Spark actions from separate threads so their jobs overlap on the
    cluster (the scheduler accepts jobs from several threads). Returns each task's result;
    the first failure is raised after all tasks finish."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    return {name: f.result() for name, f in futures.items()}
