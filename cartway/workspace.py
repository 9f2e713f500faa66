"""Helpers for the shared checkpoint and staging directory, and for running steps concurrently."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlsplit(configured_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _get_local_dir(sc.master))
    return sc.getCheckpointDir()


def _get_local_dir(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONFIG} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="cartway-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's files."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, **write_options: str) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as Parquet so the planner knows the actual size.

    A checkpoint retains the planner's size estimate. With iterative self-joins, that estimate is
    squared on every iteration, until computing it takes longer than the job itself.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "stage")
    rows.write.options(**write_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    This lets low-parallelism stages of one step overlap with high-parallelism stages of another.
    If a step fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
