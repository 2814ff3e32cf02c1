"""Intermediate results, written to the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tiffin.storage.files import ManagedFolder

Metrics = dict[str, Any]

# Skip the _SUCCESS marker for folders that are only read after their write has returned.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Ids and JSON have few long repeated sequences, so they only compress well with entropy coding.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_run_folders: dict[str, ManagedFolder] = {}
_run_folders_lock = threading.Lock()


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path in this application's own folder under ``spark.checkpoint.dir``."""
    app_id = spark.sparkContext.applicationId
    with _run_folders_lock:
        if app_id not in _run_folders:
            _run_folders[app_id] = ManagedFolder(spark, _get_checkpoint_dir(spark))
        return _run_folders[app_id].new_path()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch data. DataFrames that read from it become invalid."""
    with _run_folders_lock:
        folder = _run_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write the rows to Parquet with the given writer ``options`` and return a scan of the files.

    This truncates lineage like a checkpoint. Unlike a checkpoint, it allows column pruning
    downstream and gives the planner accurate size statistics for broadcast decisions.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.options(**NO_SUCCESS_FILE_OPTIONS, **options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, path: str | None = None, **metrics: Column
) -> tuple[DataFrame, Metrics]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows, path), observation.get


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the rows and an observation that holds the named aggregates once they are written.

    Do not shuffle between this call and the write: retried tasks are counted exactly once only in
    the final stage of a job.
    """
    observation = Observation()
    aggregates = (value.alias(name) for name, value in metrics.items())
    return rows.observe(observation, *aggregates), observation


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
    return context.getCheckpointDir()
