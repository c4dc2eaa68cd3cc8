"""Materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = Lock()
_pinned: WeakSet[DataFrame] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's part of the folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        # A SparkContext started with this setting already has a checkpoint directory.
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(configured_dir or _create_temporary_folder(sc.master))
        return sc.getCheckpointDir()


def _create_temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="auditframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for temporary output."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint.

    This truncates the lineage and keeps rows, partitioning and order stable across repeated
    reads and executor loss. An already pinned DataFrame is returned as is.
    """
    if rows not in _pinned:
        get_shared_folder(rows.sparkSession)
        rows = rows.checkpoint()
        _pinned.add(rows)
    return rows


def write_through(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Round-trip ``rows`` through Parquet on shared storage to get accurate size statistics.

    A checkpoint inherits its plan's size estimate. In an iterative self-join, that estimate is
    squared on every iteration, until computing it takes longer than the job itself.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, view_name: str) -> DataFrame:
    """Checkpoint ``rows`` and register them as a temp view, replacing any existing one."""
    pin(rows).createOrReplaceTempView(view_name)
    return rows.sparkSession.table(view_name)
