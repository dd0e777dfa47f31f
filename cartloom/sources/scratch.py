"""Intermediate results stored in the cluster's shared checkpoint directory to survive executor failures."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from cartloom.sources.folders import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_checkpoints: WeakSet[DataFrame] = WeakSet()
_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a local temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when the application or enclosing ``short_lived_scratch`` exits."""
    folder = TemporaryFolder(spark, shared_folder(spark), label)
    if scope := _scope.get(None):
        scope.callback(folder.discard)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch directories created in this block on exit, so they don't accumulate in long-running streams."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputation, or return it unchanged if it is already checkpointed."""
    if df not in _checkpoints:
        shared_folder(df.sparkSession)
        df = df.checkpoint()
        _checkpoints.add(df)
    return df


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Iterative jobs use this instead of a checkpoint, which inherits the optimizer's size estimate and compounds its
    error with every join. A Parquet table has accurate size statistics and supports column pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
