"""Where jobs keep intermediate results: the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallygate.filesystem import TempDirectory

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SCOPED_FOLDERS: ContextVar[list[TempDirectory] | None] = ContextVar(
    "owned_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be accessible to all executors.

    It may be unset only in local mode, where it defaults to a temporary folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if configured:
        return configured
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallygate-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> TempDirectory:
    """Create a shared scratch folder and register it with the enclosing `scratch_scope`, if any."""
    folder = TempDirectory(spark, get_shared_folder(spark), label)
    if (scoped_folders := _SCOPED_FOLDERS.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate results written inside the block when it exits.

    DataFrames created in the block may read those results, so write or collect them before it ends.
    """
    scoped_folders: list[TempDirectory] = []
    token = _SCOPED_FOLDERS.set(scoped_folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(
    rows: DataFrame,
    folder: TempDirectory | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Truncate lineage by writing `rows` to the shared folder and reading them back.

    Like a checkpoint, this survives executor loss. Unlike a checkpoint, it gives downstream joins
    accurate size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    path = (folder or create_scratch_folder(spark, "rows")).path
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the block and delete the files on exit."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield materialize(rows, folder, partition_by)
    finally:
        folder.remove()


class IterationState:
    """The materialized state of an iterative algorithm. Only the latest state stays on disk."""

    def __init__(self) -> None:
        self._folder: TempDirectory | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, "state"
        )
        state_df = materialize(rows, self._folder)
        if previous:
            previous.remove()
        return state_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the block exits. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
