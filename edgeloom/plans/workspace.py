"""Storage for intermediate results in the cluster's shared checkpoint folder.

Lineage is truncated in two ways, both of which survive executor loss. A Parquet table suits data
that is read several times: scans prune columns, and the optimizer gets accurate size statistics.
A reliable checkpoint has less fixed overhead, which suits the state of an iterative algorithm.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from edgeloom.plans.introspection import checkpoint_path, estimated_bytes
from edgeloom.sources.filesystem import Folder, ScratchFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = threading.Lock()
_SETTINGS_TO_RESTORE: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()

# A checkpoint inherits its plan's size estimate, and joins multiply estimates, so in a loop the
# estimate soon becomes too large to compute with. Above this limit, a table is written to reset it.
MAX_SIZE_ESTIMATE = 10**600

FrameWithMetrics = tuple[DataFrame, dict[str, Any]]


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    path = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="edgeloom-"))
        path = spark.sparkContext.getCheckpointDir()
    return Folder(spark, path)


def scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Return a unique scratch location under the shared folder, grouped by application id."""
    app_folder = shared_folder(spark) / f"edgeloom-{spark.sparkContext.applicationId}"
    return ScratchFolder(spark, (app_folder / f"{label}-{uuid.uuid4().hex}").path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that stays readable for the rest of the application."""
    return _write_and_read(rows, scratch_folder(rows.sparkSession, label))


def save_with_metrics(
    rows: DataFrame, save: Callable[[DataFrame], DataFrame], **metrics: Column
) -> FrameWithMetrics:
    """Call ``save`` on ``rows`` and compute the named aggregate metrics in the same pass."""
    if not metrics:
        return save(rows), {}
    observation = Observation()
    saved_df = save(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return saved_df, observation.get


class Workspace:
    """Owns the scratch files and caches of one computation, and cleans them up when it ends.

    Use it as a context manager, and call ``keep`` on any saved DataFrame that the result depends on.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self._label = label
        self._folders: dict[DataFrame, ScratchFolder] = {}
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        while self._cached:
            self._cached.pop().unpersist()
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it."""
        folder = scratch_folder(self.spark, self._label)
        saved_df = _write_and_read(rows, folder)
        self._folders[saved_df] = folder
        return saved_df

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Call ``store`` and also return the number of rows written."""
        saved_df, metrics = save_with_metrics(rows, self.store, count=count("*"))
        return saved_df, metrics["count"]

    def checkpoint(self, rows: DataFrame) -> DataFrame:
        """Save ``rows`` as a reliable checkpoint, or as a table if the size estimate needs resetting."""
        if estimated_bytes(rows) > MAX_SIZE_ESTIMATE:
            return self.store(rows)
        sc = self.spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_folder(self.spark).path)
        saved_df = rows.checkpoint()
        self._folders[saved_df] = ScratchFolder(self.spark, checkpoint_path(saved_df))
        return saved_df

    def measure(self, rows: DataFrame, **metrics: Column) -> FrameWithMetrics:
        """Checkpoint ``rows`` and compute the named aggregate metrics in the same pass."""
        return save_with_metrics(rows, self.checkpoint, **metrics)

    def advance(
        self, state: DataFrame | None, next_state: DataFrame, **metrics: Column
    ) -> FrameWithMetrics:
        """Advance one iteration: checkpoint ``next_state`` with its metrics, then release ``state``."""
        state_with_metrics = self.measure(next_state, **metrics)
        self.release(state)
        return state_with_metrics

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows``, preserving partitioning. Lost blocks are recomputed from lineage."""
        self._cached.append(rows.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return rows

    def keep(self, saved_df: DataFrame) -> DataFrame:
        """Exclude a saved DataFrame from cleanup so that it outlives the workspace."""
        del self._folders[saved_df]
        return saved_df

    def release(self, *dfs: DataFrame | None) -> None:
        """Delete the files of DataFrames that are no longer needed, ignoring any this workspace does not own."""
        for df in dfs:
            if df in self._folders:
                self._folders.pop(df).remove()


class ShuffleCleanupWorkspace(Workspace):
    """A workspace that has Spark delete each step's shuffle files as soon as the step's table is written.

    Otherwise shuffle files accumulate across steps until the driver runs garbage collection.
    """

    def store(self, rows: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(self.spark):
            return super().store(rows)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The setting is session-wide, so the last concurrent step restores it."""
    with _SHUFFLE_CLEANUP_LOCK:
        _SETTINGS_TO_RESTORE.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP)
        )
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _SHUFFLE_CLEANUP_LOCK:
            spark.conf.set(SHUFFLE_CLEANUP, _SETTINGS_TO_RESTORE[spark].pop())


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    # Scratch columns are mostly ids and scores, which do not benefit from dictionary encoding.
    rows.write.option("parquet.enable.dictionary", "false").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
