"""Helpers for materializing intermediate results so that they survive executor loss."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from milepost.folders import Folder, TemporaryFolder
from milepost.session import is_single_process

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()
_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def _create_warehouse_subfolder(spark: SparkSession) -> str:
    warehouse = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse.uri.startswith("file:") and not is_single_process(spark):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return TemporaryFolder(spark, warehouse.path, "scratch").path


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's part of the shared folder that ``spark.checkpoint.dir`` names.

    Without that setting it lies in the session's warehouse, provided that all tasks are sure to see it.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(_CHECKPOINT_DIR_KEY, None)
                or _create_warehouse_subfolder(spark)
            )
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that lasts as long as the enclosing ``scratch_scope``, or the application."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), purpose)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder.path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table.

    This is slower to write than a checkpoint, but allows column pruning and gives the planner accurate sizes.
    Iterative algorithms need that: a checkpoint inherits its plan's size estimate, which every self-join squares.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def scratch_tables(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, each as a ``scratch_table``."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(scratch_table, df) for df in dfs)
    )


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables and folders created inside the block on exit.

    Yields a version of ``scratch_table`` bound to the outer scope, for results that must outlive the block.
    """
    outer_context = copy_context()
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield lambda rows: outer_context.copy().run(scratch_table, rows)
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
