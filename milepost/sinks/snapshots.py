"""Named snapshots of a run's trips, used by later runs to extend or restore the mart."""

import itertools
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from milepost.folders import Folder

log = logging.getLogger(__name__)


class SnapshotStore:
    """A folder with one ``<name>/trips`` table per snapshot. A snapshot is never overwritten."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)

    def save(self, trips: DataFrame, name: str | None = None) -> str:
        """Write ``trips`` as a new snapshot and return the name used.

        ``name`` defaults to the current UTC timestamp. If it already exists, a suffix (``_01``, ``_02``, ...) is added.
        """
        name = name or datetime.now(UTC).strftime("%Y%m%d_%H%M%S")
        candidates = itertools.chain(
            [name], (f"{name}_{suffix:02}" for suffix in itertools.count(1))
        )
        unique_name = next(
            candidate
            for candidate in candidates
            if not (self._folder / candidate).exists()
        )
        snapshot_folder = self._folder / unique_name
        snapshot_folder.mark("_started")
        trips.write.parquet((snapshot_folder / "trips").path)
        snapshot_folder.mark("_finished")
        log.info("saved snapshot %s", unique_name)
        return unique_name

    def missing(self, names: Sequence[str]) -> list[str]:
        """Return the names that have no completed snapshot."""
        return [
            name for name in names if not (self._folder / name / "_finished").exists()
        ]

    def load(self, names: Sequence[str]) -> DataFrame | None:
        """Union the trips from the given snapshots by column name, or return None if none of them exist.

        Columns absent from a snapshot are filled with nulls. Missing snapshots are logged and skipped.
        """
        missing = self.missing(names)
        if missing:
            log.warning("skipping missing snapshots: %s", ", ".join(missing))
        dfs = [
            self.spark.read.parquet(f"{self._folder.path}/{name}/trips")
            for name in names
            if name not in missing
        ]
        return (
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                dfs,
            )
            if dfs
            else None
        )
