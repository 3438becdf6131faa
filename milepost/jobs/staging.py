"""Incremental staging of rail segments per source, so that each run processes only changed sources."""

import logging
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.folders import Folder
from milepost.functions.text import ends_with
from milepost.operators.joins import lookup_join
from milepost.operators.lineage import scratch_scope, scratch_table
from milepost.operators.selection import first_per_group
from milepost.plans.feeds import get_latest_downloads
from milepost.plans.rail_segments import (
    SEGMENT_COLUMNS,
    SEGMENTS_SCHEMA,
    extract_segments,
)
from milepost.sinks.store import LOAD_NO, TableStore
from milepost.sources.archives import unpack
from milepost.sources.columns import empty_dataframe
from milepost.sources.files import list_files
from milepost.sources.gtfs import Timetable

log = logging.getLogger(__name__)

_SOURCE_COLUMNS = ("url", "operator", "country")
_VERSION_COLUMNS = ["path", "size_bytes", "modified_at"]


class FeedStaging:
    """Stages the segments of each source's latest download. A source is identified by URL, operator and country.

    Each source has its own partition folder, and a register table tracks which download it contains. Both are
    committed together, so a newer download replaces its source's segments even if it has no segments itself.
    """

    _REGISTER = (
        "source_key string, url string, operator string, country string, feed_id bigint, fetched_at timestamp, "
        "earlier_load int"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._store = TableStore(spark, folder)

    def register(self) -> DataFrame:
        """Return each source's current download and the ``load_no`` that staged it. Every load rewrites this table."""
        latest = self._store.read_loads(
            "register", self._REGISTER, self._store.loads()[-1:]
        )
        return latest.withColumn(LOAD_NO, F.coalesce("earlier_load", LOAD_NO)).drop(
            "earlier_load"
        )

    def _current_folders(self, register: DataFrame) -> list[str]:
        """Return the partition folders referenced by the register. A source without segments has no folder."""
        partition_names = F.collect_list(F.concat(F.lit("source_key="), "source_key"))
        folders = []
        for load_no, partitions in (
            register.groupBy(LOAD_NO).agg(partition_names).toLocalIterator()
        ):
            load_folder = Folder(self._spark, self._store.path("segments", load_no))
            folders += [
                f"{load_folder.path}/{name}"
                for name in set(partitions).intersection(load_folder.names())
            ]
        return folders

    def segments(self) -> DataFrame:
        """Return the staged segments of all sources with their ``url``. Superseded partitions are not read."""
        register = self.register()
        staged = empty_dataframe(self._spark, SEGMENTS_SCHEMA)
        if folders := self._current_folders(register):
            staged = self._spark.read.schema(SEGMENTS_SCHEMA).parquet(*folders)
        with_urls = lookup_join(staged, register.select("feed_id", "url"), ["feed_id"])
        return with_urls.select("feed_id", "url", *SEGMENT_COLUMNS[1:])

    def _load(
        self, timetable: Timetable, countries: DataFrame | None, entries: DataFrame
    ) -> None:
        unchanged = (
            self.register()
            .withColumnRenamed(LOAD_NO, "earlier_load")
            .join(entries, "source_key", "left_anti")
        )
        # Safe to broadcast: a load has at most sources_per_load sources.
        keys = F.broadcast(entries.select("feed_id", "source_key"))
        with scratch_scope():
            segments = (
                extract_segments(timetable, countries)
                .join(keys, "feed_id")
                .hint("rebalance", "source_key")
            )
            tables = {
                "segments": segments,
                "register": unchanged.unionByName(entries, allowMissingColumns=True),
            }
            self._store.append(tables, partition_by={"segments": "source_key"})

    def stage(
        self,
        timetable: Timetable,
        countries: DataFrame | None,
        calls_per_load: int = 100_000_000,
        sources_per_load: int = 2000,
    ) -> DataFrame:
        """Stage downloads that are newer than their source's staged version. Older downloads are ignored.

        Returns each input source's latest download with its ``status``: ``added``, ``replaced`` or ``reused``.
        Sources are committed in loads of at most ``calls_per_load`` stop times, and a larger source gets its own
        load. An interrupted run therefore loses at most one load, and the next run resumes with the remainder.
        """
        source_key = F.md5(F.to_json(F.array(*_SOURCE_COLUMNS)))
        incoming = get_latest_downloads(timetable.feeds, _SOURCE_COLUMNS).select(
            source_key.alias("source_key"), *_SOURCE_COLUMNS, "feed_id", "fetched_at"
        )
        version = F.struct("fetched_at", "feed_id")
        existing = self.register().select("source_key", version.alias("held"))
        status = (
            F.when(F.isnull("held"), "added")
            .when(version > F.col("held"), "replaced")
            .otherwise("reused")
        )
        sources = incoming.join(existing, "source_key", "left").select(
            *incoming.columns, status.alias("status")
        )
        sources = scratch_table(sources)

        call_counts = timetable.stop_times.groupBy("feed_id").count()
        pending = scratch_table(
            sources.filter("status != 'reused'")
            .join(call_counts, "feed_id", "left")
            .fillna(0, ["count"])
        )
        while (
            next_batch := pending.select("feed_id", "count")
            .orderBy("feed_id")
            .take(sources_per_load)
        ):
            feed_ids, sizes = zip(*next_batch)
            feed_ids = feed_ids[
                : max(sum(total <= calls_per_load for total in accumulate(sizes)), 1)
            ]
            entries = pending.filter(F.col("feed_id") <= feed_ids[-1]).select(
                *incoming.columns
            )
            self._load(timetable.only(feed_ids), countries, entries)
            log.info("staged %d sources", len(feed_ids))
            pending = pending.filter(F.col("feed_id") > feed_ids[-1])
        return sources

    def summary(self) -> DataFrame:
        """Return each source's download with its segment count, cross-border count and earliest service date."""
        segment_stats = (
            self.segments()
            .groupBy("feed_id")
            .agg(
                F.count("*").alias("segments"),
                F.count_if("is_cross_border").alias("cross_border"),
                F.min("service_date").alias("first_date"),
            )
        )
        return (
            self.register()
            .select("feed_id", "url")
            .join(segment_stats, "feed_id", "left")
            .fillna(0, ["segments", "cross_border"])
        )


class ArchiveStaging:
    """Stages segments from a collection of feed archives. Each archive is one feed, with its file name as operator.

    A register table maps each archive of the latest run to its load. An archive whose path, size and modification
    time are unchanged is not unpacked again, and loads that contain no current archive are not read.
    """

    _REGISTER = (
        "file_id bigint, path string, size_bytes bigint, modified_at timestamp, feed_id bigint, unpacked_in int, "
        "country string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._unpacked = TableStore(spark, f"{folder}/unpacked")
        self._latest_run = TableStore(spark, f"{folder}/latest_run")

    def _register(self) -> DataFrame:
        return self._latest_run.read("archives", self._REGISTER)

    def _load(self, archives: DataFrame) -> int:
        unpacked = unpack(archives)
        timetable = unpacked.as_timetable()
        return self._unpacked.append(
            {
                "segments": extract_segments(timetable),
                "routes": timetable.routes.select("feed_id", "route_id"),
                "unreadable": unpacked.unreadable().selectExpr("file_id AS feed_id"),
            }
        )

    def stage(self, files: DataFrame, country: str | None = None) -> None:
        """Sync the staged segments to the latest ``.zip`` file at each path. Unreadable archives are skipped."""
        archives = files.filter(ends_with("path", ".zip"))
        latest = first_per_group(
            archives.select("file_id", *_VERSION_COLUMNS),
            ["path"],
            [F.desc("modified_at"), F.desc("file_id")],
        )
        with scratch_scope():
            current = scratch_table(
                latest.join(self._register().drop("file_id"), _VERSION_COLUMNS, "left")
            )
            pending = current.filter("unpacked_in IS NULL")
            load_no = (
                None
                if pending.isEmpty()
                else self._load(archives.join(pending, "file_id", "left_semi"))
            )
            register_columns = {
                "feed_id": F.coalesce("feed_id", "file_id"),
                "unpacked_in": F.coalesce("unpacked_in", F.lit(load_no)),
                "country": F.lit(country).cast("string"),
            }
            self._latest_run.replace(
                {"archives": current.withColumns(register_columns)}
            )

    def stage_folder(self, folder: str, country: str | None = None) -> None:
        """Stage all archives in a folder, recursively."""
        self.stage(list_files(self._spark, folder, pattern="*.[zZ][iI][pP]"), country)

    def _read(self, table: str, schema: str) -> DataFrame:
        register = self._register().withColumnRenamed("unpacked_in", LOAD_NO)
        load_numbers = [
            load_no for (load_no,) in register.select(LOAD_NO).distinct().collect()
        ]
        staged = self._unpacked.read_loads(table, schema, load_numbers).drop("country")
        return lookup_join(staged, register, ["feed_id", LOAD_NO], "inner")

    def segments(self) -> DataFrame:
        """Return the segments of the latest run, with the archive's file id as ``feed_id``."""
        return self._read("segments", SEGMENTS_SCHEMA).selectExpr(
            "file_id AS feed_id", *SEGMENT_COLUMNS[1:]
        )

    def routes(self) -> DataFrame:
        """Return the route ids listed in the archives of the latest run."""
        return self._read("routes", "feed_id bigint, route_id string").selectExpr(
            "file_id AS feed_id", "route_id"
        )

    def unreadable(self) -> DataFrame:
        """Return the archives of the latest run that were skipped as unreadable."""
        return self._read("unreadable", "feed_id bigint").select("file_id", "path")
