"""Streaming registry of incoming feed archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.text import ends_with
from milepost.operators.joins import lookup_join
from milepost.operators.lineage import scratch_table
from milepost.sinks.store import KeyedTable
from milepost.sources.gtfs import member_name
from milepost.sources.tables import with_size_bytes
from milepost.sources.triage import triage
from milepost.streaming.upserts import start_foreach_batch

_DELIVERIES_SCHEMA = "path string, file_id bigint, modified_at timestamp, size_bytes bigint, digest string"
_REGISTER = (
    "path string, file_id bigint, modified_at timestamp, verdict string, stop_times bigint, "
    "deliveries bigint, versions bigint, digest string"
)


def _summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery, delivery count and version count for each path."""
    latest = F.max(F.struct("modified_at", "file_id", "digest"))
    return (
        deliveries.groupBy("path", "modified_at", "size_bytes")
        .agg(latest.alias("newest"), F.count("*").alias("deliveries"))
        .groupBy("path")
        .agg(
            F.max("newest").alias("newest"),
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("versions"),
        )
        .select("path", "newest.*", "deliveries", "versions")
    )


def _inspect_archives(files: DataFrame) -> DataFrame:
    members = F.filter(
        "members", lambda member: member["member"] == member_name("stop_times")
    )
    stop_times = F.coalesce(F.get(members, 0)["records"], F.lit(0)).alias("stop_times")
    return triage(files).select(
        "file_id", F.struct("verdict", stop_times).alias("found")
    )


class ArchiveIntake:
    """Maintains one row per archive path with its latest delivery, content summary, and delivery and version counts.

    An archive is unpacked only if it is the latest for its path and its digest differs from the registered one.
    Counts come from a persisted delivery log that is upserted by key, so replays are idempotent.
    """

    def __init__(self, source_files: DataFrame, output_dir: str):
        self._archives = with_size_bytes(
            source_files.filter((F.col("kind") == "input") & ends_with("path", ".zip"))
        )
        self._folder = output_dir
        spark = source_files.sparkSession
        self._deliveries = KeyedTable(
            spark, f"{output_dir}/deliveries", ["path", "file_id"], _DELIVERIES_SCHEMA
        )
        self._register = KeyedTable(
            spark, f"{output_dir}/register", ["path"], _REGISTER
        )

    def _take_in(self, batch: DataFrame) -> None:
        digest = F.sha2(F.coalesce("content", F.lit(b"")), 256).alias("digest")
        upserted = self._deliveries.upsert(
            batch.select("path", "file_id", "modified_at", "size_bytes", digest)
        )
        paths = upserted.select("path").distinct()
        registered = self._register.read(paths).select(
            "path", "digest", F.struct("verdict", "stop_times").alias("known")
        )
        summaries = scratch_table(
            _summarize_deliveries(self._deliveries.read(paths)).join(
                registered, ["path", "digest"], "left"
            )
        )
        changed = batch.join(summaries.filter("known IS NULL"), "file_id", "left_semi")
        entries = lookup_join(
            summaries, _inspect_archives(changed), ["file_id"]
        ).withColumn("content", F.coalesce("known", "found"))
        self._register.upsert(
            entries.select(
                "path",
                "file_id",
                "modified_at",
                "content.*",
                "deliveries",
                "versions",
                "digest",
            )
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        return start_foreach_batch(
            self._archives, self._take_in, self._folder, interval
        )

    def read(self) -> DataFrame:
        """Return the registry as of the last completed micro-batch."""
        return self._register.read().drop("digest")
