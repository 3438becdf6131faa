"""SparkSession setup with defaults tuned for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Hub stations and national feeds cause join skew; splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Prefer shuffled hash join over sort-merge join when lookup partitions fit within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # Stop times compress to about 6 bytes per row, so a default-sized split would hold 20 million rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # A full job generates more classes than the default codegen cache holds, and reuses many across steps.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams accept arbitrarily late records, so their state is unbounded and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``config``.

    Results never depend on these defaults: every function also works with an externally created session.
    """
    builder = SparkSession.builder.appName("milepost").config(
        map={**_DEFAULT_CONFIG, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
