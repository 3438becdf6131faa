"""Approximate feed profiling before a run. Each estimate needs only a single pass over the stop times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.similarity import find_similar_sets

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15
_CALL_COLUMNS = ("trip_id", "stop_id", "stop_sequence", "departure_time")


def estimate_feed_cardinalities(stop_times: DataFrame) -> DataFrame:
    """Return each feed's exact stop time count and approximate distinct counts of trips and served stops."""

    def approx_distinct(column: str) -> Column:
        # The sketch ignores empty strings, which are valid ids, so hash first to count them.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))

    return stop_times.groupBy("feed_id").agg(
        F.count("*").alias("stop_times"),
        approx_distinct("trip_id").alias("trips"),
        approx_distinct("stop_id").alias("stops"),
    )


def find_mirror_feeds(stop_times: DataFrame, threshold: float = 0.55) -> DataFrame:
    """Find pairs of near-duplicate feeds, which share most of their calls and would double-count trips."""
    # xxhash64 skips nulls, so add null flags to keep equal values in different columns from colliding.
    call_hash = F.xxhash64(
        *(part for column in _CALL_COLUMNS for part in (F.isnull(column), column))
    )
    set_members = stop_times.select(
        F.col("feed_id").alias("set_id"), call_hash.alias("hash")
    )
    return find_similar_sets(set_members, threshold).toDF(
        "feed_a", "feed_b", "similarity"
    )
